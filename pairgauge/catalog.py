"""Registry of the queries that run on a data directory, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from pairgauge.plans.accuracy import (
    confusion,
    coverage,
    ranking,
    rules,
    triage,
    verdicts,
)
from pairgauge.plans.audit import reconcile, records, statuses, validation
from pairgauge.plans.candidates import blocking, lookalikes
from pairgauge.plans.corrections import revalidation, timeline, upsert
from pairgauge.plans.entities import assignments, clusters, merges
from pairgauge.plans.inputs import consistency, deliveries, keys, profile, quarantine
from pairgauge.plans.learning import agreement, calibration, match_model, thresholds
from pairgauge.plans.mismatches import cells, orphans, patterns, root_causes
from pairgauge.plans.releases import history, versions
from pairgauge.plans.sketches import estimates
from pairgauge.streaming import audits, match_rate, review_lag, truth_accuracy

# Each query takes a SparkSession and the data directory. Queries that write tables also take an
# ``output_dir``.
QUERIES: dict[str, Callable[..., DataFrame]] = {
    query.__name__: query
    for query in (
        validation.validation_run,
        validation.validation_report,
        validation.validation_export,
        validation.validation_custom_config,
        records.validation_stage_counts,
        statuses.er_match_status,
        statuses.truth_match_status,
        statuses.error_matrix,
        records.row_fingerprints,
        records.compared_records,
        records.mismatched_records,
        records.extra_records,
        records.missing_records,
        records.mismatch_columns,
        records.mismatch_types,
        statuses.null_filled_pairs,
        cells.name_token_overlap,
        reconcile.reconcile_pairs,
        deliveries.load_csv_deliveries,
        deliveries.load_json_deliveries,
        quarantine.input_quarantine,
        profile.input_profile,
        keys.duplicate_pairs,
        keys.key_collisions,
        consistency.rank_audit,
        consistency.record_conflicts,
        consistency.score_sum_audit,
        keys.exception_pair_audit,
        confusion.accuracy_summary,
        confusion.accuracy_by_segment,
        confusion.accuracy_trend,
        rules.rule_set_comparison,
        rules.rule_failure_reasons,
        ranking.precision_recall_curve,
        ranking.score_separation,
        ranking.recall_at_rank,
        verdicts.human_review_agreement,
        triage.review_sample,
        coverage.review_coverage,
        blocking.blocking_key_quality,
        lookalikes.unproposed_matches,
        patterns.mismatch_summary,
        cells.column_mismatch_rates,
        patterns.mismatch_patterns,
        patterns.frequent_mismatch_sets,
        cells.cell_differences,
        cells.score_deltas,
        orphans.orphan_causes,
        orphans.orphan_fuzzy_links,
        triage.error_slices,
        root_causes.mismatch_root_causes,
        root_causes.root_cause_pairs,
        assignments.entity_assignments,
        assignments.entity_splits_and_merges,
        assignments.entity_cluster_metrics,
        assignments.worst_entities,
        clusters.linked_record_clusters,
        clusters.transitive_errors,
        clusters.false_link_bridges,
        merges.surviving_entity_ids,
        merges.entity_mismatch_causes,
        versions.rerun_regressions,
        versions.release_gate,
        versions.score_drift,
        history.batch_history,
        upsert.truth_upsert,
        timeline.truth_history,
        revalidation.incremental_revalidation,
        timeline.accuracy_restated,
        audits.stream_error_matrix,
        audits.stream_reconcile,
        match_rate.stream_match_rate,
        truth_accuracy.stream_truth_accuracy,
        review_lag.stream_review_lag,
        estimates.approx_key_overlap,
        estimates.approx_score_quantiles,
        estimates.approx_hot_keys,
        confusion.accuracy_confidence_intervals,
        match_model.learned_match_model,
        thresholds.learned_rule_thresholds,
        calibration.learned_score_calibration,
        agreement.agreement_weights,
        match_model.suspect_verdicts,
    )
}
