import pytest

from pairgauge.plans.releases.history import AuditHistory, batch_history
from pairgauge.plans.releases.versions import (
    align_versions,
    evaluate_release,
    release_passes,
)
from pairgauge.schema import ER_TABLE, KEY_TYPES, SOURCE_KEY, TRUTH_TABLE
from tests.support.compare import to_sorted_tuples
from tests.support.failures import failing_rows, stopped_at_write
from tests.support.rows import (
    append_rows,
    er_table,
    make_dataframe,
    make_pair,
    truth_table,
)

MONDAY = "20250602000000"
TUESDAY = "20250603000000"
WEDNESDAY = "20250604000000"


def make_audit_result(**statuses):
    rows = [(source_key, "t", status) for source_key, status in statuses.items()]
    return make_dataframe(rows, **KEY_TYPES, validation_status="string")


def test_trends_follow_batch_id_order_not_write_order(spark, tmp_path):
    history = AuditHistory(spark, str(tmp_path))
    history.store(make_audit_result(a="Match", b="Match", c="Match"), WEDNESDAY)
    history.store(make_audit_result(replaced="Match"), TUESDAY)
    history.store(make_audit_result(a="Match", b="Match"), MONDAY)
    history.store(make_audit_result(a="Mismatch", c="Match"), TUESDAY)
    assert to_sorted_tuples(history.read(), SOURCE_KEY, "batch_id", "trend") == [
        ("a", MONDAY, "new"),
        ("a", TUESDAY, "opened"),
        ("a", WEDNESDAY, "resolved"),
        ("b", MONDAY, "new"),
        ("b", WEDNESDAY, "new"),
        ("c", TUESDAY, "new"),
        ("c", WEDNESDAY, "unchanged"),
    ]


def test_interrupted_run_leaves_no_partial_batch(spark, tmp_path):
    history = AuditHistory(spark, str(tmp_path))
    with stopped_at_write(1, tmp_path):
        history.store(make_audit_result(partial="Match"), MONDAY)
    assert history.read().isEmpty()
    history.store(make_audit_result(a="Match"), MONDAY)
    assert to_sorted_tuples(history.read(), SOURCE_KEY) == [("a",)]


def test_failed_retry_preserves_existing_batch(spark, tmp_path):
    history = AuditHistory(spark, str(tmp_path))
    history.store(make_audit_result(a="Match"), MONDAY)
    with failing_rows(spark, SOURCE_KEY) as failing_df:
        history.store(failing_df, MONDAY)
    with stopped_at_write(1, tmp_path):
        history.store(make_audit_result(partial="Match"), MONDAY)
    assert to_sorted_tuples(history.read(), SOURCE_KEY) == [("a",)]


def test_each_run_appends_one_batch_to_history(spark, tmp_path):
    append_rows(tmp_path, ER_TABLE, [make_pair("a", "t")])
    append_rows(tmp_path, TRUTH_TABLE, [make_pair("a", "t")])
    paths = str(tmp_path), str(tmp_path / "history")
    assert to_sorted_tuples(batch_history(spark, *paths, MONDAY), "trend") == [("new",)]
    assert to_sorted_tuples(batch_history(spark, *paths), "trend") == [
        ("new",),
        ("unchanged",),
    ]


def test_rejects_path_traversal_in_batch_id(spark, tmp_path):
    with pytest.raises(ValueError, match="14 digits"):
        AuditHistory(spark, str(tmp_path)).store(make_audit_result(), "../elsewhere")


@pytest.mark.parametrize("broken, passes", [(3, True), (4, False)])
def test_significant_regression_in_one_feed_fails_release(broken, passes):
    web_rows = [make_pair(f"w{i}", "t", feed="web") for i in range(broken)]
    crm_rows = [make_pair(f"c{i}", "t", feed="crm") for i in range(20)]

    def mark_rejected(rows):
        return [row | {"er_rank": 2} for row in rows]

    before = er_table(*web_rows, *mark_rejected(crm_rows))
    after = er_table(*mark_rejected(web_rows), *crm_rows)
    evaluation_df = evaluate_release(
        align_versions(before, after, truth_table(*web_rows, *crm_rows))
    )
    assert release_passes(evaluation_df) is passes
