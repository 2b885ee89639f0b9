"""Diagnose orphans: pairs present only in the matcher output or only in the ground truth."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairgauge.functions.values import any_of, is_blank
from pairgauge.operators.fuzzy import find_fuzzy_matches
from pairgauge.operators.joins import lookup, salted_lookup
from pairgauge.operators.reshape import unpivot_cells
from pairgauge.operators.sides import ER, TRUTH
from pairgauge.plans.pairs import pair_up, read_er_and_truth
from pairgauge.schema import KEYS, ROW_ID, SOURCE_KEY, SOURCE_VALUE_COLUMNS, TARGET_KEY
from pairgauge.sources.storage import materialize

EXTRA = "extra"
MISSING = "missing"


def find_orphans(paired: DataFrame) -> DataFrame:
    """Return unmatched rows of a full outer ``pair_up``, with ``side`` and source attributes."""
    return paired.where(ER(ROW_ID).isNull() | TRUTH(ROW_ID).isNull()).select(
        *KEYS,
        F.when(ER(ROW_ID).isNull(), MISSING).otherwise(EXTRA).alias("side"),
        *(
            F.coalesce(ER(name), TRUTH(name)).alias(name)
            for name in SOURCE_VALUE_COLUMNS
        ),
    )


def _signatures() -> dict[str, Column]:
    """Map each cause, most specific first, to the join key linking an orphan to its counterparts."""
    extra_keys = F.when(F.col("side") == EXTRA, F.array(SOURCE_KEY, TARGET_KEY))
    return {
        "key_format": F.array(*(F.lower(F.trim(key)) for key in KEYS)),
        "reversed": extra_keys.otherwise(F.array(TARGET_KEY, SOURCE_KEY)),
        "rekeyed": F.array(TARGET_KEY, *SOURCE_VALUE_COLUMNS),
    }


def explain_orphans(er: DataFrame, truth: DataFrame) -> DataFrame:
    """Return each orphan with its most specific ``cause`` and its number of matching counterparts.

    Counterparts are counted per signature and the counts are joined back, which avoids a
    many-to-many join when many orphans share a signature.
    """
    orphans = materialize(find_orphans(pair_up(er, truth, how="full")), "orphans")
    is_extra = F.col("side") == EXTRA
    causes = {
        cause: {"priority": F.lit(priority), "signature": signature}
        for priority, (cause, signature) in enumerate(_signatures().items())
    }
    orphan_signatures = orphans.select(*KEYS, "side", unpivot_cells("cause", causes))
    shared_signatures = (
        orphan_signatures.groupBy("priority", "signature")
        .agg(F.count_if(is_extra).alias(EXTRA), F.count_if(~is_extra).alias(MISSING))
        .where((F.col(EXTRA) > 0) & (F.col(MISSING) > 0))
    )
    num_counterparts = (
        F.when(is_extra, F.col(MISSING)).otherwise(F.col(EXTRA)).alias("fits")
    )
    best_causes = (
        salted_lookup(
            orphan_signatures, shared_signatures, ["priority", "signature"], "inner"
        )
        .groupBy(*KEYS)
        .agg(F.min(F.struct("priority", "cause", num_counterparts)).alias("best"))
    )

    def select_source_keys(df: DataFrame, orphan_side: str) -> DataFrame:
        with_target = df.where(F.col(TARGET_KEY).isNotNull())
        return with_target.select(SOURCE_KEY, F.lit(orphan_side).alias("side"))

    other_side_sources = (
        select_source_keys(truth, EXTRA)
        .union(select_source_keys(er, MISSING))
        .distinct()
    )
    fallbacks = other_side_sources.withColumn("fallback", F.lit("other_candidates"))
    with_fallbacks = salted_lookup(orphans, fallbacks, [SOURCE_KEY, "side"])
    return with_fallbacks.join(best_causes, list(KEYS), "left").select(
        *KEYS,
        "side",
        F.coalesce("best.cause", "fallback", F.lit("source_absent")).alias("cause"),
        F.coalesce("best.fits", F.lit(0)).alias("fits"),
    )


def link_orphans(paired: DataFrame) -> DataFrame:
    """Link each missing pair to the closest extra pair by name, blocking on target and postal code.

    The maximum edit distance is two. Names are deduplicated before comparison, and
    ``find_fuzzy_matches`` compares only similar names, so a hot target key cannot blow up the join.
    """
    blocking_keys = [TARGET_KEY, "source_postal_code"]
    required_columns = ("source_first_name", "source_last_name", "source_postal_code")
    full_name = F.lower(F.concat_ws(" ", "source_first_name", "source_last_name"))
    orphans = materialize(
        find_orphans(paired)
        .where(~any_of(is_blank(F.col(column)) for column in required_columns))
        .withColumns({"text": full_name, "is_probe": F.col("side") == MISSING})
        .select(SOURCE_KEY, *blocking_keys, "text", "is_probe"),
        "orphans",
    )
    distinct_names = materialize(
        orphans.groupBy(*blocking_keys, "text", "is_probe").agg(
            F.count("*").alias("pairs"), F.min(SOURCE_KEY).alias("extra_source_key")
        ),
        "names",
    )
    extra_names = distinct_names.where(~F.col("is_probe")).withColumnRenamed(
        "text", "close_text"
    )
    best_matches = (
        lookup(
            find_fuzzy_matches(distinct_names, blocking_keys),
            extra_names,
            [*blocking_keys, "close_text"],
            "inner",
        )
        .groupBy(*blocking_keys, "text")
        .agg(
            F.min(F.struct("distance", "extra_source_key")).alias("best"),
            F.sum("pairs").alias("fits"),
        )
    )
    links = salted_lookup(
        orphans.where("is_probe"), best_matches, [*blocking_keys, "text"], "inner"
    )
    return links.select(*KEYS, "best.extra_source_key", "best.distance", "fits")


def orphan_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify extra and missing pairs by cause: key format, reversed keys, rekeying or absence."""
    return explain_orphans(*read_er_and_truth(spark, data_dir))


def orphan_fuzzy_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy match each missing pair to the extra pair that is probably its rekeyed version."""
    return link_orphans(pair_up(*read_er_and_truth(spark, data_dir), how="full"))
