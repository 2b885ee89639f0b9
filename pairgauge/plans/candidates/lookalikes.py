"""Find records that likely refer to the same person but were never paired by the matcher."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairgauge.functions.names import tokenize_name
from pairgauge.functions.values import has_pair_keys, review_verdict
from pairgauge.operators.joins import lookup, salted_lookup
from pairgauge.operators.reshape import unpivot_cells
from pairgauge.plans.candidates.records import (
    ATTRIBUTES,
    attribute_matches,
    get_latest_records,
    join_records,
)
from pairgauge.plans.pairs import get_latest_pair_rows, read_er_and_truth
from pairgauge.schema import ENTITY_ID, KEYS, SOURCE_KEY, TARGET_KEY
from pairgauge.sources.storage import materialize

_NAME_ATTRIBUTES = ("first_name", "last_name")
_LOCATION_ATTRIBUTES = ("address_line", "postal_code")
_BLOCKING_COLUMNS = (*_NAME_ATTRIBUTES, "place_kind", "place")


def find_missed_candidates(er: DataFrame, truth: DataFrame) -> DataFrame:
    """Return similar source-target pairs that do not appear in ``er`` in either direction.

    Two records are similar if they share a first name token, a last name token, and either the
    address line or the postal code. The join blocks on all three, so no other pairs are generated.
    """
    records_by_role = {
        "source": get_latest_records(er, "source", *_tokenize_names("source")),
        "target": get_latest_records(
            er, "target", *_tokenize_names("target"), ENTITY_ID
        ),
    }
    source_df, target_df = (
        _explode_blocking_keys(df, role) for role, df in records_by_role.items()
    )
    candidates_df = salted_lookup(
        source_df, target_df, _BLOCKING_COLUMNS, "inner"
    ).select(*KEYS)

    proposed_df = materialize(
        er.where(has_pair_keys()).select(*KEYS).distinct(), "proposed"
    )
    bidirectional_df = proposed_df.union(proposed_df.select(TARGET_KEY, SOURCE_KEY))
    missed_df = materialize(
        candidates_df.where(F.col(SOURCE_KEY) != F.col(TARGET_KEY))
        .distinct()
        .join(bidirectional_df, list(KEYS), "left_anti")
        .join(
            get_latest_pair_rows(truth).select(
                *KEYS, review_verdict().alias("verdict")
            ),
            list(KEYS),
            "left",
        ),
        "unproposed",
    )

    entities_df = records_by_role["target"].select(TARGET_KEY, ENTITY_ID).dropna()
    proposed_entities_df = (
        salted_lookup(proposed_df, entities_df, [TARGET_KEY], "inner")
        .select(SOURCE_KEY, ENTITY_ID, F.lit(True).alias("entity_proposed"))
        .distinct()
    )
    enriched_df = join_records(missed_df, records_by_role)
    return lookup(enriched_df, proposed_entities_df, [SOURCE_KEY, ENTITY_ID]).select(
        *KEYS,
        ENTITY_ID,
        sum(attribute_matches(name).cast("int") for name in ATTRIBUTES).alias(
            "agreeing_fields"
        ),
        F.col("entity_proposed").isNotNull().alias("entity_proposed"),
        "verdict",
    )


def _tokenize_names(role: str) -> list[Column]:
    columns = (f"{role}_{name}" for name in _NAME_ATTRIBUTES)
    return [
        F.array_distinct(tokenize_name(F.col(name))).alias(f"{name}_words")
        for name in columns
    ]


def _explode_blocking_keys(df: DataFrame, role: str) -> DataFrame:
    """Explode each record into one row per (first name token, last name token, location)."""
    for name in _NAME_ATTRIBUTES:
        df = df.withColumn(name, F.explode(f"{role}_{name}_words"))
    locations = {
        name: {"place": F.col(f"{role}_{name}")} for name in _LOCATION_ATTRIBUTES
    }
    exploded_df = df.select(
        f"{role}_primary_key", *_NAME_ATTRIBUTES, unpivot_cells("place_kind", locations)
    )
    return exploded_df.dropna()


def unproposed_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find similar records the matcher never paired, which auditing its pairs cannot detect."""
    return find_missed_candidates(*read_er_and_truth(spark, data_dir))
