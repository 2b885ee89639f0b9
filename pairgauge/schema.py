"""Table names, schemas and status labels for audit inputs and outputs."""

from collections.abc import Mapping

ER_TABLE = "er_pairs"
RERUN_TABLE = "er_rerun"
TRUTH_TABLE = "reviewed_pairs"
EXCEPTION_TABLE = "exception_pairs"
RULE_SET_TABLE = "rule_sets"
CHANGE_TABLE = "review_changes"
MERGE_TABLE = "entity_merges"
LINE_TABLE = "pair_lines"

# The 29 columns of a candidate pair. Fingerprints and mismatch codes depend on this order.
PAIR_TYPES = {
    "source_primary_key": "string",
    "target_primary_key": "string",
    "source_first_name": "string",
    "target_first_name": "string",
    "source_last_name": "string",
    "target_last_name": "string",
    "source_address_line": "string",
    "target_address_line": "string",
    "source_city": "string",
    "target_city": "string",
    "source_middle_name": "string",
    "target_middle_name": "string",
    "source_postal_code": "string",
    "target_postal_code": "string",
    "source_state": "string",
    "target_state": "string",
    "source_suffix": "string",
    "target_suffix": "string",
    "target_entity_id": "string",
    "er_score": "double",
    "er_rank": "int",
    "first_name_score": "double",
    "last_name_score": "double",
    "middle_name_score": "double",
    "city_score": "double",
    "address_line_score": "double",
    "state_score": "double",
    "postal_code_score": "double",
    "suffix_score": "double",
}

SOURCE_KEY = "source_primary_key"
TARGET_KEY = "target_primary_key"
ENTITY_ID = "target_entity_id"
KEYS = (SOURCE_KEY, TARGET_KEY)
KEY_TYPES = {key: PAIR_TYPES[key] for key in KEYS}

PAIR_COLUMNS = tuple(PAIR_TYPES)
VALUE_COLUMNS = tuple(name for name in PAIR_COLUMNS if name not in KEYS)
TEXT_VALUE_COLUMNS = tuple(
    name for name in VALUE_COLUMNS if PAIR_TYPES[name] == "string"
)
SOURCE_VALUE_COLUMNS = tuple(
    name for name in TEXT_VALUE_COLUMNS if name.startswith("source_")
)
TARGET_VALUE_COLUMNS = tuple(
    name for name in TEXT_VALUE_COLUMNS if name.startswith("target_")
)
SCORES = tuple(name for name in PAIR_COLUMNS if PAIR_TYPES[name] == "double")
COMPONENT_SCORES = tuple(name for name in SCORES if name != "er_score")
NAME_COLUMNS = ("source_first_name", "source_last_name")
# The match rule has two thresholds for the overall score, and one per component except suffix.
THRESHOLDS = ("er_score_threshold", "er_score_min", *COMPONENT_SCORES[:-1])

ROW_ID = "row_id"
REVIEW = "human_review"
ER_STATUS = "match_status_er"
TRUTH_STATUS = "match_status_manual"
ERROR_CLASS = "error_matrix"
COMPOSITE_KEY = "key_columns"
FINGERPRINT = "md5_hash_concat_column"
VALIDATION_STATUS = "validation_status"
MISMATCH_CODE = "mismatches_code"
SIDE_FLAG = "extra_or_missing_flag"

MATCHED = "Matched"
NOT_MATCHED = "NOT Matched"
MATCH = "Match"
MISMATCH = "Mismatch"

ER_TYPES = {ROW_ID: "bigint", **PAIR_TYPES, "feed": "string", "scored_at": "timestamp"}
TRUTH_TYPES = {
    ROW_ID: "bigint",
    **PAIR_TYPES,
    REVIEW: "string",
    "reviewed_at": "timestamp",
}
CHANGE_TYPES = {
    "change_id": "bigint",
    "change_type": "string",
    "changed_at": "timestamp",
    **PAIR_TYPES,
    REVIEW: "string",
}
MERGE_TYPES = {
    "merge_id": "bigint",
    "old_entity_id": "string",
    "new_entity_id": "string",
    "merged_at": "timestamp",
}
LINE_TYPES = {"line_id": "bigint", "file_name": "string", "raw_line": "string"}
RULE_SET_TYPES = {"rule_set": "string", **dict.fromkeys(THRESHOLDS, "double")}
TABLE_TYPES = {
    ER_TABLE: ER_TYPES,
    RERUN_TABLE: ER_TYPES,
    TRUTH_TABLE: TRUTH_TYPES,
    EXCEPTION_TABLE: KEY_TYPES,
    RULE_SET_TABLE: RULE_SET_TYPES,
    CHANGE_TABLE: CHANGE_TYPES,
    MERGE_TABLE: MERGE_TYPES,
    LINE_TABLE: LINE_TYPES,
}


def to_ddl(schema: Mapping[str, str]) -> str:
    """Convert a mapping of column names to data types into a Spark DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())
