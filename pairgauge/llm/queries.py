"""Reports that each apply one corpus operator to the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairgauge.llm.decontamination import find_contamination
from pairgauge.llm.identifiers import IDENTIFIER_KINDS
from pairgauge.llm.language import identify_language, train_language_profiles
from pairgauge.llm.licenses import scan_licenses
from pairgauge.llm.mixing import mix_sources
from pairgauge.llm.privacy import sanitize
from pairgauge.llm.repetition import evaluate_repetition
from pairgauge.llm.sharding import assign_shards
from pairgauge.llm.similarity import find_similarity_classes
from pairgauge.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from pairgauge.llm.warc import read_pages, write_archive
from pairgauge.sources.storage import new_scratch_path
from pairgauge.sources.tables import read_table, read_tables

NUM_SHARDS = 8


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's identifiers and list all spans replaced during sanitisation."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def count_by_kind(*kinds: str) -> list[Column]:
        return [
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds
        ]

    def format_spans(spans: Column) -> Column:
        return _format_structs(spans, "kind", "start", "end")

    return sanitize(_texts(spark, data_dir)).select(
        "doc_id",
        *count_by_kind(*IDENTIFIER_KINDS),
        F.sha2(format_spans(filter_spans(*IDENTIFIER_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        *count_by_kind("generalized", "removed"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained with a 20% holdout."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(0, 5)
    )
    profiles = train_language_profiles(docs.where(~F.col("held_out")))
    predictions = identify_language(docs, profiles)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "margin")


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's repetition metrics and whether it passes the quality filter."""
    return evaluate_repetition(_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "repeat_fraction",
        "longest_repeat",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster and link count."""
    return find_similarity_classes(_texts(spark, data_dir))


def toxicity_model(
    spark: SparkSession, data_dir: str, held_out: Column | None = None
) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding any ``held_out`` for evaluation."""
    docs, labels = read_tables(spark, data_dir, "documents", "labels")
    return train_toxicity(docs, labels if held_out is None else labels.where(~held_out))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether its label was held out."""
    held_out = _in_fold(1, 3)
    scored_docs = score_toxicity(
        _texts(spark, data_dir), toxicity_model(spark, data_dir, held_out)
    )
    return scored_docs.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's licences, highest template coverage and matched spans."""
    matches = F.col("licenses")
    return scan_licenses(_texts(spark, data_dir)).select(
        "doc_id",
        F.size(matches).cast("long").alias("n_matches"),
        F.array_join(F.sort_array(F.array_distinct(matches["license"])), ",").alias(
            "licenses"
        ),
        F.coalesce(F.array_max(matches["coverage"]), F.lit(0.0)).alias("coverage"),
        _format_structs(matches, "license", "start", "end").alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample as many tokens as the corpus contains, using temperature-scaled source weights."""
    return mix_sources(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "source",
        "epoch",
        "n_tokens",
        "position",
        "source_weight",
        "source_budget",
        "exponent",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC files, read them back and report each page's metadata."""
    archive_dir = output_dir or new_scratch_path(spark, "archive")
    write_archive(read_table(spark, data_dir, "pages"), archive_dir)
    return read_pages(spark, archive_dir).select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by byte size, co-locating identical texts."""
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    return assign_shards(
        _texts(spark, data_dir).withColumn("text_crc32", checksum), NUM_SHARDS
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "group_key",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each document's words overlap benchmark items, and which items match."""
    return find_contamination(
        *read_tables(spark, data_dir, "documents", "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id``, cast to string, maps to ``fold``; false for null ids."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def _format_structs(structs: Column, *fields: str) -> Column:
    """Format an array of structs as a string, with colons between fields and commas between structs."""
    parts = F.transform(
        structs, lambda item: F.concat_ws(":", *(item[name] for name in fields))
    )
    return F.array_join(parts, ",")
