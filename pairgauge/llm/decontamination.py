"""Detect and remove benchmark passages in training documents using only DataFrame functions.

The benchmark's word windows (n-grams) are broadcast as a hash set. Document n-grams are hashed and
looked up during the scan, and each hit is verified against the n-gram text, so only true hits are
shuffled. A word is a sequence of digits, ASCII letters and non-ASCII characters, with A-Z
lowercased.
"""

from math import ceil
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairgauge.llm.texts import (
    filter_documents,
    document_key,
    unique_column_name,
    valid_utf8_text,
)
from pairgauge.operators.reshape import union_all
from pairgauge.sources.storage import materialize, materialize_with_metrics

_WORD_CHAR_CLASS = r"a-z0-9A-Z\x{80}-\x{10FFFF}"
_WORD_PATTERN = f"[{_WORD_CHAR_CLASS}]+"
_SEPARATOR_PATTERN = f"[^{_WORD_CHAR_CLASS}]*"

# Hash set overhead per n-gram, excluding its words and item ids.
_ENTRY_BYTES = 128


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    max_broadcast_bytes: int = 64 << 20,
) -> DataFrame:
    """Annotate each document with its n-gram overlap with ``benchmark`` (``item_id``, ``text``).

    An n-gram is ``window`` consecutive words of an item, or the whole item if it is shorter. Adds
    ``n_words``, ``hit_spans`` (word index ranges covered by matching n-grams), ``n_hit``,
    ``item_ids`` (sorted strings) and ``contaminated`` (true if at least one word and at least
    ``min_percent`` of all words match). If the n-grams exceed ``max_broadcast_bytes``, they are
    broadcast in chunks of that size, at the cost of one scan per chunk.

    Null and empty texts have no words in either input. Items with a null id still match but are
    omitted from ``item_ids``. Text is never truncated. Duplicate items count once, while duplicate
    documents and documents with a null id each get a result. Existing columns with the names above
    are overwritten.
    """
    ngrams_df, metrics = materialize_with_metrics(
        _build_benchmark_windows(benchmark, window),
        "windows",
        size=F.sum(F.octet_length(F.to_json("items_by_wording")) + _ENTRY_BYTES),
    )
    num_chunks = ceil((metrics["size"] or 1) / max_broadcast_bytes)
    hit_dfs = [
        materialize(
            _find_window_hits(
                docs, ngrams_df.where(F.pmod("hash", F.lit(num_chunks)) == chunk)
            ),
            "hits",
        )
        for chunk in range(num_chunks)
    ]
    key_col = unique_column_name(docs, "key")
    overlap_col = unique_column_name(docs, "found")
    overlaps_df = materialize(_merge_hits(union_all(hit_dfs)), "overlaps").toDF(
        key_col, overlap_col
    )

    n_hit = F.coalesce(F.col(overlap_col)["n_hit"], F.lit(0))
    output_cols = {
        "n_words": F.regexp_count(valid_utf8_text(), F.lit(_WORD_PATTERN)).cast("long"),
        "hit_spans": F.coalesce(F.col(overlap_col)["spans"], F.array()),
        "n_hit": n_hit,
        "item_ids": F.coalesce(F.col(overlap_col)["item_ids"], F.array()),
        "contaminated": (n_hit > 0)
        & (100 * n_hit >= min_percent * F.col(overlap_col)["n_words"]),
    }
    # Count words before the join to avoid shuffling the text if the caller does not select it.
    counted_df = docs.withColumns(
        {key_col: document_key(), "n_words": output_cols.pop("n_words")}
    )
    return (
        counted_df.join(overlaps_df, key_col, "left")
        .withColumns(output_cols)
        .drop(key_col, overlap_col)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop documents flagged by ``find_contamination`` and return the rest unchanged."""

    def filter_uncontaminated(df: DataFrame) -> DataFrame:
        return find_contamination(df, benchmark, **options).where(
            ~F.col("contaminated")
        )

    return filter_documents(docs, filter_uncontaminated)


def strip_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Remove matched words and their trailing separators from ``text``, keeping all documents.

    Also adds the ``find_contamination`` columns, which describe the original text.
    """
    annotated_df = find_contamination(docs, benchmark, **options)
    spans = F.col("hit_spans")
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    ends = F.concat(spans["start"], F.array(F.col("n_words").cast("int")))

    def concat_clean_segments(tokens: Column) -> Column:
        segments = F.zip_with(
            starts, ends, lambda start, end: F.slice(tokens, start + 1, end - start)
        )
        return F.array_join(F.flatten(segments), "")

    # Wrap the tokens in a one-element array so the text is tokenized once rather than per span.
    tokens = F.regexp_extract_all(
        valid_utf8_text(), F.lit(_WORD_PATTERN + _SEPARATOR_PATTERN), 0
    )
    stripped_text = F.concat(
        F.regexp_extract(valid_utf8_text(), f"^{_SEPARATOR_PATTERN}", 0),
        F.transform(F.array(tokens), concat_clean_segments)[0],
    )
    return annotated_df.withColumn(
        "text", F.when(F.col("n_hit") > 0, stripped_text).otherwise(F.col("text"))
    )


def _tokenize_text() -> Column:
    lowercase_text = F.translate(valid_utf8_text(), ascii_uppercase, ascii_lowercase)
    return F.regexp_extract_all(lowercase_text, F.lit(_WORD_PATTERN), 0).alias("words")


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return one row per ``hash``, with the item ids, first word and length of its n-grams."""
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    ngram = F.slice("words", F.col("start"), window)
    prefix = F.struct(F.get(ngram, 0).alias("word"), F.size(ngram).alias("length"))
    return (
        benchmark.select("item_id", _tokenize_text())
        .where(F.size("words") > 0)
        .withColumn("start", F.explode(starts))
        .groupBy(
            F.xxhash64(ngram).alias("hash"),
            F.array_join(ngram, " ").alias("wording"),
            prefix.alias("opening"),
        )
        .agg(F.collect_set(F.col("item_id").cast("string")).alias("item_ids"))
        .groupBy("hash")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("wording", "item_ids"))).alias(
                "items_by_wording"
            ),
            F.collect_set("opening").alias("openings"),
        )
    )


def _find_window_hits(docs: DataFrame, ngrams_df: DataFrame) -> DataFrame:
    """Find all n-gram hits. At each word, try only the lengths of n-grams that start with it."""
    prefixes_df = (
        ngrams_df.select(F.inline("openings"))
        .groupBy("word")
        .agg(F.collect_set("length").alias("lengths"))
    )
    ngram = F.slice("words", F.col("start") + 1, F.col("length"))
    # With a non-outer explode, Spark would tokenize each text again to filter out empty arrays.
    return (
        docs.select(document_key().alias("key"), _tokenize_text())
        .select("*", F.posexplode_outer("words").alias("start", "word"))
        .join(F.broadcast(prefixes_df), "word")
        .withColumn("length", F.explode("lengths"))
        .where(F.col("start") + F.col("length") <= F.size("words"))
        .withColumn("hash", F.xxhash64(ngram))
        .join(F.broadcast(ngrams_df.drop("openings")), "hash")
        .select(
            "key",
            F.size("words").cast("long").alias("n_words"),
            "start",
            (F.col("start") + F.col("length")).alias("end"),
            F.try_element_at("items_by_wording", F.array_join(ngram, " ")).alias(
                "item_ids"
            ),
        )
        .where(F.col("item_ids").isNotNull())
    )


def _merge_hits(hits_df: DataFrame) -> DataFrame:
    """Merge hits per document ``key`` into a ``found`` struct of disjoint spans and item ids."""
    window_spec = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    item_ids = F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids"))))
    # Duplicate rows share a key. Deduplicate their hits first so that each window partition is
    # bounded by the size of one document.
    spans_df = (
        hits_df.distinct()
        .withColumn("opens", F.col("start") > F.coalesce(prev_max_end, F.lit(-1)))
        .withColumn(
            "start", F.max(F.when(F.col("opens"), F.col("start"))).over(window_spec)
        )
        .groupBy("key", "n_words", "start")
        .agg(F.max("end").alias("end"), item_ids.alias("item_ids"))
    )
    overlap = F.struct(
        F.max("n_words").alias("n_words"),
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
        F.sum(F.col("end") - F.col("start")).alias("n_hit"),
        item_ids.alias("item_ids"),
    )
    return spans_df.groupBy("key").agg(overlap.alias("found"))
