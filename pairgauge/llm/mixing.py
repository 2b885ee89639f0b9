"""Temperature sampling: rebalance the sources of a corpus toward a more uniform mix.

A source with token share ``p`` gets a weight proportional to ``p ** exponent``. An exponent of 1
preserves the shares and 0 makes them uniform. Bisection finds the exponent at which the weights
reach a target entropy, or the smallest one that respects the epoch limit, whichever is larger.

The weights are converted to token budgets. Each source's documents are hashed into blocks, the
blocks are reordered randomly for every epoch, and sampling stops when the budget is exhausted.
Only block totals are sorted across a source, so no task has to hold more than one block of it.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairgauge.llm.copies import with_copy_numbers
from pairgauge.llm.texts import (
    filter_documents,
    document_key,
    flatten_struct,
    unique_column_name,
    valid_utf8_text,
)
from pairgauge.operators.joins import salted_lookup
from pairgauge.operators.ordered import with_running_totals, sort_into_slices
from pairgauge.sources.storage import materialize

_BISECTION_STEPS = 50


@dataclass(frozen=True)
class MixTarget:
    """Target entropy, epoch limit and token volume for a source mix."""

    # Target entropy, interpolated between that of the corpus (0) and that of uniform weights (1).
    evenness: float = 0.75
    # Maximum number of passes over any source.
    max_epochs: float = 4.0
    # Number of tokens to sample, as a multiple of the corpus token count.
    volume: float = 1.0
    # Whether to raise the volume, once the weights are chosen, as far as ``max_epochs`` allows.
    fill: bool = False

    def __post_init__(self) -> None:
        if not 0 <= self.evenness <= 1 or not 0 < self.volume <= self.max_epochs:
            raise ValueError(
                "a mix needs 0 <= evenness <= 1 and 0 < volume <= max_epochs"
            )


def word_token_count() -> Column:
    """Count the whitespace-separated words in ``text``, plus one end-of-text token."""
    return F.regexp_count(valid_utf8_text(), F.lit(r"\S+")) + 1


def mix_sources(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    tokens: Column | None = None,
    block_rows: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Sample documents so each ``source``'s token share matches its weight, one row per sample.

    ``tokens`` defaults to ``word_token_count``; pass a tokenizer's counts to budget in its tokens.
    Null counts and counts below 1 are treated as 1. Adds ``n_tokens``, ``epoch`` (zero-based),
    ``exponent``, ``source_weight``, ``source_budget`` and ``position``, the fraction of the source's
    budget consumed at the sample's midpoint. Sorting by ``position`` interleaves the sources
    according to their weights. A document is sampled if its midpoint is within the budget, so the
    budget is met to within half a document. No document is resampled until every document in its
    source has been sampled.

    Null is treated as a separate source. Duplicate rows and rows without an id are sampled like any
    other document. The result depends on input partitioning only if a row has too many duplicates
    for one task. Sources of equal size get equal weights. Existing columns with the output names
    are overwritten.
    """
    block_col, within_block_col, schedule_col = (
        unique_column_name(docs, name) for name in ("block", "within", "turn")
    )
    copy_col = unique_column_name(docs, "copy")
    doc_hash = F.xxhash64(F.lit(seed), document_key(), copy_col)
    block_number = F.pmod(doc_hash, F.lit(docs.count() // block_rows + 1))
    tokens = word_token_count() if tokens is None else tokens
    blocked_docs = with_copy_numbers(docs, F.col("text"), copy_col).withColumns(
        {
            "n_tokens": F.greatest(tokens, F.lit(1)).cast("long"),
            block_col: F.struct("source", block_number.alias("number")),
            within_block_col: doc_hash,
        }
    )
    block_sizes = (
        blocked_docs.groupBy(block_col).agg(F.sum("n_tokens")).toDF("block", "tokens")
    )
    schedule = _assign_block_epochs(
        materialize(block_sizes.select("block.*", "tokens"), "blocks"), target, seed
    )

    running_window = (
        Window.partitionBy(block_col)
        .orderBy(within_block_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    midpoint = (
        F.col(schedule_col)["start"] + F.col(within_block_col) - F.col("n_tokens") / 2
    )
    sampled_docs = (
        blocked_docs.withColumn(
            within_block_col, F.sum("n_tokens").over(running_window)
        )
        .join(schedule.toDF(block_col, schedule_col), block_col)
        .where(midpoint < F.col(schedule_col)["source_budget"])
        .withColumn("position", midpoint / F.col(schedule_col)["source_budget"])
        .withColumn(schedule_col, F.col(schedule_col).dropFields("start"))
    )
    return flatten_struct(sampled_docs, schedule_col).drop(
        block_col, within_block_col, copy_col
    )


def sample_mix(docs: DataFrame, target: MixTarget = MixTarget()) -> DataFrame:
    """Return the documents sampled by ``mix_sources`` unchanged, one row per sample."""
    return filter_documents(docs, lambda df: mix_sources(df, target))


def choose_exponent(
    sizes: np.ndarray, source_counts: np.ndarray, target: MixTarget
) -> float:
    """Choose the exponent, given that ``source_counts[i]`` sources have ``sizes[i]`` tokens each."""
    if len(sizes) < 2:
        return 1.0
    shares = sizes / (sizes @ source_counts)

    def weights(exponent: float) -> np.ndarray:
        return shares**exponent / (shares**exponent @ source_counts)

    def entropy(exponent: float) -> float:
        return -(weights(exponent) * np.log(weights(exponent))) @ source_counts

    def max_source_epochs(exponent: float) -> float:
        return target.volume * np.max(weights(exponent) / shares)

    target_entropy = entropy(1) + target.evenness * (entropy(0) - entropy(1))
    return _bisect_threshold(
        lambda x: entropy(x) <= target_entropy
        and max_source_epochs(x) <= target.max_epochs
    )


def _bisect_threshold(predicate: Callable[[float], bool]) -> float:
    """Find the smallest value in [0, 1] that satisfies a monotonic predicate."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        mid = (low + high) / 2
        low, high = (low, mid) if predicate(mid) else (mid, high)
    return high


def _assign_block_epochs(blocks: DataFrame, target: MixTarget, seed: int) -> DataFrame:
    """Return a (``block``, ``turn``) row per epoch in which a block starts within its source's budget."""
    budgeted_blocks = salted_lookup(
        blocks, _compute_source_budgets(blocks, target), ["source"], "inner"
    )
    last_epoch = F.ceil(F.col("source_budget") / F.col("source_tokens")).cast("int") - 1
    block_epochs = (
        budgeted_blocks.where(F.col("source_budget") > 0)
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
        .withColumn("lot", F.xxhash64(F.lit(seed), "source", "epoch", "number"))
    )
    order_cols = ["epoch", "lot", "number"]
    sliced_blocks = sort_into_slices(block_epochs, ["source", *order_cols])
    block_offsets = with_running_totals(
        sliced_blocks, ["source"], order_cols, ["tokens"]
    )
    start = F.col("tokens_before").alias("start")
    return block_offsets.where(F.col("tokens_before") < F.col("source_budget")).select(
        F.struct("source", "number").alias("block"),
        F.struct(start, "epoch", "exponent", "source_weight", "source_budget").alias(
            "turn"
        ),
    )


def _compute_source_budgets(blocks: DataFrame, target: MixTarget) -> DataFrame:
    source_totals = blocks.groupBy("source").agg(F.sum("tokens").alias("source_tokens"))
    # Safe to collect for any number of sources: n tokens allow fewer than sqrt(2 n) distinct sizes.
    histogram = (
        source_totals.groupBy("source_tokens")
        .count()
        .toArrow()
        .sort_by("source_tokens")
    )
    sizes, source_counts = (
        column.to_numpy().astype(float) for column in histogram.columns
    )
    exponent = choose_exponent(sizes, source_counts, target)
    weight = F.pow("source_tokens", F.lit(exponent)) / float(
        sizes**exponent @ source_counts
    )
    volume = target.volume
    if target.fill and len(sizes):
        shares = sizes / (sizes @ source_counts)
        weights = sizes**exponent / (sizes**exponent @ source_counts)
        volume = target.max_epochs * float(np.min(shares / weights))
    return source_totals.withColumns(
        {
            "exponent": F.lit(exponent),
            "source_weight": weight,
            "source_budget": F.round(
                weight * volume * float(sizes @ source_counts)
            ).cast("long"),
        }
    )
