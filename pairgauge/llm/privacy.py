"""Information-theoretic sanitisation: redact protected entities and the terms that disclose them.

Masking an address is of little use if a nearby word rarely occurs anywhere else. The disclosure
risk of a term ``t`` for an entity ``e`` is estimated from the corpus as their pointwise mutual
information (PMI) ``log p(e, t) / (p(e) p(t))``, divided by the entity's information content
``-log p(e)`` (Sánchez and Batet, "C-sanitized: a privacy model for document redaction and
sanitization"). Probabilities are relative document frequencies, and a term co-occurs with an entity
if they appear in the same document.

Each term also has a generalisation, which is counted and tested as a separate term. A risky term is
replaced by its generalisation if that is safe, and is removed otherwise.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from hashlib import blake2b
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairgauge.llm.identifiers import Mention, find_identifiers
from pairgauge.llm.texts import (
    compute_partial_counts,
    unique_column_name,
    with_text_metrics,
)
from pairgauge.llm.words import TokenizedTexts, tokenize_alphanumeric
from pairgauge.operators.joins import salted_lookup
from pairgauge.sources.storage import materialize

_SPANS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, replacement: string>>"
)
_CONTEXTS_SCHEMA = "array<struct<entity: long, wording: long, terms: array<long>>>"


@dataclass(frozen=True)
class PrivacyPolicy:
    """Entities to protect in addition to direct identifiers, and disclosure limits for terms."""

    # Single words to treat as entities, such as a diagnosis or a surname.
    protected_words: Sequence[str] = ()
    # A term is risky if it discloses at least this fraction of an entity's information content.
    max_disclosure: float = 0.9
    # Context window size, in words on each side of a mention. A term that never falls inside the
    # window must co-occur with the entity in at least two differently worded texts to be risky.
    window: int = 10
    # Minimum number of differently worded texts in which a term must co-occur with the entity. With
    # 1, a name that occurs only once in the corpus is redacted, as is any such word near an entity.
    min_contexts: int = 1
    # A word is generalised to its broader term if it has one, and otherwise truncated to a prefix.
    broader_terms: Mapping[str, str] = field(default_factory=dict)
    kept_characters: int = 3

    def __post_init__(self) -> None:
        words = (*self.protected_words, *self.broader_terms)
        if invalid_words := [word for word in words if not word.isalnum()]:
            raise ValueError(f"not single words of letters and digits: {invalid_words}")


class _TextTerms(NamedTuple):
    """Word spans, term keys (``own``) and generalisation keys (``general``) for one text."""

    start: np.ndarray
    end: np.ndarray
    own: np.ndarray
    general: np.ndarray


def sanitize(docs: DataFrame, policy: PrivacyPolicy = PrivacyPolicy()) -> DataFrame:
    """Add ``sanitized_text`` and the ``spans`` of the original text that were replaced.

    A span has a ``kind``, ``start`` and ``end`` offsets in code points, and a ``replacement``. The
    kinds are the identifier kinds, ``protected``, ``generalized`` and ``removed``; spans are sorted
    by start and then by kind in that order. A risky term is replaced throughout every document that
    contains its entity. Documents without an entity pass through unchanged and are not shuffled.

    Null or empty texts are unchanged and have no spans. Texts are never truncated. Duplicate rows
    count as separate documents and get identical results; ``doc_id`` is not used. A term exactly at
    the threshold is risky. Existing columns with the two output names are overwritten.
    """
    docs = docs.drop("sanitized_text", "spans")
    row_id_col, contexts_col, terms_col = (
        unique_column_name(docs, name) for name in ("row", "contexts", "terms")
    )
    scanned_docs = with_text_metrics(
        docs,
        partial(_extract_contexts, policy, contexts_col),
        f"{contexts_col} {_CONTEXTS_SCHEMA}",
    )
    entity_docs = materialize(
        scanned_docs.where(F.size(contexts_col) > 0).withColumn(
            row_id_col, F.monotonically_increasing_id()
        ),
        "exposed",
    )
    texts = entity_docs.select(row_id_col, "text", contexts_col).toDF(
        "row", "text", "contexts"
    )
    risky_terms = _find_risky_terms(docs, texts, policy).toDF(row_id_col, terms_col)

    sanitized_docs = with_text_metrics(
        entity_docs.drop(contexts_col).join(risky_terms, row_id_col, "left"),
        partial(_sanitize_texts, policy),
        f"sanitized_text string, spans {_SPANS_SCHEMA}",
        F.col(terms_col),
    )
    flagged_docs = with_text_metrics(
        docs, partial(_has_entity, policy, contexts_col), f"{contexts_col} boolean"
    )
    unchanged_docs = flagged_docs.where(~F.col(contexts_col)).withColumns(
        {"sanitized_text": F.col("text"), "spans": F.array().cast(_SPANS_SCHEMA)}
    )
    return unchanged_docs.drop(contexts_col).unionByName(
        sanitized_docs.drop(row_id_col, terms_col)
    )


def _find_risky_terms(
    docs: DataFrame, entity_docs: DataFrame, policy: PrivacyPolicy
) -> DataFrame:
    """Find the ``terms`` in each ``row`` that reach the disclosure threshold for one of its entities."""
    information_content = F.log(F.lit(docs.count()) / F.col("with_entity"))

    def is_risky(cooccurrence_count: Column) -> Column:
        pmi = information_content + F.log(cooccurrence_count / F.col("with_term"))
        return (information_content > 0) & (
            pmi >= policy.max_disclosure * information_content
        )

    term_counts = (
        compute_partial_counts(
            docs, partial(_count_terms, policy), "term long", ["with_term"]
        )
        .groupBy("term")
        .agg(F.sum("with_term").alias("with_term"))
    )
    join_keys = ["circle", "term"]
    count_cols = ["with_entity", "with_term"]
    # Prune early: most terms are too common to be risky even if they always occur with the entity.
    pairs = materialize(
        _build_entity_term_pairs(entity_docs, materialize(term_counts, "terms"), policy)
        .where(is_risky(F.least(*count_cols)))
        .groupBy("row", "wording", *join_keys, *count_cols)
        .agg(F.max("near").alias("near")),
        "cooccurrences",
    )
    pair_counts = pairs.groupBy(*join_keys, *count_cols).agg(
        F.count("*").alias("with_both"),
        F.count_distinct("wording").alias("wordings"),
        F.max("near").alias("near"),
    )
    required_contexts = F.when(F.col("near"), policy.min_contexts).otherwise(
        max(policy.min_contexts, 2)
    )
    risky_pairs = pair_counts.where(
        (F.col("wordings") >= required_contexts) & is_risky(F.col("with_both"))
    )
    matched_pairs = salted_lookup(
        pairs, risky_pairs.select(*join_keys), join_keys, "left_semi"
    )
    return matched_pairs.groupBy("row").agg(F.collect_set("term").alias("terms"))


def _build_entity_term_pairs(
    entity_docs: DataFrame, term_counts: DataFrame, policy: PrivacyPolicy
) -> DataFrame:
    """Pair each ``row``'s entities with its counted terms, flagging context-window pairs as ``near``.

    Entities that occur in exactly the same rows share a group key, ``circle``. Their co-occurrence
    counts are identical, so a long address list is paired with its words once, not once per address.
    """
    mentions = entity_docs.select("row", F.inline("contexts"))
    entities = mentions.groupBy("entity").agg(
        F.count("*").alias("with_entity"), F.bit_xor(F.xxhash64("row")).alias("circle")
    )
    mentions = materialize(
        salted_lookup(mentions, entities, ["entity"], "inner"), "mentions"
    )
    mention_cols = ["row", "wording", "circle", "with_entity"]
    window_pairs = mentions.select(
        *mention_cols, F.explode("terms").alias("term"), F.lit(True).alias("near")
    )

    # Pairs outside the window need two texts, so skip entities and terms found in only one document.
    recurring_mentions = (
        mentions.where(F.col("with_entity") > 1).select(*mention_cols).distinct()
    )
    texts = entity_docs.select("row", "text").join(
        recurring_mentions, "row", "left_semi"
    )
    doc_terms = with_text_metrics(
        texts, partial(_extract_distinct_terms, policy), "terms array<long>"
    )
    occurrences = materialize(
        doc_terms.select("row", F.explode("terms").alias("term")), "uses"
    )
    recurring_terms = salted_lookup(
        occurrences, term_counts.where(F.col("with_term") > 1), ["term"], "inner"
    )
    doc_pairs = recurring_terms.join(recurring_mentions, "row").withColumn(
        "near", F.lit(False)
    )
    return salted_lookup(window_pairs, term_counts, ["term"], "inner").unionByName(
        doc_pairs
    )


def _hash_key(value: bytes) -> int:
    return int.from_bytes(blake2b(value, digest_size=8).digest(), "big", signed=True)


def _hash_words(words: Sequence[str]) -> np.ndarray:
    return tokenize_alphanumeric(pa.array(words, pa.string())).hashes()


def _compute_term_keys(
    policy: PrivacyPolicy, words: TokenizedTexts
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's term key and generalisation key, which defaults to the term key."""
    term_keys = words.hashes()
    prefix_keys = ~words.hashes(policy.kept_characters)
    general_keys = np.where(
        words.length > policy.kept_characters, prefix_keys, term_keys
    ).view(np.int64)
    if policy.broader_terms:
        broader_keys = pa.array(
            [_hash_key(term.encode()) for term in policy.broader_terms.values()]
        )
        indices = pc.index_in(
            term_keys, pa.array(_hash_words(list(policy.broader_terms)))
        )
        general_keys = pc.coalesce(broader_keys.take(indices), general_keys).to_numpy()
    return term_keys.view(np.int64), general_keys


def _iter_text_terms(policy: PrivacyPolicy, texts: pa.Array) -> Iterator[_TextTerms]:
    words = tokenize_alphanumeric(texts)
    columns = (
        words.start,
        words.start + words.length,
        *_compute_term_keys(policy, words),
    )
    for start, end in pairwise(words.bounds.tolist()):
        yield _TextTerms(*(column[start:end] for column in columns))


def _extract_distinct_terms(policy: PrivacyPolicy, texts: pa.Array) -> dict:
    return {
        "terms": [
            np.union1d(terms.own, terms.general)
            for terms in _iter_text_terms(policy, texts)
        ]
    }


def _count_terms(policy: PrivacyPolicy, texts: pa.Array) -> dict:
    words = tokenize_alphanumeric(texts)
    terms = np.concatenate(_compute_term_keys(policy, words))
    occurrences = pa.table({"term": terms, "row": np.tile(words.row, 2)})
    counts = occurrences.group_by("term", use_threads=False).aggregate(
        [("row", "count_distinct")]
    )
    return {
        "term": counts["term"].to_numpy(),
        "with_term": counts["row_count_distinct"].to_numpy(),
    }


def _find_mentions(policy: PrivacyPolicy, texts: pa.Array) -> list[list[Mention]]:
    mentions_by_text = find_identifiers(texts)
    if policy.protected_words:
        words = tokenize_alphanumeric(texts)
        hashes = words.hashes()
        for i in np.flatnonzero(np.isin(hashes, _hash_words(policy.protected_words))):
            start = int(words.start[i])
            end = int(words.start[i] + words.length[i])
            mentions_by_text[words.row[i]].append(
                Mention("protected", start, end, str(hashes[i]))
            )
    return mentions_by_text


def _has_entity(policy: PrivacyPolicy, name: str, texts: pa.Array) -> dict:
    return {name: list(map(bool, _find_mentions(policy, texts)))}


def _get_mention_word_ranges(
    terms: _TextTerms, mentions: list[Mention]
) -> tuple[list[range], set[int]]:
    """Return the range of word indices each mention overlaps, and the union of those ranges."""
    starts = terms.end.searchsorted([mention.start for mention in mentions], "right")
    ends = terms.start.searchsorted([mention.end for mention in mentions])
    word_ranges = list(map(range, starts.tolist(), ends.tolist()))
    return word_ranges, set().union(*word_ranges)


def _extract_contexts(policy: PrivacyPolicy, name: str, texts: pa.Array) -> dict:
    mentions_by_text = _find_mentions(policy, texts)
    terms = _iter_text_terms(
        policy, texts.filter(np.array(list(map(bool, mentions_by_text)), bool))
    )
    return {
        name: [
            _extract_text_contexts(policy, next(terms), mentions) if mentions else []
            for mentions in mentions_by_text
        ]
    }


def _extract_text_contexts(
    policy: PrivacyPolicy, terms: _TextTerms, mentions: list[Mention]
) -> list[tuple]:
    """Return (entity key, hash of the text's words, context terms) for each entity in one text."""
    word_ranges, masked_indices = _get_mention_word_ranges(terms, mentions)
    word_indices = range(len(terms.own))
    indices_by_entity = defaultdict(list)
    for mention, word_range in zip(mentions, word_ranges):
        context_indices = word_indices[
            max(word_range.start - policy.window, 0) : word_range.stop + policy.window
        ]
        entity_key = _hash_key(f"{mention.kind}:{mention.value}".encode())
        indices_by_entity[entity_key] += [
            i for i in context_indices if i not in masked_indices
        ]
    wording_hash = _hash_key(terms.own.tobytes())
    contexts = []
    for entity_key, context_indices in indices_by_entity.items():
        term_keys = terms.own[context_indices]
        general_keys = terms.general[context_indices]
        contexts.append(
            (
                entity_key,
                wording_hash,
                sorted({*term_keys.tolist(), *general_keys.tolist()}),
            )
        )
    return contexts


def _sanitize_texts(
    policy: PrivacyPolicy, texts: pa.Array, revealing: pa.Array
) -> dict:
    narrower_keys = _hash_words(list(policy.broader_terms)).view(np.int64).tolist()
    broader_by_key = dict(zip(narrower_keys, policy.broader_terms.values()))
    result = {"sanitized_text": [], "spans": []}
    for text, mentions, terms, risky_keys in zip(
        texts.tolist(),
        _find_mentions(policy, texts),
        _iter_text_terms(policy, texts),
        revealing.tolist(),
    ):
        spans = [
            (kind, start, end, f"[{kind.upper()}]") for kind, start, end, _ in mentions
        ]
        risky_keys = set(risky_keys or ())
        for start, end, term_key, general_key in _find_risky_words(
            terms, mentions, risky_keys
        ):
            if general_key in risky_keys:
                spans.append(("removed", start, end, "[REMOVED]"))
            else:
                truncated = f"{text[start : start + policy.kept_characters]}*"
                spans.append(
                    (
                        "generalized",
                        start,
                        end,
                        broader_by_key.get(term_key) or truncated,
                    )
                )
        spans.sort(key=lambda span: span[1])
        result["sanitized_text"].append(_replace_spans(text, spans))
        result["spans"].append(spans)
    return result


def _find_risky_words(
    terms: _TextTerms, mentions: list[Mention], risky_keys: set[int]
) -> Iterator[tuple]:
    """Return the entries of ``terms`` that have a risky key and do not overlap a mention."""
    _, masked_indices = _get_mention_word_ranges(terms, mentions)
    risky_indices = [
        i
        for i, key in enumerate(terms.own.tolist())
        if key in risky_keys and i not in masked_indices
    ]
    return zip(*(column[risky_indices].tolist() for column in terms))


def _replace_spans(text: str, spans: list[tuple]) -> str:
    """Replace sorted spans in the text. Overlapping spans are merged and use the first replacement."""
    parts, offset = [], 0
    for _, start, end, replacement in spans:
        if start >= offset:
            parts += [text[offset:start], replacement]
        offset = max(offset, end)
    return "".join([*parts, text[offset:]])
