from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from pairgauge.llm import tiles
from pairgauge.llm.minhash import (
    LshBanding,
    JaccardJoinConfig,
    choose_banding,
    signatures,
)
from pairgauge.llm.queries import near_duplicate_classes
from pairgauge.llm.similarity import drop_near_duplicates, find_similarity_classes
from pairgauge.operators.skew import HOT_KEY_ROWS_SETTING
from pairgauge.sources.tables import read_table
from tests.llm.corpus import (
    make_documents,
    replace_random_words,
    collect_ordered,
    generate_text,
)

RESULT_COLUMNS = ("class_id", "class_size", "n_links")


def reference_similarity_clusters(texts):
    shingle_sets = []
    inverted_index = defaultdict(list)
    for doc_id, text in enumerate(texts):
        words = (text or "").lower().split()
        shingle_sets.append(
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        )
        for shingle in shingle_sets[-1]:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for doc_ids in inverted_index.values() for pair in combinations(doc_ids, 2)
    )
    labels, degrees = list(range(len(texts))), Counter()
    for (a, b), overlap in overlaps.items():
        if 5 * overlap >= 4 * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap):
            degrees.update((a, b))
            min_label, max_label = sorted((labels[a], labels[b]))
            labels = [min_label if label == max_label else label for label in labels]
    return [
        (label, labels.count(label), degrees[doc_id])
        for doc_id, label in enumerate(labels)
    ]


def numbered_words(prefix, start, stop):
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


def test_chooses_most_selective_banding_that_meets_target_recall():
    assert choose_banding(0.8, 0.9999, 128) == LshBanding(bands=24, rows=5)
    assert LshBanding(23, 5).recall(0.8) < 0.9999
    assert choose_banding(1.0, 0.9999, 16) == LshBanding(bands=1, rows=16)
    with pytest.raises(ValueError, match="too few"):
        choose_banding(0.1, 0.9999, 16)


def test_band_collision_rate_matches_theoretical_probability():
    texts = [
        numbered_words(f"p{pair}w", 0, size)
        for pair in range(1000)
        for size in (84, 104)
    ]
    buckets = np.array(signatures(5, LshBanding(24, 5), pa.array(texts))["buckets"])
    collisions = buckets[::2] == buckets[1::2]
    assert collisions.mean() == pytest.approx(0.8**5, abs=0.015)
    assert collisions.any(axis=1).mean() >= 0.998


@pytest.mark.usefixtures("as_on_a_cluster")
def test_clusters_match_brute_force_for_large_groups_chains_and_edge_cases(configure):
    configure({HOT_KEY_ROWS_SETTING: 20})
    near_duplicates = [
        replace_random_words(generate_text("crowd", 150), seed, 1 + seed % 4)
        for seed in range(70)
    ]
    chain = [numbered_words("c", start, start + 104) for start in range(0, 160, 8)]
    threshold_cases = [numbered_words("t", 0, size) for size in (84, 104, 130)]
    with_footer = [
        f"{generate_text(seed, 25)} {generate_text('footer', 60)}" for seed in range(30)
    ]
    short_texts = [
        None,
        "",
        " \n",
        "Two words",
        "two  WORDS",
        "two words more",
        "!!!",
        "???",
    ]
    long_text = generate_text("long", 60_000)
    long_texts = [
        long_text,
        replace_random_words(long_text, 0, 500),
        f"{long_text[:200_000]} {generate_text('end', 30_000)}",
    ]
    texts = [
        *near_duplicates,
        *chain,
        *threshold_cases,
        *with_footer,
        *short_texts,
        *long_texts,
    ]
    texts += [near_duplicates[0]] * 40
    clusters_df = find_similarity_classes(
        make_documents(texts), JaccardJoinConfig(block_size=8)
    )
    expected = reference_similarity_clusters(texts)
    assert collect_ordered(clusters_df, *RESULT_COLUMNS) == expected
    deduplicated_df = drop_near_duplicates(
        make_documents(texts), JaccardJoinConfig(block_size=8)
    )
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == sorted(
        {row[0] for row in expected}
    )


def test_large_near_duplicate_group_skips_pairwise_verification(monkeypatch):
    monkeypatch.setattr(tiles, "_verify", None)
    texts = [f"{generate_text('form letter', 300)} {i}" for i in range(1500)]
    assert (
        collect_ordered(find_similarity_classes(make_documents(texts)), *RESULT_COLUMNS)
        == [(0, 1500, 1499)] * 1500
    )


def test_sample_document_clusters_match_reference(spark, sample_dir):
    texts = collect_ordered(read_table(spark, sample_dir, "documents"), "text")
    assert collect_ordered(
        near_duplicate_classes(spark, sample_dir), *RESULT_COLUMNS
    ) == reference_similarity_clusters(texts)
