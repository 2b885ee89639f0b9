from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pairgauge.llm.mixing import MixTarget, choose_exponent, mix_sources
from tests.support.compare import index_by_key, to_sorted_tuples
from tests.support.rows import make_dataframe

SIZES = np.array([10.0, 1000.0, 50_000.0])
SOURCES = np.array([1.0, 3.0, 1.0])
SHARES = np.repeat(SIZES, [1, 3, 1]) / (SIZES @ SOURCES)


def temperature_weights(exponent):
    return SHARES**exponent / np.sum(SHARES**exponent)


def entropy(weights):
    return -np.sum(weights * np.log(weights))


def make_corpus(**documents_per_source):
    sources = [
        source for source, count in documents_per_source.items() for _ in range(count)
    ]
    rows = [
        (doc_id, "word " * (doc_id % 10), None if source == "unknown" else source)
        for doc_id, source in enumerate(sources)
    ]
    return make_dataframe(rows, doc_id="bigint", text="string", source="string")


@pytest.mark.parametrize("evenness", [0, 0.3, 0.9, 1])
def test_exponent_achieves_target_entropy(evenness):
    exponent = choose_exponent(SIZES, SOURCES, MixTarget(evenness, max_epochs=1e9))
    target_entropy = (1 - evenness) * entropy(SHARES) + evenness * np.log(5)
    assert entropy(temperature_weights(exponent)) == pytest.approx(target_entropy)


def test_max_epochs_takes_precedence_over_target_entropy():
    exponent = choose_exponent(
        SIZES, SOURCES, MixTarget(evenness=1, max_epochs=3, volume=0.5)
    )
    assert np.max(0.5 * temperature_weights(exponent) / SHARES) == pytest.approx(3)


def test_volume_exceeding_max_epochs_is_rejected():
    with pytest.raises(ValueError, match="max_epochs"):
        MixTarget(max_epochs=1, volume=2)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_each_source_is_sampled_to_its_token_budget_in_epoch_order():
    counts = {"web": 2000, "books": 300, "unknown": 40}
    sampled_pdf = (
        mix_sources(make_corpus(**counts), block_rows=64).fillna("unknown").toPandas()
    )
    exponent = sampled_pdf.exponent[0]
    assert 0 < exponent < 1
    for source, source_pdf in sampled_pdf.groupby("source"):
        weight = counts[source] ** exponent / sum(
            count**exponent for count in counts.values()
        )
        budget = round(weight * 2340 * 5.5)
        assert set(source_pdf.source_budget) == {budget}
        assert abs(source_pdf.n_tokens.sum() - budget) <= 5

        sorted_pdf = source_pdf.sort_values("position")
        midpoints = sorted_pdf.n_tokens.cumsum() - sorted_pdf.n_tokens / 2
        assert np.allclose(sorted_pdf.position, midpoints / budget)
        assert sorted_pdf.epoch.is_monotonic_increasing
        assert not source_pdf.duplicated(["doc_id", "epoch"]).any()
        epoch_counts = Counter(source_pdf.epoch)
        assert all(
            epoch_counts[epoch] == counts[source] for epoch in range(max(epoch_counts))
        )
    assert sampled_pdf.groupby("source").epoch.max().to_dict() == {
        "web": 0,
        "books": 1,
        "unknown": 3,
    }


def test_sampling_depends_on_seed_but_not_partitioning():
    def collect_sample(docs, seed):
        return to_sorted_tuples(
            mix_sources(docs, block_rows=16, seed=seed), "doc_id", "epoch", "position"
        )

    docs = make_corpus(web=200, books=30)
    assert (
        collect_sample(docs, 1)
        == collect_sample(docs.repartition(5), 1)
        != collect_sample(docs, 2)
    )


def test_equal_sized_sources_are_sampled_once_with_custom_token_counts():
    sampled_df = mix_sources(
        make_corpus(a=3, b=3), tokens=F.when(F.col("doc_id") % 3 > 0, 7)
    )
    assert index_by_key(sampled_df, "doc_id", "n_tokens") == {
        0: 1,
        1: 7,
        2: 7,
        3: 1,
        4: 7,
        5: 7,
    }
