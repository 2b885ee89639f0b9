"""Skew tests where half of the rows are identical, so hash partitioning cannot distribute them."""

import numpy as np
import pytest

from pairgauge.llm.decontamination import find_contamination
from pairgauge.llm.mixing import mix_sources
from pairgauge.llm.sharding import assign_shards
from pairgauge.operators.skew import HOT_KEY_ROWS_SETTING
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    items,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import to_sorted_tuples
from tests.support.plans import measure_largest_task_share
from tests.support.rows import make_dataframe

NUM_DUPLICATES = 1000
DUPLICATE_TEXT = "page not found"


@pytest.fixture(params=[None, -1], ids=["without_id", "with_one_id"])
def docs(request, configure, as_on_a_cluster):
    configure({HOT_KEY_ROWS_SETTING: 40})
    rows = [(request.param, DUPLICATE_TEXT, "web")] * NUM_DUPLICATES
    rows += [
        (doc_id, generate_text(doc_id, 20), "web") for doc_id in range(NUM_DUPLICATES)
    ]
    return with_conflicting_columns(
        make_dataframe(rows, doc_id="bigint", text="string", source="string")
    )


def find_overwritten_columns(pdf):
    return {column for column in CONFLICTING_COLUMNS if set(pdf[column]) != {"mine"}}


def test_mixing_distributes_duplicates_across_tasks(docs):
    mixed_df = mix_sources(docs, block_rows=16)
    assert measure_largest_task_share(mixed_df) < 0.3

    mixed_pdf = mixed_df.toArrow().to_pandas().sort_values("position")
    assert (len(mixed_pdf), sum(mixed_pdf.text == DUPLICATE_TEXT)) == (
        2 * NUM_DUPLICATES,
        NUM_DUPLICATES,
    )
    token_midpoints = mixed_pdf.n_tokens.cumsum() - mixed_pdf.n_tokens / 2
    assert np.allclose(mixed_pdf.position, token_midpoints / mixed_pdf.source_budget)
    assert find_overwritten_columns(mixed_pdf) == {"n_tokens", "epoch", "position"}


def test_slot_assignment_distributes_duplicates_in_one_shard_across_tasks(docs):
    sharded_df = assign_shards(docs, 2)
    assert measure_largest_task_share(sharded_df) < 0.3

    pdf = sharded_df.toArrow().to_pandas()
    assert pdf.shard[pdf.text == DUPLICATE_TEXT].value_counts().tolist() == [
        NUM_DUPLICATES
    ]
    assert len(pdf) == 2 * NUM_DUPLICATES
    assert all(
        sorted(shard_pdf.slot) == list(range(len(shard_pdf)))
        for _, shard_pdf in pdf.groupby("shard")
    )
    assert find_overwritten_columns(pdf) == {"size", "shard", "slot"}


def test_duplicates_do_not_inflate_contamination_hits(docs):
    contaminated_df = find_contamination(docs, items(["Not found"])).where(
        "contaminated"
    )
    assert (
        to_sorted_tuples(contaminated_df, "text", "n_words", "n_hit")
        == [(DUPLICATE_TEXT, 3, 2)] * NUM_DUPLICATES
    )
