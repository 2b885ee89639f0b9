"""Test every operator with nulls, duplicate rows, column name collisions and empty input."""

import subprocess
import sys
from collections import Counter

import pytest
from pyspark import cloudpickle

from pairgauge.llm import (
    language,
    licenses,
    privacy,
    repetition,
    similarity,
    tiles,
    warc,
)
from pairgauge.llm.decontamination import find_contamination
from pairgauge.llm.mixing import MixTarget, mix_sources
from pairgauge.llm.sharding import assign_shards
from pairgauge.llm.toxicity import score_toxicity
from tests.llm.corpus import CONFLICTING_COLUMNS, items, with_conflicting_columns
from tests.support.compare import to_sorted_tuples
from tests.support.rows import make_dataframe

# The email address is synthetic.
DUPLICATE_ROW = (1, "answer key for qb@example.org, all rights reserved", "en", "web")
ROWS = [
    DUPLICATE_ROW,
    DUPLICATE_ROW,
    (1, "another text under the same id", "de", "web"),
    (None, DUPLICATE_ROW[1], None, None),
    (None, None, None, None),
    (2, None, "en", "books"),
    (3, "", "", ""),
]
OPERATORS = {
    "sanitized_text spans": lambda docs, _: privacy.sanitize(docs),
    "lang_pred score margin": lambda docs, _: language.identify_language(
        docs, language.train_language_profiles(docs)
    ),
    "n_words kept": lambda docs, _: repetition.evaluate_repetition(docs),
    "score predicted": score_toxicity,
    "licenses": lambda docs, _: licenses.scan_licenses(docs),
    "n_tokens epoch position": lambda docs, _: mix_sources(docs, MixTarget(evenness=0)),
    "size shard slot": lambda docs, _: assign_shards(docs, 3),
    "n_hit n_words contaminated": lambda docs, _: find_contamination(
        docs, items(["answer key"])
    ),
}


def table(rows):
    docs = make_dataframe(
        rows, doc_id="bigint", text="string", lang="string", source="string"
    )
    return with_conflicting_columns(docs)


@pytest.mark.parametrize("added", OPERATORS)
def test_operators_preserve_rows_and_passthrough_columns(rudeness_model, added):
    docs, added_columns = table(ROWS), added.split()
    result_df = OPERATORS[added](docs, rudeness_model)
    assert len(set(map(str.lower, result_df.columns))) == len(result_df.columns)

    rows = result_df.collect()
    assert Counter(
        (row.doc_id, row.text, row.lang, row.source) for row in rows
    ) == Counter(ROWS)
    assert all(
        row[name] == "mine"
        for row in rows
        for name in set(CONFLICTING_COLUMNS) - set(added_columns)
    )
    assert all(row[name] != "mine" for row in rows for name in added_columns)
    assert (
        len(
            {
                repr(row[added_columns[0]])
                for row in rows
                if row.text == DUPLICATE_ROW[1]
            }
        )
        == 1
    )


@pytest.mark.parametrize("added", OPERATORS)
def test_empty_input_returns_empty_output(rudeness_model, added):
    assert (
        OPERATORS[added](table([]), rudeness_model).select(*added.split()).collect()
        == []
    )


def test_similarity_join_handles_duplicate_rows_and_null_ids():
    assert to_sorted_tuples(similarity.find_similarity_classes(table(ROWS))) == [
        (None, 1, 3, 2),
        (None, 2, 3, 2),
        (1, 1, 1, 0),
        (1, 1, 3, 2),
        (1, 1, 3, 2),
        (2, 2, 3, 2),
        (3, 2, 3, 2),
    ]
    assert similarity.find_similarity_classes(table([])).collect() == []


def test_executor_functions_unpickle_without_package_installed():
    functions = [
        language._predict_languages,
        licenses._scan_texts,
        privacy._sanitize_texts,
        repetition._measure,
        tiles._verify,
        warc._write_records,
        warc._read_records,
    ]
    load_script = "import pickle, sys; sys.modules['pairgauge'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", load_script],
        input=cloudpickle.dumps(functions),
        check=True,
    )
