import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pairgauge.llm.repetition import (
    RepetitionRules,
    evaluate_repetition,
    build_suffix_array,
)
from tests.llm.corpus import make_documents, collect_ordered, generate_text


def repeated_ngram_positions(words, n):
    ngrams = [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]
    counts = Counter(ngrams)
    starts = [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1]
    return {start + offset for start in starts for offset in range(n)}


def measured_plainly(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    word_chars = sum(map(len, words))
    longest_repeat = 4
    while repeated_ngram_positions(words, longest_repeat + 1):
        longest_repeat += 1
    return (
        len(words),
        word_chars,
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_ngram_positions(words, 8)),
        pytest.approx(
            sum(len(words[i]) for i in repeated_ngram_positions(words, 5))
            / max(word_chars, 1)
        ),
        longest_repeat if longest_repeat >= 5 else 0,
    )


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=40))
def test_suffix_array_sorts_all_suffixes(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(symbols, np.uint64)).tolist() == expected


def test_repetition_metrics_match_brute_force():
    rng = Random(1)
    fragments = ["a ", "b ", "a ", "b\n", "é😀 ", "#|\t", "\n", "a b "]
    texts = [
        "".join(rng.choices(fragments[: rng.randint(1, 8)], k=rng.randrange(90)))
        for _ in range(200)
    ]
    texts += ["", " \n \n ", "x " * 7, "x " * 8, "x " * 9, "A b c d e a b c d e"]
    columns = "n_words word_chars n_symbols n_dup_lines n_repeat_words repeat_fraction longest_repeat"
    actual = collect_ordered(
        evaluate_repetition(make_documents(texts)), *columns.split()
    )
    assert actual == list(map(measured_plainly, texts))


def test_each_rule_rejects_independently():
    expected_by_text = {
        generate_text(0, 200): (False, True),
        None: (True, False),
        generate_text(1, 19): (True, False),
        generate_text(1, 20): (False, True),
        f"{generate_text(2, 20)} {generate_text(3, 60)} {generate_text(2, 20)}": (
            True,
            False,
        ),
        " ".join(f"{generate_text(4, 6)} {i}" for i in range(20)): (False, False),
        f"{generate_text(5, 201)} {generate_text(6, 3000)} {generate_text(5, 201)}": (
            False,
            False,
        ),
        f"{generate_text(5, 200)} {generate_text(6, 3000)} {generate_text(5, 200)}": (
            False,
            True,
        ),
    }
    actual = collect_ordered(
        evaluate_repetition(make_documents(expected_by_text)), "base_failed", "kept"
    )
    assert actual == list(expected_by_text.values())


def test_repeat_spans_cover_all_occurrences_within_document_boundaries():
    texts = ["😀 one two, then one two, end", "one two,", "one two, one two,"]
    result_df = evaluate_repetition(
        make_documents(texts).coalesce(1), RepetitionRules(min_repeat=2)
    )
    assert collect_ordered(result_df, "repeat_spans") == [
        [(2, 10), (16, 24)],
        [],
        [(0, 17)],
    ]


def test_long_texts_are_not_truncated():
    texts = [
        "again " * 200_000,
        f"{generate_text(1, 300)} {generate_text(2, 200_000)} {generate_text(1, 300)}",
    ]
    actual = collect_ordered(
        evaluate_repetition(make_documents(texts)), "n_repeat_words", "longest_repeat"
    )
    assert actual == [(200_000, 199_999), (600, 300)]
