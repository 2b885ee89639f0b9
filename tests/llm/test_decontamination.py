import re
from random import Random

import pytest

from pairgauge.llm.decontamination import strip_contaminated_spans, find_contamination
from tests.llm.corpus import make_documents, collect_ordered, items, generate_text
from tests.support.rows import make_dataframe

RESULT_COLUMNS = ("n_words", "n_hit", "item_ids", "contaminated")


def words_of(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def reference_contamination(text, item_texts):
    words = words_of(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_words in enumerate(map(words_of, item_texts)):
        size = min(len(item_words), 13)
        ngrams = [
            item_words[start : start + size]
            for start in range(len(item_words) - size + 1)
        ]
        for start in range(len(words) if item_words else 0):
            if words[start : start + size] in ngrams:
                hit_positions.update(range(start, start + size))
                item_ids.add(str(item_id))
    return (
        len(words),
        len(hit_positions),
        sorted(item_ids),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 20_000])
def test_contamination_matches_brute_force_reference(max_broadcast_bytes):
    rng = Random(5)
    item_texts = [
        generate_text(f"item{size}", size)
        for size in (1, 2, 5, 12, 13, 14, 20, 30, 40, 41, 42)
    ]
    item_texts += [
        item_texts[7],
        f"{item_texts[6]} more",
        None,
        "",
        "?!",
        "ÉTÉ à Paris 😀",
    ]
    texts = [None, "", "...", "ÉtÉ, À paris 😀", "ÉtÉ_à PARIS-😀"]
    for seed in range(120):
        excerpts = [
            " ".join(t.split()[rng.randrange(3) :])
            for t in rng.sample(item_texts[:13], 2)
        ]
        filler = generate_text(seed, rng.choice([0, 5, 400]))
        texts.append(
            f"{excerpts[0].capitalize()};\n{filler} {excerpts[1].replace(' ', ', ')}"
        )
    result_df = find_contamination(
        make_documents(texts),
        items(item_texts),
        max_broadcast_bytes=max_broadcast_bytes,
    )
    assert collect_ordered(result_df, *RESULT_COLUMNS) == [
        reference_contamination(text, item_texts) for text in texts
    ]


def test_short_item_at_end_of_text_does_not_match_longer_item():
    result_df = find_contamination(
        make_documents(["so the end"]), items(["the end", "the end is near"])
    )
    assert collect_ordered(result_df, *RESULT_COLUMNS) == [(3, 2, ["0"], True)]


def test_five_percent_contamination_threshold_is_inclusive():
    texts = [f"answer key {generate_text(1, num_words)}" for num_words in (38, 39)]
    result_df = find_contamination(make_documents(texts), items(["Answer key"]))
    assert collect_ordered(result_df, "contaminated") == [True, False]


def test_duplicate_items_count_once_and_null_item_ids_are_omitted():
    benchmark_df = make_dataframe(
        [(7, "a b"), (7, "a b"), (None, "c")], item_id="bigint", text="string"
    )
    result_df = find_contamination(make_documents(["a b c d"]), benchmark_df)
    assert collect_ordered(result_df, *RESULT_COLUMNS) == [(4, 3, ["7"], True)]


def test_empty_benchmark_produces_no_hits():
    result_df = find_contamination(make_documents(["a b"]), items([]))
    assert collect_ordered(result_df, *RESULT_COLUMNS) == [(2, 0, [], False)]


def test_stripping_spans_preserves_remaining_text():
    texts = [
        "» Keep THIS. Answer, KEY! And\nthis: answer key",
        "(answer key)",
        "Clean.",
        None,
    ]
    stripped_df = strip_contaminated_spans(make_documents(texts), items(["answer key"]))
    assert collect_ordered(stripped_df, "text") == [
        "» Keep THIS. And\nthis: ",
        "(",
        "Clean.",
        None,
    ]


def test_detects_span_at_end_of_very_long_text():
    result_df = find_contamination(
        make_documents([f"{generate_text(1, 200_000)} {generate_text(2, 30)}"]),
        items([generate_text(2, 30)]),
    )
    assert collect_ordered(result_df, "hit_spans", "contaminated") == [
        ([(200_000, 200_030)], False)
    ]
