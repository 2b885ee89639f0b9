from importlib.resources import files
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pairgauge.llm.license_texts import Template, build_standard_templates
from pairgauge.llm.licenses import AlignmentBands, align, scan_licenses, winnow
from tests.llm.corpus import (
    make_documents,
    replace_random_words,
    collect_ordered,
    generate_text,
)

MIT = next(
    template.text
    for template in build_standard_templates()
    if template.license == "MIT"
)
SEQUENCES = st.lists(st.integers(0, 3), max_size=12).map(np.array)
SHIFTS = st.lists(st.integers(-12, 12), min_size=2, max_size=2).map(sorted)


def reference_alignment_score(template, text, low=-12, high=12):
    scores = np.zeros((len(template) + 1, len(text) + 1), int)
    for row, template_word in enumerate(template, 1):
        for column, text_word in enumerate(text, 1):
            diagonal_score = scores[row - 1, column - 1] + (
                2 if template_word == text_word else -1
            )
            gap_score = max(scores[row - 1, column], scores[row, column - 1]) - 1
            scores[row, column] = max(0, diagonal_score, gap_score) * (
                low <= column - row <= high
            )
    return scores.max()


def names(scanned_df):
    return [
        [match.license for match in matches]
        for matches in collect_ordered(scanned_df, "licenses")
    ]


@settings(database=None, deadline=None)
@given(SEQUENCES, SEQUENCES)
def test_wide_band_score_matches_full_alignment(template, text):
    band = AlignmentBands(*np.transpose([(-12, 12, 0, len(text))]))
    assert align(template, text, band).score == reference_alignment_score(
        template, text
    )


@settings(database=None, deadline=None)
@given(SEQUENCES, st.lists(st.tuples(SEQUENCES, SHIFTS), min_size=1, max_size=4))
def test_batched_alignment_respects_per_band_shifts_and_text_bounds(template, cases):
    bands, start = [], 0
    for text, (low, high) in cases:
        bands.append((start + low, start + high, start, start + len(text)))
        start += len(text)
    texts = np.concatenate([text for text, _ in cases])
    alignments = align(template, texts, AlignmentBands(*np.transpose(bands)))
    assert list(alignments.score) == [
        reference_alignment_score(template, text, *band) for text, band in cases
    ]


def test_any_shared_seventeen_letter_substring_has_common_fingerprint():
    code_points = np.array(Random(1).choices(range(97, 123), k=2000), np.uint32)
    fingerprints = set(winnow(code_points)[1])
    assert len(fingerprints) < 0.3 * len(code_points)
    for start in range(len(code_points) - 16):
        assert set(winnow(code_points[start : start + 17])[1]) & fingerprints


def test_each_template_matches_only_its_own_license():
    templates = build_standard_templates()
    texts = [
        f"{generate_text(1, 30)}\n{template.text}\n{generate_text(2, 30)}"
        for template in templates
    ]
    assert names(scan_licenses(make_documents(texts))) == [
        [template.license] for template in templates
    ]


def test_coverage_and_spans_tolerate_reformatting_edits_and_insertions():
    words = MIT.split()
    variants = [
        "\n * ".join(words).upper(),
        " ".join(
            [words[0], replace_random_words(" ".join(words[1:-1]), 3, 16), words[-1]]
        ),
        " ".join([*words[:70], generate_text(3, 12), *words[70:]]),
    ]
    actual = collect_ordered(
        scan_licenses(make_documents(f"😀 {body} end" for body in variants)), "licenses"
    )
    assert actual == [
        [("MIT", pytest.approx(coverage, abs=0.015), 2, 1 + len(body))]
        for body, coverage in zip(variants, [1, 0.9, 1])
    ]


@pytest.mark.parametrize("inserted", [20, 100, 5000])
def test_license_fully_matches_across_inserted_paragraph(inserted):
    notice = next(
        template.text
        for template in build_standard_templates()
        if template.license == "GPL-3.0"
    )
    cases = [
        ("MIT", MIT, "The above copyright"),
        ("MIT", MIT, "The Software is provided"),
        ("GPL-3.0", notice, "This program is distributed"),
    ]
    texts = [
        text.strip().replace(anchor, f"{generate_text(4, inserted)}\n{anchor}")
        for _, text, anchor in cases
    ]
    assert collect_ordered(
        scan_licenses(make_documents(texts).coalesce(1)), "licenses"
    ) == [[(name, 1.0, 0, len(text) - 1)] for (name, _, _), text in zip(cases, texts)]


def test_fragments_are_chained_in_order_within_same_document_and_occurrence():
    head = " ".join(MIT.split()[:80])
    tail = " ".join(MIT.split()[80:])
    split_license = f"{head} {generate_text(5, 200)} All rights reserved. {tail} "
    texts = [head, tail, f"{tail} {generate_text(5, 200)} {head}", split_license * 2]
    actual = names(scan_licenses(make_documents(texts).coalesce(1)))
    assert actual == [[], [], [], ["MIT", "All-Rights-Reserved"] * 2]


def test_detects_long_licenses_from_full_text():
    license_ids = [
        "Apache-2.0",
        "CC0-1.0",
        "GPL-2.0",
        "GPL-3.0",
        "LGPL-2.1",
        "LGPL-3.0",
        "MPL-2.0",
    ]
    texts = [
        (files("pairgauge.llm") / f"license_files/{name}.txt").read_text()
        for name in license_ids
    ]
    texts.append(texts[0].partition("APPENDIX")[0])
    actual = collect_ordered(
        scan_licenses(make_documents(texts).coalesce(1)), "licenses"
    )
    for name, text, (match,) in zip([*license_ids, "Apache-2.0"], texts, actual):
        assert match.license == name
        assert not any(map(str.isalnum, text[: match.start] + text[match.end :]))
    assert [match.coverage for (match,) in actual[:-1]] == [1.0] * len(license_ids)


def test_unlicense_match_includes_last_line():
    text = next(
        template.text
        for template in build_standard_templates()
        if template.license == "Unlicense"
    )
    [[match]] = collect_ordered(scan_licenses(make_documents([text])), "licenses")
    assert text[: match.end].endswith("unlicense.org")


def test_license_reference_allows_varied_wording_but_requires_exact_name():
    expected = {
        "licensed under the terms of the MIT License": ["MIT"],
        "dual licensed under the terms of the Apache License, Version 2.0": [
            "Apache-2.0"
        ],
        "released to all under the terms and conditions of CC BY-SA 4.0": [
            "CC-BY-SA-4.0"
        ],
        "provided under the Mozilla Public License, version 2.0": ["MPL-2.0"],
        "licensed under the MIT License or the Apache License 2.0": [
            "MIT",
            "Apache-2.0",
        ],
        "licensed under the terms of the Apache License, Version 1.1": [],
        "licensed under the GNU Library General Public License, version 2": [],
        "an essay about the MIT License": [],
        "It was released under the bridge. Nobody read the MIT License": [],
    }
    scanned_df = scan_licenses(make_documents(expected).coalesce(1))
    assert names(scanned_df) == list(expected.values())
    assert collect_ordered(scanned_df, "licenses")[0] == [("MIT", 1.0, 0, 43)]


def test_fragments_and_unknown_licenses_do_not_match():
    # The license names are fictional.
    texts = [
        None,
        "",
        MIT[:300],
        "Released under the MYT License.",
        "All rights",
        "reserved.",
    ]
    assert names(scan_licenses(make_documents(texts).coalesce(1))) == [[]] * 6


def test_detects_all_notices_in_order_in_very_long_text():
    text = f"All rights reserved. {MIT} {MIT} {generate_text(1, 200_000)} Licensed under CC BY-NC 4.0."
    actual = names(scan_licenses(make_documents([text])))
    assert actual == [["All-Rights-Reserved", "MIT", "MIT", "CC-BY-NC-4.0"]]


def test_detects_every_occurrence_when_all_documents_are_licenses():
    texts = [MIT] * 200 + [MIT * 50]
    assert names(scan_licenses(make_documents(texts).coalesce(1))) == [
        ["MIT"]
    ] * 200 + [["MIT"] * 50]


def test_custom_templates_replace_defaults_and_ties_use_first_template():
    # Fictional license terms.
    terms = "For use inside the guild only"
    templates = [Template("Guild", terms), Template("Twin", terms)]
    assert names(scan_licenses(make_documents([f"{terms}. {MIT}"]), templates)) == [
        ["Guild"]
    ]
    with pytest.raises(ValueError, match="fewer than 17"):
        scan_licenses(make_documents([]), [Template("Short", "Do not copy")])
