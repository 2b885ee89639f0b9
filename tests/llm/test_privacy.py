import re
from hashlib import sha256
from random import Random

import pyarrow as pa
import pytest

from pairgauge.llm.identifiers import find_identifiers
from pairgauge.llm.privacy import PrivacyPolicy, sanitize
from pairgauge.llm.queries import personal_data
from pairgauge.operators.skew import HOT_KEY_ROWS_SETTING
from pairgauge.sources.tables import read_table
from tests.llm.corpus import make_documents, collect_ordered

# All addresses, numbers and names in this file are synthetic.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
BACKGROUND = [f"write to or ask the baker in town number {i}" for i in range(30)]


def is_valid(kind, match):
    digits = [int(digit) for digit in reversed(match) if digit.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        2 * digit - 9 * (digit > 4) for digit in digits[1::2]
    )
    if kind == "ip":
        return max(map(int, match.split("."))) <= 255
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def found_plainly(text):
    return [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]


def test_identifiers_match_regex_reference():
    rng = Random(3)
    fragments = [
        *"a@._-+ (😀",
        "x@y.z",
        "0255",
        "256",
        "1.2.",
        "4111 1111 1111 1111",
        "+1 555 0100123",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(5000)]
    actual = [
        [mention[:3] for mention in row] for row in find_identifiers(pa.array(texts))
    ]
    assert actual == list(map(found_plainly, texts))
    assert {kind for row in actual for kind, _, _ in row} == set(PATTERNS)


def test_identifier_search_does_not_hang_on_long_character_runs():
    text = (
        f"{'a' * 500_000} {'7' * 500_000}.1.1.1 {'7' * 500_000} x@example.org 10.0.0.1"
    )
    assert collect_ordered(sanitize(make_documents([text])), "sanitized_text")[
        0
    ].endswith("7 [EMAIL] [IP]")


@pytest.mark.parametrize("crowd_limit", [1, 10_000])
def test_quasi_identifiers_are_generalized_or_redacted(configure, crowd_limit):
    configure({HOT_KEY_ROWS_SETTING: crowd_limit})
    texts = [
        "Write to Quorble in Bakewick: qb@example.org",
        f"ask QB@example.org, the quorble in bakewick {'or ' * 30}Quorble",
    ]
    assert collect_ordered(
        sanitize(make_documents(texts + BACKGROUND)), "sanitized_text"
    ) == [
        "Write to [REMOVED] in Bak*: [EMAIL]",
        f"ask [EMAIL], the [REMOVED] in bak* {'or ' * 30}[REMOVED]",
        *BACKGROUND,
    ]


@pytest.mark.parametrize(
    ("max_disclosure", "replacement"), [(0.74, "medicine"), (0.76, "zorvex")]
)
def test_max_disclosure_is_fraction_of_entity_information_content(
    max_disclosure, replacement
):
    # The illness has information content log(32 / 2); the drug discloses log(8), or 75% of it.
    texts = ["the Glumpox or zorvex", "zorvex in glumpox", "zorvex", "ask zorvex"]
    texts += [f"aspirin {text}" for text in BACKGROUND[:28]]
    broader_terms = {"zorvex": "medicine", "aspirin": "medicine"}
    policy = PrivacyPolicy(["glumpox"], max_disclosure, broader_terms=broader_terms)
    assert collect_ordered(sanitize(make_documents(texts), policy), "sanitized_text")[
        :3
    ] == [
        f"the [PROTECTED] or {replacement}",
        f"{replacement} in [PROTECTED]",
        "zorvex",
    ]


@pytest.mark.parametrize(("min_contexts", "name"), [(1, "[REMOVED]"), (2, "Quorble")])
def test_duplicate_documents_count_as_one_context(min_contexts, name):
    docs = make_documents(["ask Quorble qb@example.org"] * 3 + BACKGROUND)
    sanitized_df = sanitize(docs, PrivacyPolicy(min_contexts=min_contexts))
    assert collect_ordered(sanitized_df, "sanitized_text")[0] == f"ask {name} [EMAIL]"


@pytest.mark.parametrize("crowd_limit", [1, 10_000])
def test_redacts_distant_name_cooccurring_with_email_in_two_distinct_texts(
    configure, crowd_limit
):
    configure({HOT_KEY_ROWS_SETTING: crowd_limit})
    texts = [f"Quorble Zintar {'or ' * 40}qb@example.org"] * 2
    texts.append(f"Quorble {'the ' * 400}qb@example.org")
    assert collect_ordered(
        sanitize(make_documents(texts + BACKGROUND)), "sanitized_text"
    )[1:3] == [
        f"[REMOVED] Zintar {'or ' * 40}[EMAIL]",
        f"[REMOVED] {'the ' * 400}[EMAIL]",
    ]


def test_sums_near_and_distant_cooccurrences_and_redacts_name_only_in_texts_with_email():
    texts = [
        f"Quorble {'or ' * gap}qb@example.org" for gap in (0, 11, 12, 13, 14, 15, 16)
    ]
    docs = make_documents([*texts, "ask Quorble 10.0.0.1", *BACKGROUND])
    sanitized_texts = collect_ordered(sanitize(docs), "sanitized_text")
    assert [text.split()[0] for text in sanitized_texts[:7]] == ["[REMOVED]"] * 7
    assert sanitized_texts[7] == "ask Quorble [IP]"


def test_overlapping_identifiers_are_all_reported_and_masked_once():
    sanitized_df = sanitize(make_documents(["😀 10.0.0.1@example.org!", None, ""]))
    assert collect_ordered(sanitized_df, "sanitized_text", "spans") == [
        ("😀 [EMAIL]!", [("email", 2, 22, "[EMAIL]"), ("ip", 2, 10, "[IP]")]),
        (None, []),
        ("", []),
    ]


def test_policy_rejects_multiword_terms():
    with pytest.raises(ValueError, match="two words"):
        PrivacyPolicy(protected_words=["two words"])


def test_report_counts_and_hashes_identifier_spans_per_document(spark, small_dir):
    expected = []
    for text in collect_ordered(read_table(spark, small_dir, "documents"), "text"):
        spans = sorted(found_plainly(text), key=lambda span: span[1])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [serialized_spans.count(kind) for kind in PATTERNS]
        expected.append((*counts, sha256(serialized_spans.encode()).hexdigest()))
    columns = [*(f"n_{kind}" for kind in PATTERNS), "base_sha256"]
    assert collect_ordered(personal_data(spark, small_dir), *columns) == expected
