"""Helpers for building small test corpora. All texts, names and addresses are synthetic."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support.rows import make_dataframe

_SYLLABLES = "ba ko mi tu ren sol da vi no pe lar gu ché ña wo zi".split()
TOXIC_WORDS = ("snorkit", "blighox", "frizzup", "quidnuk")

# Output and intermediate column names that could collide with columns in an input corpus.
CONFLICTING_COLUMNS = """
    block classes contaminated contexts copy count digest epoch evidence features first_slot fold
    found hash held_out key kept lane lang_pred licenses measures n_tokens n_words position
    predicted prediction probability row score set shard size slot spans start terms tokens toxic
    turn within word words _salt a.b
""".split()


def generate_text(seed: object, num_words: int) -> str:
    """Generate ``num_words`` synthetic words, deterministically for a given seed."""
    rng = Random(str(seed))
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(words)


def generate_toxic_text(seed: object) -> str:
    """Generate synthetic text ending in three words from ``TOXIC_WORDS``."""
    return " ".join(
        [generate_text(seed, 40), *Random(str(seed)).sample(TOXIC_WORDS, 3)]
    )


def replace_random_words(text: str, seed: object, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = Random(str(seed)), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def make_documents(texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential ``doc_id`` values starting at 0."""
    return make_dataframe(list(enumerate(texts)), doc_id="bigint", text="string")


def items(texts: Iterable[str | None]) -> DataFrame:
    return make_documents(texts).withColumnRenamed("doc_id", "item_id")


def make_labels(labels: Iterable[int | None]) -> DataFrame:
    return make_dataframe(list(enumerate(labels)), doc_id="bigint", toxic="int")


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")))


def collect_ordered(df: DataFrame, *columns: str) -> list:
    """Collect the values of one column, or tuples of several, ordered by ``doc_id``."""
    rows = sorted(df.select("doc_id", *columns).collect(), key=lambda row: row[0])
    return [row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows]
