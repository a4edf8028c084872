"""Small test corpora. All texts are synthetic."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.session import create_small_df

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = "doc leaks result verdict best found size count row_id row_print dropped rest block score keep _salt".split()

_SYLLABLES = "ka lo mi ra ten su vor pel an di qua es".split()
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words, with a few frequent words and many rare ones."""
    rng = random.Random(seed)

    def generate_word() -> str:
        word = "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 1, 1, 2, 2, 3])))
        return word + rng.choice([""] * 9 + ["."])

    return " ".join(generate_word() for _ in range(num_words))


EDGE_CASE_TEXTS = [
    *[
        None,
        "",
        " ",
        "\n",
        "\t\r\n\x0b\x0c ",
        "a",
        "A",
        "one two",
        "One  TWO\n",
        "İÉ ß \U0001f600 漢字 x",
        "nul\x00byte",
    ],
    *[
        "▁marked ▁ <|endoftext|>",
        "x" * 30_000,
        "ha " * 5_000,
        generate_text(99, 30_000),
    ],
]


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from `(doc_id, text[, lang])` rows and add `CONFLICTING_COLUMNS`."""
    docs = create_small_df(
        spark,
        [(*row, "en")[:3] for row in rows],
        "doc_id bigint, text string, lang string",
    )
    return docs.withColumns(
        {name: F.lit("clash") for name in CONFLICTING_COLUMNS}
    ).repartition(3)


def make_edge_case_rows(first_id: int = 0) -> list[tuple]:
    """Return `EDGE_CASE_TEXTS` with IDs, plus a duplicate row, a duplicate ID with different text, and a null ID."""
    rows = list(enumerate(EDGE_CASE_TEXTS, first_id))
    return [
        *rows,
        rows[7],
        (first_id + 5, "another text under one id"),
        (None, "a text without an id"),
    ]


def ascii_lower(text: str) -> str:
    return text.translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text or ""))
