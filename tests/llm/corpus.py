"""Test documents and helpers. All text defined here is synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests import made_up

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "key row count size score copies data group label words place root kept n_tokens tie a.b"
).split()


def generate_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    """Generate text by sampling words uniformly from a vocabulary."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def replace_words(text: str, *positions: int, mark: str = "other") -> str:
    """Replace the word at each given position with ``mark`` followed by that position."""
    return " ".join(
        f"{mark}{i}" if i in positions else word for i, word in enumerate(text.split())
    )


def split_words(text: str | None) -> list[bytes]:
    """Tokenize on ASCII whitespace, lowercasing only A-Z."""
    return (text or "").encode().lower().split()


LONG_TEXT = generate_text(0, 400_000)

# Rows of (doc_id, text, source) with nulls, duplicates, ties and unusual characters.
EDGE_CASE_ROWS = [
    (-5, "One", "a"),
    (1, None, None),
    (2, "", "a"),
    (3, " \t\n\x0b\x0c\r ", "b"),
    (4, "  ÉCOLE école İ 中文 𝒜 \0 \x1c▁ <s> <|endoftext|> it's.\n\nEnd ", ""),
    (5, LONG_TEXT, "b"),
    (6, generate_text(1, 40), "a"),
    (6, generate_text(1, 40), "a"),
    (7, generate_text(1, 40), None),
    (8, generate_text(2, 30), "c"),
    (8, generate_text(3, 35), "c"),
    (None, generate_text(4, 20), "a"),
    (None, None, None),
    (2**40, "oNE\n", "é"),
]


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, source]) rows, plus columns with conflicting names."""
    padded_rows = [(*row, "web")[:3] for row in rows]
    df = made_up.table(spark, padded_rows, "doc_id long, text string, source string")
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def read_fixture_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read the rows of a Parquet table in ``data_dir`` without Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
