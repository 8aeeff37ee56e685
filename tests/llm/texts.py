"""Synthetic documents and shared helpers for the LLM tests."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.building import table

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row row_id row_hash fingerprint text_sha256 folded root spans start stop key shard ids length "
    "serial count position kept score token digest payload vector"
).split()
SYLLABLES = "an be co dé er fü go ha in ju ka lo mi ñu or pa".split()


def generate_text(
    seed: int, num_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, blanks, duplicates, extreme IDs, multibyte text and a long text."""
    base_text = generate_text(1, 150)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n"),
        (4, "Word"),
        (5, base_text),
        (6, base_text.upper()),
        (7, base_text.replace("a", "A")),
        (8, f"{base_text} and more"),
        (9, generate_text(2, 80)),
        (9, generate_text(2, 80)),
        (10, generate_text(3, 60)),
        (10, generate_text(4, 60)),
        (None, generate_text(5, 70)),
        (None, "word"),
        (-(2**63), "日本語 🙂🙂 \u00a0 \u2003x\x00y <|endoftext|> it's  \n\n two "),
        (2**63 - 1, "a" * 3000),
        (11, generate_text(6, 40_000)),
    ]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a multi-partition `doc_id, text` DataFrame with extra, conflicting column names."""
    return with_conflicting_columns(
        table(spark, "doc_id long, text string", rows).repartition(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Return the rows as a multiset of tuples for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def encode_utf8(text: str | None) -> bytes:
    return (text or "").encode()
