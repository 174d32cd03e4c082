"""Synthetic corpora, and tokenization helpers shared by the brute-force reference implementations."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession

from stormwarden.operators.frames import extend, create_local_frame

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score found row spans cut shard size bits node n word start n_words n_removed ids directory license _key _salt"
).split()

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(n_words: int, seed: int, alphabet: str = "aeioustnrl") -> str:
    """Generate random text with about ten words per sentence."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


EDGE_CASE_TEXTS = {
    -5: "a negative id",
    0: None,
    1: "",
    2: " \t\r\n\v\f ",
    3: "One plain sentence. And another one!\nA third, on its own line.",
    4: "One plain sentence. And another one!\nA third, on its own line.",
    5: "word",
    6: "  Éclair ÉCLAIR straße İstanbul 日本語のテキスト 🙂🙂 e\u0301 a\xa0b \xa0 c\u3000\u3000d \x85e \x00 \x1c x  ",
    7: "12345 !!! ... 6.7",
    8: generate_text(60_000, seed=8),
    9: "x" * 3000 + "y1" * 500,
    10: "it's we'll <|endoftext|> 'quoted' \x01 \x02 end.\n\n\n",
    2**40: "again " * 500,
}


def make_corpus_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a three-partition DataFrame of documents, with extra columns to expose name collisions."""
    documents = create_local_frame(
        spark, rows, "doc_id bigint, text string"
    ).repartition(3)
    return extend(documents, **dict.fromkeys(CONFLICTING_COLUMNS, "'extra'"))


def collect_by_doc_id(df: DataFrame) -> dict[int, Row]:
    """Collect rows into a dict keyed by ``doc_id``, asserting that rows with the same ID are equal."""
    rows = df.collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert all(rows_by_id[row.doc_id] == row for row in rows)
    return rows_by_id


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").translate(_ASCII_LOWERCASE_TABLE))
