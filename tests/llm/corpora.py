"""Small test corpora and helpers. All text in these tests is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Row, SparkSession

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

Texts = Mapping[int, str | None]


def random_text(words: int, seed: int, vocabulary: int = 5000) -> str:
    """Generate random words. With a large vocabulary, different seeds share no passages."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


def replace_words(text: str, positions: Iterable[int], prefix: str = "x") -> str:
    """Replace the words at the given positions with new tokens."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"{prefix}{position}"
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def make_documents(spark: SparkSession, texts: Texts | list) -> DataFrame:
    """Build English documents from one source, in several partitions. Lists get ids from 0."""
    id_text_pairs = texts.items() if isinstance(texts, Mapping) else enumerate(texts)
    rows = [
        (doc_id, text, "en", "web", len(text or "")) for doc_id, text in id_text_pairs
    ]
    return make_df(spark, DOCUMENT_SCHEMA, rows).repartition(3)


def collect_by_id(df: DataFrame) -> dict[int, Row]:
    """Collect rows into a dict keyed by `doc_id`, asserting that the ids are unique."""
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


EDGE_CASE_TEXTS: Texts = {
    -(2**62): random_text(60, 1),
    -1: None,
    0: "",
    1: " \t\r\n\x0b\x0c\n",
    2: "one",
    3: "ONE\n",
    4: "Ünï çödé ΟΔΟΣ İ K 𝔈 山川 é \x00 \x1c \x85 <|endoftext|> it's 12",
    5: "again " * 300,
    6: random_text(30_000, 2),
    7: "x" * 20_000,
    2**62: random_text(60, 1),
}
