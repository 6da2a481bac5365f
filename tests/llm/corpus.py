"""Small synthetic corpora for tests."""

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCS_SCHEMA = "doc_id long, text string"

_SYLLABLES = "ka lo mi ren tas vo dun shi pel gor an it".split()


def prose(seed: int, num_words: int) -> str:
    """Generate deterministic synthetic text. Texts from different seeds share no word 4-grams."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def make_edge_case_documents(first_id: int = 9000) -> list[tuple]:
    """Return documents with null, empty, blank, very long and non-ASCII text, plus a duplicate row and a null ID."""
    texts = [None, "", " \t\n", prose(-1, 150_000), "Ünï 字 😀 \x00 \xa0x", "once more"]
    return [
        *enumerate(texts, first_id),
        (first_id + 5, "once more"),
        (None, "without an id"),
    ]


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add dummy columns to ``df`` whose names collide with columns that an operator creates."""
    return df.withColumns({name: F.lit("extra") for name in column_names})
