"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Mapping
from pathlib import Path

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

Texts = Mapping[int, str | None]

EDGE_CASE_TEXTS = [
    *(None, "", " ", "\n\n", "\t\v\f\r", "one", "One two", "a\0b \0", "x" * 5_000),
    "no\N{NO-BREAK SPACE} break\N{NEXT LINE}\n\N{IDEOGRAPHIC SPACE} \N{LINE SEPARATOR}\n\nend \x1c",
    "ÉCOLE école İ ẞ e\N{COMBINING ACUTE ACCENT} 漢字かな 😀😀 \N{REPLACEMENT CHARACTER}",
    "it's 12,5... isn't it?!  \n\n<|endoftext|> a<|endoftext|>. 'll\r\n",
]
# Possible input column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    *(
        "count",
        "size",
        "line",
        "lines",
        "position",
        "n_lines",
        "keep",
        "document",
        "row",
        "seeds",
    ),
    *(
        "private",
        "tokens",
        "grade",
        "bucket",
        "a",
        "component",
        "address",
        "item_id",
        "_salt",
    ),
)


def documents(spark: SparkSession, texts: Texts | Iterable[tuple]) -> DataFrame:
    """Build a two-partition DataFrame of (doc_id, text) plus ``CONFLICTING_COLUMNS``."""
    rows = texts.items() if isinstance(texts, Mapping) else texts
    return with_conflicting_columns(
        make_df(spark, rows, "doc_id long, text string").coalesce(2)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a constant string column for each name in ``CONFLICTING_COLUMNS``."""
    return df.withColumns({name: lit("theirs") for name in CONFLICTING_COLUMNS})


def assign_random_ids(
    texts: Iterable[str | None], seed: int = 0
) -> dict[int, str | None]:
    """Key the texts by unique random IDs, which may be negative or exceed 32 bits."""
    texts = list(texts)
    ids = random.Random(seed).sample(range(-(2**40), 2**41, 2**22 + 1), len(texts))
    return dict(zip(ids, texts))


def generate_words(
    rng: random.Random, num_words: int, vocabulary: int = 5_000
) -> list[str]:
    """Sample ``num_words`` synthetic words from a vocabulary of the given size."""
    return [f"w{rng.randrange(vocabulary)}" for _ in range(num_words)]


def apply_random_edits(
    rng: random.Random, items: Iterable[str], num_edits: int, alphabet: list[str]
) -> list[str]:
    """Apply ``num_edits`` random insertions, deletions or substitutions to words or characters."""
    items = list(items)
    for _ in range(num_edits):
        position = rng.randrange(len(items) + 1)
        num_deleted, num_inserted = rng.choice([(0, 1), (1, 0), (1, 1)])
        items[position : position + num_deleted] = rng.choices(alphabet, k=num_inserted)
    return items


def words_of(text: str | None) -> list[str]:
    """Split the text into words on ASCII whitespace."""
    return re.findall(r"[^ \t-\r]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase only the ASCII letters in the text."""
    return (text or "").encode().lower().decode()


def read_sample_table(tables_dir: str, name: str) -> pd.DataFrame:
    """Read a sample Parquet table into a pandas DataFrame."""
    return pd.read_parquet(Path(tables_dir, f"{name}.parquet"))
