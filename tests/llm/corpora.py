"""Small synthetic text corpora, and edge-case rows that every operator must handle."""

import random
from collections.abc import Callable, Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creektally.statements import get_query_sql
from tests.comparing import assert_same_table, run_sql
from tests.records import rows_to_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "12 34 !?",
    "nul\0inside and no-break spaces",
    "İSTANBUL ΟΔΟΣ Straße é ́a",
    "🐟🐟 鮭の遡上 😀\nsecond line",
    "<|endoftext|> it's <|startoftext|>glued",
]
# Synthetic languages that share an alphabet but differ in the step between consecutive letters.
LANGUAGES = {"up": 1, "down": -1, "skip": 7}


def words(num_words: int, seed: int) -> list[str]:
    """Generate random words with a low probability of duplicates."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopé", k=rng.randint(4, 8)))
        for _ in range(num_words)
    ]


def generate_text(num_words: int, seed: int) -> str:
    """Generate one line of random words."""
    return " ".join(words(num_words, seed))


def generate_language_text(language: str, num_words: int, seed: int) -> str:
    """Generate one line of words in one of the synthetic ``LANGUAGES``."""
    rng = random.Random(seed)
    step = LANGUAGES[language]
    word_specs = ((rng.randrange(26), rng.randint(3, 8)) for _ in range(num_words))
    encoded_words = (
        [97 + (start + step * n) % 26 for n in range(length)]
        for start, length in word_specs
    )
    return " ".join(bytes(char_codes).decode() for char_codes in encoded_words)


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (id, text) pairs, coalesced to two partitions."""
    return rows_to_df(spark, list(rows), "doc_id long, text string").coalesce(2)


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the given columns and one whose name needs escaping, each holding its own name."""
    return df.withColumns({name: F.lit(name) for name in (*names, "odd.`name")})


def assert_columns_preserved(rows: Iterable[dict], *names: str) -> None:
    """Assert that the columns added by ``add_conflicting_columns`` are unchanged."""
    assert all(row[name] == name for row in rows for name in (*names, "odd.`name"))


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dicts keyed by column name."""
    return df.toArrow().to_pylist()


def stored(folder: str, table_name: str) -> list[dict]:
    """Read one table from a data folder as a list of dicts."""
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def write_corpus(folder: Path, **tables: pa.Table) -> str:
    """Write each table to the folder as Parquet and return the folder path."""
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def assert_matches_sql(spark: SparkSession, query: Callable, folder: str) -> None:
    """Assert that a query returns the same result as its reference SQL."""
    assert_same_table(query(spark, folder), run_sql(folder, get_query_sql(query)))


def assert_no_python_udfs(df: DataFrame) -> None:
    """Assert that the physical plan runs no Python UDFs on the executors."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("EvalPython", "InArrow", "InPandas"))
