"""Builders for small test corpora. All words and texts are synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "x",
    "12 345",
    "naïve 東京 😀 ́",
    "a\0b\r\nc",
    "line\n\n\nline\n",
]


def make_vocabulary(letters: str = "abcdefghilmnoprstu", size: int = 3000) -> list[str]:
    rng = random.Random(letters)
    return [
        "".join(rng.choices(letters, k=rng.randint(2, 4 if rank < 30 else 9)))
        for rank in range(size)
    ]


_WORDS = make_vocabulary()


def words(rng: random.Random, count: int, vocabulary: list[str] = _WORDS) -> list[str]:
    """Sample words from a Zipf-like distribution to mimic natural language."""
    return rng.choices(
        vocabulary, [1 / (rank + 2) for rank in range(len(vocabulary))], k=count
    )


def random_sentence(
    rng: random.Random, count: int, vocabulary: list[str] = _WORDS
) -> str:
    return " ".join(words(rng, count, vocabulary)).capitalize() + "."


def documents(spark: SparkSession, texts, ids=None) -> DataFrame:
    return make_df(
        spark, list(zip(ids or range(len(texts)), texts)), "doc_id long, text string"
    ).repartition(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add ``a.b`` and columns whose names collide with output or intermediate columns, all set to ``extra``."""
    default_names = ("a.b", "row", "start", "end", "key", "node", "label", "_salt")
    return df.withColumns({name: lit("extra") for name in (*default_names, *names)})


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    return {row[key]: row for row in df.toArrow().to_pylist()}
