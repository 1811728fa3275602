"""Helpers for building small test corpora and querying them with SQL. All texts are synthetic."""

import re
from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df

SYLLABLES = (
    "an at ble ea ed en er es ha he in ing ly nd nt on or ou re sh st th ti wh".split()
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "word",
    "  two  Words ",
    "no\xa0break\u2003em\x1cfile\x85next\u2028line\0nul",
    "ÄÖÜ äöü İ ǅ ß e\u0301 \u0301 汉字没有空格 🙂🙂 \U0010fffd\U0010fffd",
    "<|endoftext|> <s> a<|endoftext|>b it's 12345 #*$%&|<>",
    "x" * 40_000,
    " " * 5_000 + "end",
]


def generate_text(num_words: int, seed: int = 0) -> str:
    rng = Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return "".join(word + rng.choice(" " * 15 + "\n") for word in words).strip()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_df(spark, "doc_id bigint, text string", enumerate(texts))


def collect_column_by_id(df: DataFrame, column: str, key: str = "doc_id") -> list:
    return df.select(key, column).toArrow().sort_by(key)[column].to_pylist()


def read_column(data_dir: str | Path, table: str, column: str) -> list:
    arrow_table = pq.read_table(Path(data_dir) / f"{table}.parquet")
    return arrow_table.sort_by(arrow_table.column_names[0])[column].to_pylist()


def write_table(data_dir: Path, table: str, **columns: Sequence | pa.Array) -> str:
    pq.write_table(pa.table(columns), data_dir / f"{table}.parquet")
    return str(data_dir)


def run_sql(statement: str, data_dir: str | Path, table: str) -> list[tuple]:
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return conn.sql(statement).fetchall()
