"""Small synthetic test corpora, with prose generated from random syllables."""

from __future__ import annotations

import random
import re
import zlib
from collections.abc import Iterable, Sequence
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that could collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = (
    "row",
    "block",
    "kept",
    "spans",
    "score",
    "measures",
    "doc_key",
    "fingerprint",
    "root",
    "rank",
    "Shard",
    "sketch",
    "length",
    "count",
    "a.b",
)
EDGE_CASE_SCHEMA = "doc_id LONG, text STRING, lang STRING, n_chars LONG, " + ", ".join(
    f"`{name}` STRING" for name in CONFLICTING_COLUMNS
)

_SYLLABLES = "ka lo mi nu ré sa ti vo zu ße an el ir on ux".split()
_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def reference_tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table).coalesce(2)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_df(spark, enumerate(texts), "doc_id LONG, text STRING")


def run_corpus_query(data_dir: str, sql: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda s: zlib.crc32(s.encode()), ["TEXT"], "BIGINT"
        )
        for name in ("documents", "pages", "benchmark", "labels", "embeddings"):
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).fetchall()


def make_edge_case_texts() -> list[tuple[int | None, str | None]]:
    shared_text = generate_text(1, 60)
    return [
        (-3, f"{generate_text(2, 40)} {shared_text}"),
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "Two WORDS"),
        (5, generate_text(3, 80)),
        (5, generate_text(3, 80)),
        (6, generate_text(4, 50)),
        (6, generate_text(5, 50)),
        (7, f"{shared_text}\n{generate_text(6, 70)}"),
        (8, generate_text(4, 50)),
        (9, "Ünï\x00çödé 😀 \u00a0 漢字\u3000 \r\n it's  <|endoftext|> 12 " * 3),
        (2**62, generate_text(7, 30_000)),
        (None, generate_text(8, 30)),
        (None, None),
    ]


def make_edge_case_rows() -> list[tuple]:
    return [
        (doc_id, text, None, len(text) if text else None, *CONFLICTING_COLUMNS)
        for doc_id, text in make_edge_case_texts()
    ]
