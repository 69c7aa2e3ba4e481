"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import LARGE_TABLE_CONF, create_df, in_order, collect_rows
from tillbook.llm.documents import SIDE_TABLE_SETTING

NO_BROADCAST_CONF = {**LARGE_TABLE_CONF, SIDE_TABLE_SETTING: "0"}

SCHEMAS = {
    "documents": pa.schema(
        {"doc_id": "int64", "text": "string", "lang": "string", "n_chars": "int64"}
    ),
    "benchmark": pa.schema({"item_id": "int64", "text": "string"}),
    "labels": pa.schema({"doc_id": "int64", "toxic": "int32"}),
    "embeddings": pa.schema({"vec_id": "int64", "embedding": pa.list_(pa.float32())}),
    "conversations": pa.schema(
        {"conv_id": "int64", "turn": "int64", "role": "string", "text": "string"}
    ),
}
SYLLABLES = {
    "aa": ["ka", "ki", "to", "na", "mi", "ru", "se", "yo"],
    "bb": ["sch", "ung", "ber", "eit", "ach", "ö", "tz", "en"],
    "cc": ["ло", "ни", "ва", "ст", "ко", "ре", "ду", "ша"],
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "record row_key lines numbers line bucket draw position start end term doc fingerprint component component_id "
    "label turn state copies vector_id block floor rank score key count _salt _slice host n_words kept failed_rules "
    "length low high list inside width near form root tree digest payload leaf proof size row node gram words"
).split()


def generate_text(rng: random.Random, num_words: int, language: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_df(spark, "doc_id long, text string", enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def write_corpus(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write the corpus tables as Parquet. Omitted tables are empty, and omitted trailing fields of a row are null."""
    for name, schema in SCHEMAS.items():
        records = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def assert_matches_corpus_sql(df: DataFrame, data_dir: str, query: str) -> None:
    with duckdb.connect() as db:
        for path in Path(data_dir).glob("*.parquet"):
            db.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        expected = db.sql(query)
        assert df.columns == expected.columns
        assert in_order(collect_rows(df)) == in_order(expected.fetchall())
