"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "labels": pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f ",
    "one",
    "  two  Words ",
    "ÉCOLE école İstanbul ß \u00a0 no\u2003break \u3000 x\u0085 y\x1c z",
    "nul \x00 inside, <s> </s> <unk> <0x41> <|endoftext|> a<|endoftext|>b ▁ ▁▁marked▁",
    "漢字かなカナ 🚚🚚 𝒳 e\u0301 \ufeff \ufffd",
    "it's we'll THEY'RE 'tis ''s 12345 3.14\r\n\r\n\n\ttab" + " " * 40 + "end\n",
    "a" * 3_000,
]


def random_text(seed: int, n_words: int, vocabulary: int = 5_000) -> str:
    """Generate text from random words, so that different seeds produce unrelated texts."""
    rng = random.Random(seed)
    letters = str.maketrans("0123456789", "aeioutnrsl")
    return " ".join(
        str(rng.randrange(vocabulary)).translate(letters) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return ``text`` with up to ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(50)}"
    return " ".join(words)


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table with the named schema, filling omitted columns with nulls."""
    schema = SCHEMAS[name]
    return pa.Table.from_pylist(
        [dict(zip(schema.names, r, strict=False)) for r in rows], schema
    )


def make_dataframe(
    spark: SparkSession, name: str, rows: Iterable[Sequence]
) -> DataFrame:
    return spark.createDataFrame(table(name, rows))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential IDs starting at 0."""
    return make_dataframe(spark, "documents", enumerate(texts))


def with_extra_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Append literal columns to ``df``, each with its column name as the value."""
    return df.select("*", *[F.lit(name).alias(name) for name in names])


def records(df: DataFrame, *sort_cols: str) -> list[dict]:
    return df.toArrow().sort_by([(name, "ascending") for name in sort_cols]).to_pylist()


def write_data_dir(data_dir: object, **tables: Iterable[Sequence]) -> str:
    for name in SCHEMAS:
        pq.write_table(table(name, tables.get(name, [])), f"{data_dir}/{name}.parquet")
    return str(data_dir)


def stored(data_dir: str, name: str) -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir}/{name}.parquet", columns=SCHEMAS[name].names
    ).to_pylist()
    return sorted(tuple(row.values()) for row in rows)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))
