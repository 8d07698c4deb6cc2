"""Predefined corpus jobs over a data directory, each a function ``(spark, data_dir) -> DataFrame``.

The directory holds the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars),
``pages`` (page_id, url, html), ``benchmark`` (item_id, text) and ``labels`` (doc_id, quality). Each
plan applies one operator to a full table and reports on every row, replacing large values with
digests.
"""

import warnings
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmotion.llm.decontamination import SearchConfig, find_contamination
from fleetmotion.llm.jaccard_join import SimilarityConfig, find_jaccard_components
from fleetmotion.llm.packing import PackingConfig, pack_documents
from fleetmotion.llm.pii import replace_pii
from fleetmotion.llm.quality_classifier import fit_quality_model
from fleetmotion.llm.quality_rules import apply_quality_rules
from fleetmotion.llm.sharding import (
    assign_shards,
    uniform_shard_weights,
    rendezvous_shard,
)
from fleetmotion.llm.token_counts import with_token_counts
from fleetmotion.llm.url_filter import RULE_COLUMNS, apply_url_rules
from fleetmotion.llm.vocabularies import read_vocabulary
from fleetmotion.llm.warc import WarcArchive
from fleetmotion.workspace import scratch_folder

COUNTING_TOKENIZER = "piece_bpe_32k.model"
PACKING_TOKENIZER = "byte_bpe_50k.json"

URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

# Spark redacts configs with "secret" in their name. The fallback key is public and for demos only.
PII_KEY_CONF = "spark.fleetmotion.pii.secret"
_DEMO_PII_KEY = "public trial key"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_pii_key(spark: SparkSession) -> bytes:
    """Return the session's PII key, or warn and fall back to the public demo key."""
    if not (key := spark.conf.get(PII_KEY_CONF, None)):
        warnings.warn(
            f"{PII_KEY_CONF} is unset, so surrogates use a public key", stacklevel=2
        )
    return (key or _DEMO_PII_KEY).encode()


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back and return each record's metadata."""
    archive = WarcArchive.write(
        read_table(spark, data_dir, "pages"), scratch_folder(spark, "warc")
    )
    return archive.read().select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% Jaccard similarity on four-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return find_jaccard_components(
        docs, SimilarityConfig(width=4, threshold=0.85), keep=["doc_id"]
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 4096,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count bytes and tokens per document and flag those over the context length ``limit``."""
    model = read_vocabulary(COUNTING_TOKENIZER, tokenizer_dir)
    return with_token_counts(read_table(spark, data_dir, "documents"), model).select(
        "doc_id",
        F.length(_text_bytes()).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token training sequences and return each piece's position."""
    tokenizer = read_vocabulary(PACKING_TOKENIZER, tokenizer_dir)
    docs = read_table(spark, data_dir, "documents")
    return with_ids_checksum(
        pack_documents(docs, tokenizer, PackingConfig(length=1024))
    ).drop("ids")


def with_ids_checksum(pieces: DataFrame) -> DataFrame:
    """Add an ``ids_crc32`` checksum so that readers can verify each packed piece's token ids."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a model trained on the positives in two thirds of the labels.

    Negative examples are treated as unlabelled. A null id has no label and is not held out.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    is_held_out = (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    ).eqNullSafe(1)
    positive_labels = read_table(spark, data_dir, "labels").where(
        ~is_held_out & (F.col("quality") == 1)
    )
    model = fit_quality_model(docs.join(positive_labels, "doc_id", "semi"), docs)
    return model.score(docs).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[tuple[str, str, str]] = URL_RULES,
) -> DataFrame:
    """Return the verdict and matching rule for each page's URL. Unmatched URLs are allowed."""
    rules_df = spark.createDataFrame(
        pa.table(list(zip(*rules, strict=True)), RULE_COLUMNS)
    )
    return apply_url_rules(
        read_table(spark, data_dir, "pages"), rules_df, keep=["page_id"]
    )


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII and secrets in each document's text with surrogates."""
    return replace_pii(
        read_table(spark, data_dir, "documents"), get_pii_key(spark), keep=["doc_id"]
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it and its source pass the rules."""
    return apply_quality_rules(
        read_table(spark, data_dir, "documents"), "source", keep=["doc_id"]
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 10-gram overlap with the benchmark and the items it matches."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(
        docs, benchmark, SearchConfig(window=10), keep=["doc_id"]
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        F.col("longest_match.length").alias("longest_match_words"),
        F.col("longest_match.start").alias("longest_match_start"),
        F.col("longest_match.item_id").alias("longest_match_item"),
    )


def shard_assignments(
    spark: SparkSession, data_dir: str, n_shards: int = 24
) -> DataFrame:
    """Return each document's shard and slot, plus its shard if one more shard were added."""
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(_text_bytes()).cast("long") + 8).alias("size"),
        F.crc32(_text_bytes()).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    shard_after_resize = rendezvous_shard(
        F.col("doc_id"), uniform_shard_weights(n_shards + 1)
    )
    return assign_shards(records, "doc_id", uniform_shard_weights(n_shards)).withColumn(
        "grown_shard", shard_after_resize
    )


def _text_bytes() -> Column:
    return F.coalesce("text", F.lit("")).cast("binary")
