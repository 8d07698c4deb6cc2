"""Pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the data directory. Every stage but the last preserves its input columns, including
extra ones. See the operators' docstrings for how nulls, ties and duplicate rows are handled.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmotion.llm import plans
from fleetmotion.llm.decontamination import remove_contaminated
from fleetmotion.llm.jaccard_join import SimilarityConfig, drop_near_duplicates
from fleetmotion.llm.packing import pack_documents
from fleetmotion.llm.pii import pseudonymise
from fleetmotion.llm.quality_rules import drop_low_quality
from fleetmotion.llm.staging import stage_and_clean_up
from fleetmotion.llm.vocabularies import read_vocabulary


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and entire sources where most documents fail."""
    return drop_low_quality(docs, host="source")


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs, SimilarityConfig(width=5, threshold=0.8))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram of a benchmark item, or an entire shorter item."""
    return remove_contaminated(docs, plans.read_table(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and secrets with surrogates, and recompute ``n_chars``."""
    pseudonymised_df = pseudonymise(docs, plans.get_pii_key(spark))
    return pseudonymised_df.withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences, returning one row per segment with its ids."""
    return plans.with_ids_checksum(
        pack_documents(docs, read_vocabulary(plans.PACKING_TOKENIZER))
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("pii", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each result is written as Parquet and read back."""
    docs = plans.read_table(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        docs = stage_and_clean_up(spark, partial(apply_stage, spark, docs, sf_dir))
    return docs
