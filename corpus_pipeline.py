"""From raw documents to training batches: filter, drop near copies, cut repeated passages, pack.

Each stage takes what the one before it wrote. All but the last return documents in
the columns in which they came.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.llm.packing import pack_batches, word_count
from lakeward.llm.quality import LEAST_PROBABILITY, document_quality, flaw_labels
from lakeward.llm.simhash import simhash_groups
from lakeward.llm.storage import discard, read_corpus, temporary_tables, written
from lakeward.llm.substring_dedup import remove_repeated_passages


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model takes for poor or toxic; a document without an id stays."""
    scored = document_quality(docs, flaw_labels(read_corpus(spark, sf_dir, "labels")), F.col("source"), F.col("lang"))
    return docs.join(scored.where(F.col("probability") < LEAST_PROBABILITY).select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies; a document without an id stays."""
    groups = simhash_groups(docs, shingle=3, bits=2)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of 50 words that an earlier document has; texts without any stay as they are."""
    cut = remove_repeated_passages(docs)
    changed = F.col("n_removed") > 0
    text = F.when(changed, F.col("kept_text")).otherwise(F.col("text"))
    size = F.when(changed, F.char_length("kept_text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return cut.withColumns({"text": text, "n_chars": size}).select(*docs.columns)


def pack_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document its length bucket and training batch."""
    return pack_batches(docs, word_count(F.col("text")), ["doc_id", "n_chars"])


STAGES = [
    ("quality classifier", keep_good_documents),
    ("SimHash near-dedup", keep_one_of_near_copies),
    ("substring dedup", cut_repeated_passages),
    ("packing", pack_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each written to the shared checkpoint folder and read again.

    A stage's own intermediate tables go once it is written, and its result once the next stage is; only the last one stays.
    """
    docs, before = read_corpus(spark, sf_dir, "documents"), None
    for _, stage in STAGES:
        with temporary_tables(spark) as kept:
            result = written(stage(spark, docs, sf_dir), "corpus")
            kept.add(result)
        if before:
            discard(spark, before)
        docs, before = spark.read.parquet(result), result
    return docs
