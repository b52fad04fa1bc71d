"""Preparation of a training corpus from a table of documents, in five stages.

Each stage takes the session, the documents that the stage before it kept and the folder of
tables, and returns the documents it keeps with their columns; the last returns token ids.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.llm import mixing, near_dedup, pieces, quality_rules, toxicity
from pricetide.llm.jobs import SOURCE_WEIGHTS
from pricetide.llm.text import words
from pricetide.session import ensure_checkpoint_dir
from pricetide.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without those that the toxicity chain finds toxic."""
    return toxicity.without_toxic(docs, read_table(spark, sf_dir, "labels"))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without their failing lines; n_chars follows the text."""
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    kept = quality_rules.measure(docs, *others).filter("kept").withColumnRenamed("clean_text", "text")
    n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
    return kept.withColumn("n_chars", n_chars).select(*docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group that shares 80 % of its five-word shingles."""
    return near_dedup.deduplicated(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of their sources takes them; some not at all."""
    sized = docs.select("doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size"))
    mixed = mixing.mix(sized, SOURCE_WEIGHTS).filter("repeats > 0").select("doc_id", "source", "repeats").distinct()
    repeats = mixed.toDF("__id", "__source", "__repeats")
    taken = docs.join(repeats, (F.col("doc_id") == F.col("__id")) & F.col("source").eqNullSafe(F.col("__source")))
    return taken.withColumn("__copy", F.explode(F.sequence(F.lit(1), "__repeats"))).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return pieces.encode_texts(docs, pieces.Vocabulary.load()).select("doc_id", "ids", "n_ids")


STAGES = [
    ("toxicity", remove_toxic),
    ("quality rules", apply_quality_rules),
    ("near-duplicates", remove_near_duplicates),
    ("mixing", mix_sources),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written and read again."""
    folder = f"{ensure_checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(path := f"{folder}/{k}")
        docs = spark.read.parquet(path)
    return docs
