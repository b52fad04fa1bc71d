"""Corpus jobs over the tables of a folder: documents, labels, pages and embeddings.

Each job takes a session and the folder and applies one operator to the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.llm import (
    fill_middle, hard_negatives, html_text, mixing, near_dedup, pieces, quality_model, quality_rules, search, secret_scan,
    toxicity, url_filter,
)
from pricetide.llm.text import words
from pricetide.sources.tables import read_table

URL_RULES = (
    url_filter.Rule("org", "/", "allow"),
    url_filter.Rule("example.org", "/es/", "block"),
    url_filter.Rule("example.org", "/en/1", "block"),
    url_filter.Rule("com", "/fr/", "allow"),
    url_filter.Rule("com", "/de/", "block"),
)
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
GOOD_SCORE = 0.3


def encode_documents(spark: SparkSession, tables: str) -> DataFrame:
    """SentencePiece ids of every document's text, checked by decoding them."""
    return pieces.encode_texts(read_table(spark, tables, "documents"), pieces.Vocabulary.load())


def judge_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Verdict of the url filter on every page."""
    return url_filter.judge(read_table(spark, tables, "pages"), URL_RULES)


def search_similar(spark: SparkSession, tables: str) -> DataFrame:
    """The ten best matches among all documents for each document whose id is divisible by 100."""
    documents = read_table(spark, tables, "documents")
    return search.search(documents, documents.filter("doc_id % 100 = 0"))


def mix_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Mix of all documents whose sources weigh 5, 2, 1 in turn, each repeated three times at most.

    Returns doc_id, size (words), source_size, target (of the source), taken (words that the
    mix takes, repeats counted), source and repeats.
    """
    sized = read_table(spark, tables, "documents").select(
        "doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size")
    )
    mixed = mixing.mix(sized, SOURCE_WEIGHTS)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"), "source", "repeats")


def score_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels.

    Labels of documents whose crc32(doc_id) is divisible by 5 are held out for measuring. Returns doc_id,
    held_out, score and predicted (1 from a score of ``GOOD_SCORE`` on).
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    positives = read_table(spark, tables, "labels").filter((F.col("quality") == 1) & ~held_out)
    scored = quality_model.classify(read_table(spark, tables, "documents"), positives)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def apply_quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Measures and verdict of the quality rules on every document, with the cleaned text."""
    found = quality_rules.measure(read_table(spark, tables, "documents"))
    return found.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "clean_text"
    )


def classify_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Probabilities of every toxicity category for each document."""
    return toxicity.classify(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))


def extract_articles(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every page."""
    return html_text.extract(read_table(spark, tables, "pages"))


def find_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Components of documents that share 80 % of their two-word shingles."""
    return near_dedup.near_duplicates(read_table(spark, tables, "documents"), shingle_words=2)


def mine_hard_negatives(spark: SparkSession, tables: str) -> DataFrame:
    """Hard negatives for every vector whose id is divisible by 50.

    Where the id is divisible by 7, the row counts under the next of the ten labels.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine(read_table(spark, tables, "embeddings").withColumn("label", moved), F.col("vec_id") % 50 == 0)


def scan_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets of every document: how many the patterns find, a digest of their spans, and all spans.

    ``base_sha256`` covers the pattern matches, ``spans`` also the random strings found beside them; both list
    kind:start:end joined by commas.
    """
    found = secret_scan.find_secrets(read_table(spark, tables, "documents"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    listed = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(joined(listed), 256).alias("base_sha256"),
        joined("spans").alias("spans"), count("random"),
    )


def fill_in_middle(spark: SparkSession, tables: str) -> DataFrame:
    """Fill-in-the-middle form of every document, with digests of the new text and of the text restored from it."""
    made = fill_middle.from_fill_middle(fill_middle.to_fill_middle(read_table(spark, tables, "documents")))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"),
    )
