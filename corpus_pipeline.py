"""Prepare a corpus for training: keep one clean copy of each document in a known language, as token ids.

``STAGES`` lists the stages in their order. Each takes ``(spark, docs, tables)`` and returns a
DataFrame, which is written as Parquet and read again as the next stage's ``docs``; all but the
last return the columns of ``docs``. ``run`` applies them to the ``documents`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aloft.llm import bpe, decontaminate, language, line_dedup, simhash
from aloft.llm.queries import table, vocabulary
from aloft.session import run_dir


def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep documents whose language the model recognises.

    The model learns from the documents' own ``lang``. Without any, nothing can be judged and
    all documents stay.
    """
    model = language.train(docs)
    if model is None:
        return docs
    return docs.where(~language.verdict(model)(F.col("text").cast("binary"))["rejected"])


def without_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop lines that many documents share from all of them but one; every document stays.

    ``n_chars``, where present, follows the shortened text.
    """
    kept = line_dedup.without_repeated_lines(docs)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else kept


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return _without(docs, simhash.near_duplicates(docs).where("doc_id <> component_id"))


def without_benchmark_text(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold an item of the ``benchmark`` table."""
    return _without(docs, decontaminate.contaminated(docs, table(spark, tables, "benchmark")))


def as_tokens(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Encode every document: ``doc_id``, ``n_tokens``, ``ids``, and whether the ids decode to its text."""
    tokens = vocabulary()
    decoded = bpe.decode(bpe.encode(docs, tokens), tokens)
    return decoded.select("doc_id", F.size("ids").alias("n_tokens"), "ids", F.xxhash64("content").alias("text_hash"))


STAGES = [
    ("language_id", known_language),
    ("line_dedup", without_repeated_lines),
    ("near_dedup", one_of_near_duplicates),
    ("decontamination", without_benchmark_text),
    ("tokens", as_tokens),
]


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the ids in ``dropped``; rows without an id stay."""
    return docs.join(dropped.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Run all stages over the ``documents`` table; each stage's output stays in the shared folder."""
    folder, docs = run_dir(spark, "corpus"), table(spark, tables, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}_{name}"
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
