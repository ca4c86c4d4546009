"""The text operators applied to the stored ``documents`` table, one function of (spark, tables) each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aloft.llm import bpe, credentials, decontaminate, host_rules, language, line_dedup, quality, sentence_spans, simhash, sparse_suffixes
from aloft.sources.tables import table_path

RANK_FILE = "byte_bpe_50k.tiktoken"


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables, name))


def held_out() -> Column:
    """A fixed quarter of all documents that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def learnable(docs: DataFrame) -> DataFrame:
    return docs.where(~held_out())


def vocabulary(folder: str | None = None) -> list[bytes]:
    """The byte-level BPE vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return bpe.read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint of every document, and the smallest id among those it is linked to."""
    return simhash.near_duplicates(table(spark, tables, "documents"))


def deduplicated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Lines before and dropped per document, and a digest of the text that stays."""
    kept = line_dedup.drop_repeated_lines(table(spark, tables, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold a benchmark item, with the share of the item that they cover."""
    return decontaminate.contaminated(table(spark, tables, "documents"), table(spark, tables, "benchmark"))


def repeated_sentences(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that lose sentences which an earlier document holds, and what remains of them."""
    return sentence_spans.drop_repeated_sentences(table(spark, tables, "documents"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document, by a model that learnt from the labels of three quarters of them."""
    docs = table(spark, tables, "documents")
    rated = quality.rate(docs, quality.train(docs, learnable(table(spark, tables, "labels"))))
    return rated.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in every document: counts of the plain kinds, a digest of their places, and all places."""
    found = credentials.find_secrets(table(spark, tables, "documents"))

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, credentials.STRONG), F.sha2(places(F.col("base")).cast("binary"), 256).alias("base_sha256"),
                        places(F.sort_array(F.concat("base", "linked"))).alias("spans"))


def document_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Quality measures of every document, and whether it and its source pass."""
    return host_rules.apply_rules(table(spark, tables, "documents"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, by a model that learnt from three quarters of them."""
    docs = table(spark, tables, "documents")
    found = language.identify(docs, language.train(learnable(docs)))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")


def token_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Number and digest of every document's token ids, and a digest of the text decoded from them."""
    tokens = vocabulary()
    decoded = bpe.decode(bpe.encode(table(spark, tables, "documents"), tokens), tokens)
    joined = F.array_join(F.col("ids").cast("array<string>"), " ")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(joined.cast("binary"), 256).alias("ids_sha256"), F.sha2("content", 256).alias("decoded_sha256"))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Passages of fifty words or more that an earlier document holds word for word."""
    return sparse_suffixes.repeated_passages(table(spark, tables, "documents"))
