"""Quality rules whose failures count against the host a document comes from. Built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW_WORDS = 8
MAX_HOST_FAILURES = 0.5
SPACE = r"[\x20\x09-\x0D]+"


def measures(docs: DataFrame, host: str = "source") -> DataFrame:
    """Counts over the whole text of every row of ``docs``, with its ``doc_id`` and ``host``.

    ``n_words``, ``word_chars``, ``n_symbols`` (of ``#*$%&|<>``), ``n_dup_lines`` (lines with a
    word that equal an earlier line), ``n_repeat_words`` (words inside runs of ``WINDOW_WORDS``
    words that occur twice or more), and ``base_failed``. A null text has no words.
    """
    # Each array is a column of its own, so that no lambda below computes one anew for every element.
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.col(host).alias("host"), text.alias("text"),
                       F.filter(F.split(text, SPACE), lambda word: word != "").alias("words"),
                       F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    rows = rows.select(
        "doc_id", "host", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"))
    starts = F.when(F.size("hashes") >= WINDOW_WORDS, F.sequence(F.lit(1), F.size("hashes") - (WINDOW_WORDS - 1)))
    windows = F.transform(starts, lambda at: F.struct(F.xxhash64(F.slice("hashes", at, WINDOW_WORDS)).alias("code"), at.alias("at")))
    rows = rows.withColumn("windows", windows)
    # Equal windows stand side by side once sorted. Most texts repeat none and need no sorting.
    repeats = F.size(F.array_distinct("windows.code")) < F.size("windows")
    rows = rows.withColumn("windows", F.when(repeats, F.sort_array("windows")))
    repeated = F.filter("windows", lambda window, at: (F.get("windows", at - 1)["code"] == window["code"])
                        | (F.get("windows", at + 1)["code"] == window["code"]))
    rows = rows.withColumn("n_repeat_words", F.coalesce(_covered_words(F.sort_array(F.transform(
        repeated, lambda window: window["at"]))), F.lit(0)).cast("long"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return rows.drop("hashes", "windows").withColumn("base_failed", failed)


def _covered_words(starts: Column) -> Column:
    """How many words lie in the windows that begin at the sorted ``starts``: each adds what the one before did not reach."""
    zero = F.struct(F.lit(0).alias("covered"), F.lit(-WINDOW_WORDS).alias("last"))
    return F.aggregate(starts, zero, lambda state, at: F.struct(
        (state["covered"] + F.least(F.lit(WINDOW_WORDS), at - state["last"])).alias("covered"), at.alias("last")),
        lambda state: state["covered"])


def host_verdicts(measured: DataFrame, max_failures: float = MAX_HOST_FAILURES) -> DataFrame:
    """``host``, ``n_docs``, the shrunk ``failure_rate`` and ``host_passed``.

    The rates of all hosts give a beta prior by its moments: its mean is the overall rate, its
    weight is larger the less the hosts differ beyond what chance explains. A host's rate is the
    mean of its posterior, so few documents say little about a host. A host passes unless more
    than ``max_failures`` of its documents are expected to fail.
    """
    hosts = measured.groupBy("host").agg(F.count("*").alias("n_docs"), F.sum(F.col("base_failed").cast("int")).alias("n_failed"))
    mean, size, spread = hosts.agg(F.sum("n_failed") / F.sum("n_docs"), F.avg("n_docs"),
                                   F.var_samp(F.col("n_failed") / F.col("n_docs"))).first()
    # The rates spread by chance / size + true spread, and the true spread is chance / (weight + 1).
    chance = (mean or 0.0) * (1 - (mean or 0.0))
    true_spread = max((spread or 0.0) - chance / (size or 1.0), chance / 1000)
    weight = max(chance / true_spread - 1, 1.0) if chance else 1.0
    rate = (F.col("n_failed") + (mean or 0.0) * weight) / (F.col("n_docs") + weight)
    return hosts.select("host", "n_docs", rate.alias("failure_rate"), (rate <= max_failures).alias("host_passed"))


def apply_rules(docs: DataFrame, host: str = "source", max_failures: float = MAX_HOST_FAILURES) -> DataFrame:
    """The measures of every row of ``docs``, its host's ``failure_rate``, and whether it is ``kept``.

    A document is kept if it passes the base rules (enough words, few of them repeated) and its
    host passes. Documents without a host share the host null. Repeated rows each count and keep
    their row, as do rows without an id; an empty table gives no rows.
    """
    measured = measures(docs, host).checkpoint()
    verdicts = host_verdicts(measured, max_failures).withColumnRenamed("host", "of_host")
    joined = measured.join(verdicts, F.col("host").eqNullSafe(F.col("of_host")), "left")
    return joined.select(*measured.columns, "failure_rate", (~F.col("base_failed") & F.col("host_passed")).alias("kept"))
