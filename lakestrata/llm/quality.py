"""Quality rules judged per document and per host.

Each document is measured and checked against fixed rules: the base rules on
length and repeated runs, and a limit on symbols per word. The failures are
then counted by host, and every host's failure rate is shrunk towards the rate
of all hosts with a beta prior fitted to them, so that a host with three bad
pages is not condemned like one with three million. Documents of hosts whose
shrunk rate passes a limit are rejected with the host.

Only DataFrame functions are used. Documents are measured once and written with
their measurements; the shuffle carries one count per host and task.

Defined results: a null text has no words and fails. Documents without a host
are judged by their own rules alone. Repeated rows are judged each for itself.
Input columns named like a measurement are replaced by it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from lakestrata.llm.tables import materialize
from lakestrata.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]


#: Hashes of pairs of entries that are so many places apart.
_DOUBLE = "zip_with({0}, slice({0}, {1} + 1, size({0})), (a, b) -> xxhash64(a, b))"


def measure(docs: DataFrame, min_words: int = 20,
            max_repeated_percent: int = 30) -> DataFrame:
    """Add the measurements and ``base_failed`` to every document."""
    measured = (
        docs.drop(*MEASURES)
        .withColumn("__text", F.coalesce("text", F.lit("")))
        .withColumn("__words", F.regexp_extract_all("__text", F.lit(WORD), F.lit(0)))
        # Hashes of runs of 1, 2, 4 and 8 words, each made of two of the one before.
        .withColumn("__run1", F.expr("transform(__words, w -> xxhash64(w))"))
        .withColumn("__run2", F.expr(_DOUBLE.format("__run1", 1)))
        .withColumn("__run4", F.expr(_DOUBLE.format("__run2", 2)))
        .withColumn("__runs", F.expr(f"slice({_DOUBLE.format('__run4', 4)}, 1, greatest(size(__words) - 7, 0))"))
        # Most texts repeat no run. In the others, equal runs are neighbours once sorted.
        .withColumn("__sorted", F.expr(
            "CASE WHEN size(array_distinct(__runs)) < size(__runs) "
            "THEN sort_array(transform(__runs, (h, i) -> struct(h AS h, i AS i))) END"))
        .withColumn("__places", F.expr(
            "array_sort(array_distinct(flatten(filter(zip_with(__sorted, slice(__sorted, 2, size(__sorted)), "
            "(a, b) -> CASE WHEN a.h = b.h THEN array(a.i, b.i) END), x -> x IS NOT NULL))))"))
        .withColumn("__lines", F.filter(F.split("__text", "\n"), lambda line: line.rlike(WORD))))
    return (
        measured
        .withColumn("n_words", F.size("__words").cast("long"))
        .withColumn("word_chars", F.length(F.array_join("__words", "")).cast("long"))
        .withColumn("n_symbols", F.regexp_count("__text", F.lit("[#*$%&|<>]")).cast("long"))
        .withColumn("n_dup_lines", (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"))
        .withColumn("n_repeat_words", F.coalesce(F.expr(
            "aggregate(__places, struct(0L AS n, 0 AS upto), (a, i) -> "
            "struct(a.n + i + 8 - greatest(i, a.upto) AS n, i + 8 AS upto), a -> a.n)"), F.lit(0)).cast("long"))
        .withColumn("base_failed", (F.col("n_words") < min_words)
                    | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words")))
        .drop("__text", "__words", "__run1", "__run2", "__run4", "__runs", "__sorted", "__places", "__lines"))


def fails_alone(max_symbol_percent: int = 10) -> Column:
    """Whether a measured document fails the base rules or holds too many
    symbols for its words."""
    return F.col("base_failed") | (100 * F.col("n_symbols") > max_symbol_percent * F.col("n_words"))


def failing_hosts(measured: DataFrame, host: str, max_rate: float) -> DataFrame:
    """Hosts whose shrunk share of failing documents is above ``max_rate``.

    The prior's mean and strength come from the mean and variance of the hosts'
    own rates (method of moments); two numbers, whatever the number of hosts.
    """
    hosts = materialize(
        measured.where(F.col(host).isNotNull()).groupBy(F.col(host).alias("__host"))
        .agg(F.count("*").alias("n"), F.sum(fails_alone().cast("long")).alias("failed")), "host-failures")
    mean, variance = hosts.select(F.avg(F.col("failed") / F.col("n")), F.var_pop(F.col("failed") / F.col("n"))).first()
    mean = mean or 0.0
    strength = max(mean * (1 - mean) / variance - 1, 2.0) if variance else 1000.0
    shrunk = (F.col("failed") + mean * strength) / (F.col("n") + strength)
    return materialize(hosts.where(shrunk > max_rate).select("__host"), "failing-hosts")


def judge(measured: DataFrame, host: str = "source", max_host_rate: float = 0.5) -> DataFrame:
    """Add ``kept`` to measured documents: false for one that fails its own
    rules or whose host fails as a whole."""
    measured = materialize(measured.drop("kept"), "measured-documents")
    bad = failing_hosts(measured, host, max_host_rate).withColumn("__bad", F.lit(True))
    return (measured.join(bad, measured[host] == bad["__host"], "left")
            .withColumn("kept", ~fails_alone() & F.col("__bad").isNull()).drop("__host", "__bad"))


def score_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measurements and verdict of every document."""
    docs = measure(read_table(spark, source_dir, "documents")).select("doc_id", "source", *MEASURES)
    return judge(docs).select("doc_id", *MEASURES, "kept")


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns only."""
    own = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("__row")
    measured = measure(docs.select(own, "text", "source")).select("__row", "source", "n_words", "n_symbols", "base_failed")
    return judge(measured).where("kept").select("__row.*")
