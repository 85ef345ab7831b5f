"""Allow and block lists for URLs, looked up through an index of rule tokens.

A rule names a host and a path prefix. It holds for the host and its subdomains
where the URL's path starts with the rule's path; the longest fitting rule wins.
Every rule compiles to a regular expression for its host and is filed under the one of its
host labels and path words that the fewest URLs contain. A URL fetches the rules
filed under its own tokens and runs those few expressions only, so a list of a
million rules costs a URL no more than its handful of candidates.

Defined results: a null URL and one without ``://`` have an empty host and path
and fit no rule. URLs that no rule fits get ``default``. Repeated rows stay.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, functions as F

from lakestrata.llm.tables import materialize
from lakestrata.sources.tables import read_table

#: (verdict, host/path) of the rules in use.
LANGUAGE_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
                  ("block", "net/es/"), ("block", "net/fr/")]
TOKEN = r"[^./]+"


def split_url(url: str) -> tuple:
    """Host (A-Z lower-cased) and path of a URL column."""
    rest = F.when(F.instr(url, "://") > 0, F.expr(f"substr({url}, instr({url}, '://') + 3)")).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"(?s)^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)


def _rule_table(spark: SparkSession, rules: list[tuple[str, str]]) -> DataFrame:
    rows = []
    for verdict, rule in dict.fromkeys(rules):
        host, _, path = rule.partition("/")
        pattern = rf"(?s)^(?:.*\.)?{re.escape(host)}\z"
        # a last path word may go on in the URL, so only closed words can be looked up
        closed = path.rpartition("/")[0]
        rows.append((rule, verdict, pattern, "/" + path, sorted(set(re.findall(TOKEN, f"{host}/{closed}")))))
    return spark.createDataFrame(rows, "rule string, verdict string, pattern string, start string, tokens array<string>")


def judge_urls(urls: DataFrame, rules: list[tuple[str, str]], url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row."""
    spark = urls.sparkSession
    host, path = split_url(url)
    parts = urls.drop(*{"host", "path", "rule", "verdict"} - {url}).withColumns({"host": host, "path": path})
    table = _rule_table(spark, rules)
    words = table.select(F.explode("tokens").alias("token")).distinct()
    tokens = F.array_distinct(F.regexp_extract_all(F.concat("host", F.lit("/"), "path"), F.lit(TOKEN), F.lit(0)))
    seen = (parts.select(F.explode(tokens).alias("token")).join(words, "token", "left_semi")
            .groupBy("token").agg(F.count("*").alias("n")))
    index = materialize(
        table.withColumn("token", F.explode("tokens")).join(seen, "token", "left")
        .groupBy("rule", "verdict", "pattern", "start")
        .agg(F.min(F.struct(F.coalesce("n", F.lit(0)), "token")).getField("token").alias("token"))
        .groupBy("token").agg(F.sort_array(F.collect_list(F.struct(
            (-F.length("rule")).alias("order"), "rule", "verdict", "pattern", "start"))).alias("rules")), "url-rules")
    # Distinct (host, path) pairs would be as many as the URLs, so each URL asks for itself.
    numbered = parts.withColumn("__id", F.monotonically_increasing_id())
    hits = (numbered.select("__id", "host", "path", F.explode(tokens).alias("token")).join(index, "token")
            .select("__id", F.expr("explode(filter(rules, r -> startswith(path, r.start) AND host RLIKE r.pattern))").alias("r"))
            .groupBy("__id").agg(F.min("r").alias("__best")))
    return (numbered.join(hits, "__id", "left")
            .withColumns({"rule": F.col("__best.rule"), "verdict": F.coalesce("__best.verdict", F.lit(default))})
            .drop("__id", "__best"))


def judge_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The verdict on every page's URL under the language rules."""
    pages = read_table(spark, source_dir, "pages").select("page_id", "url")
    return judge_urls(pages, LANGUAGE_RULES).select("page_id", "host", "path", "rule", "verdict")
