"""Jobs over raw JSON Lines snapshots (``raw_lines``: one row per line).

A line is blank when it holds only white space, an object line when its
text is exactly one JSON object (surrounding white space allowed), and
malformed otherwise: 'not_json' when it is not valid JSON, 'not_object'
when it is valid JSON of another kind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakestrata.functions import json_text as J
from lakestrata.operators.clean import clean
from lakestrata.plans.records import newest_dates
from lakestrata.session import scratch_path
from lakestrata.sinks.files import remove_own_folder, write_partitioned
from lakestrata.sources.files import read_partitioned
from lakestrata.sources.tables import read_table

# Record fields taken from object lines: text fields, then coordinates.
RECORD_TEXT_FIELDS = ["id", "name", "brewery_type", "city", "state_province", "postal_code",
                      "country", "phone", "website_url"]
RECORD_NUMBER_FIELDS = ["longitude", "latitude"]
PARSED_COLUMNS = ["line_id", "snapshot_date", "id", "name", "brewery_type", "city",
                  "state_province", "postal_code", "country", "longitude", "latitude", "phone",
                  "website_url"]

decode_record_line = J.record_line_decoder(RECORD_TEXT_FIELDS, RECORD_NUMBER_FIELDS)


def load_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "raw_lines")


def decode_lines(lines: DataFrame) -> DataFrame:
    """Decode every line once: its kind plus the typed record fields."""
    decoded = lines.withColumn("_d", decode_record_line(F.col("line")))
    return decoded.select("line_id", "snapshot_date", "line",
                          F.col("_d.kind").alias("kind"),
                          *[F.col(f"_d.{c}").alias(c) for c in RECORD_TEXT_FIELDS + RECORD_NUMBER_FIELDS])


def parsed_records(lines: DataFrame) -> DataFrame:
    """Non-blank lines as typed records with an ``is_corrupt`` flag."""
    decoded = decode_lines(lines).where(F.col("kind") != F.lit(J.BLANK))
    return decoded.select(*PARSED_COLUMNS, (F.col("kind") != F.lit(J.OBJECT)).alias("is_corrupt"))


def malformed_lines(decoded: DataFrame) -> DataFrame:
    return (decoded.where(F.col("kind").isin(J.NOT_JSON, J.NOT_OBJECT))
            .select("line_id", "snapshot_date", "line", F.col("kind").alias("reason")))


def clean_lines(decoded: DataFrame) -> DataFrame:
    """Object lines cleaned: country required, smallest line_id per id
    (null ids one group), country trimmed of U+0020."""
    records = decoded.where(F.col("kind") == F.lit(J.OBJECT)).select(*PARSED_COLUMNS)
    return clean(records, key="id", required="country", order_by=[F.col("line_id").asc()])


def parse_raw_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read all raw snapshots with the declared record schema; blank lines
    give no row and malformed lines are flagged with ``is_corrupt``."""
    return parsed_records(load_lines(spark, source_dir))


def quarantine_malformed_lines(spark: SparkSession, source_dir: str,
                               root: str | None = None) -> DataFrame:
    """Set malformed lines aside with their reason in their own table,
    beside the clean table built from the records, so cleaning sees only
    records. Lines are decoded once for both outputs. Returns the written
    quarantine table (``<root>/quarantine``; clean rows in ``<root>/clean``)."""
    root = root or scratch_path(spark, "quarantine_malformed_lines")
    decoded = decode_lines(load_lines(spark, source_dir)).persist()
    try:
        malformed_lines(decoded).write.mode("overwrite").parquet(f"{root}/quarantine")
        cleaned = clean_lines(decoded).select(*PARSED_COLUMNS)
        write_partitioned(cleaned, f"{root}/clean", key="country", replace_all=True)
    finally:
        decoded.unpersist()
    return spark.read.parquet(f"{root}/quarantine")


def infer_raw_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """The record schema Spark's schemaless JSON read infers from all object
    lines, one row per top-level field, plus ``_corrupt_record`` when any
    non-blank line is not a JSON object.

    Object lines are staged as text under the checkpoint folder and read
    back with Spark's JSON reader, so inference runs distributed with the
    reader's own type-merging rules; key case is kept."""
    kinds = (load_lines(spark, source_dir).select(J.object_text(F.col("line")).alias("t"))
             .select("t.kind", "t.text").persist())
    try:
        per_kind = {r["kind"]: r["n"] for r in
                    kinds.groupBy("kind").agg(F.count(F.lit(1)).alias("n")).collect()}
        staging = scratch_path(spark, "infer_raw_schema")
        if per_kind.get(J.OBJECT, 0):
            (kinds.where(F.col("kind") == F.lit(J.OBJECT))
             .select(F.col("text").alias("value"))
             .write.text(staging))
    finally:
        kinds.unpersist()
    has_malformed = bool(per_kind.get(J.NOT_JSON, 0) or per_kind.get(J.NOT_OBJECT, 0))
    inferred = StructType([])
    if per_kind.get(J.OBJECT, 0):
        previous = spark.conf.get("spark.sql.caseSensitive")
        spark.conf.set("spark.sql.caseSensitive", "true")
        try:
            inferred = spark.read.json(staging).schema
        finally:
            spark.conf.set("spark.sql.caseSensitive", previous)
            remove_own_folder(spark, staging)
    rows = [(f.name, f.dataType.simpleString()) for f in inferred.fields
            if f.name != "_corrupt_record"]
    if has_malformed:
        rows.append(("_corrupt_record", "string"))
    return spark.createDataFrame(rows, "field string, spark_type string")


def type_drift_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per snapshot, how many object lines carry each top-level key with each
    JSON kind ('string', 'integer', 'fraction', 'boolean', 'object',
    'array', 'null')."""
    lines = load_lines(spark, source_dir)
    kinds = lines.select("snapshot_date", F.explode(J.field_kinds(F.col("line"))).alias("fk"))
    return (kinds.groupBy("snapshot_date", F.col("fk.field").alias("field"),
                          F.col("fk.kind").alias("kind"))
            .agg(F.count(F.lit(1)).alias("lines")))


def refine_raw_snapshot(spark: SparkSession, source_dir: str, silver_path: str | None = None) -> DataFrame:
    """Clean the newest raw snapshot and write it partitioned by country,
    replacing only the countries present; returns the written table."""
    lines = load_lines(spark, source_dir)
    days = newest_dates(lines, 1)
    newest = lines.where(F.col("snapshot_date") == F.lit(days[0])) if days else lines.limit(0)
    cleaned = clean_lines(decode_lines(newest)).select(*PARSED_COLUMNS)
    target = silver_path or scratch_path(spark, "refine_raw_snapshot")
    write_partitioned(cleaned, target, key="country")
    return read_partitioned(spark, target, key="country", schema=cleaned.schema).select(*PARSED_COLUMNS)


# --------------------------------------------------------------------------- result SQL (DuckDB)
# Plain SQL statements of what the jobs above return, over the tables
# registered as views under their own names; tests compare the jobs to them.
# DuckDB's JSON reader accepts NaN and Infinity, which strict JSON does not;
# the statements agree with the jobs on lines without those tokens.

_DECIMAL_TEXT_RE = r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?"


def _text_field(name: str) -> str:
    return (f"CASE WHEN kind = 'object' THEN (CASE WHEN json_type(line, '$.{name}') = 'VARCHAR' "
            f"THEN line->>'$.{name}' END) END AS {name}")


def _number_field(name: str) -> str:
    return (f"CASE WHEN kind = 'object' THEN (CASE "
            f"WHEN json_type(line, '$.{name}') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') "
            f"THEN CAST(json_extract(line, '$.{name}') AS DOUBLE) "
            f"WHEN json_type(line, '$.{name}') = 'VARCHAR' "
            f"AND regexp_full_match(line->>'$.{name}', '{_DECIMAL_TEXT_RE}') "
            f"THEN CAST(line->>'$.{name}' AS DOUBLE) END) END AS {name}")


_LINE_KINDS = """
    SELECT line_id, snapshot_date, line,
           CASE WHEN regexp_matches(line, '^\\s*$') THEN 'blank'
                WHEN NOT json_valid(line) THEN 'not_json'
                WHEN json_type(line) = 'OBJECT' THEN 'object'
                ELSE 'not_object' END AS kind
    FROM raw_lines"""

_FIELD_SQL = {**{f: _text_field(f) for f in RECORD_TEXT_FIELDS},
              **{f: _number_field(f) for f in RECORD_NUMBER_FIELDS}}

_PARSED = (f"SELECT line_id, snapshot_date, {', '.join(_FIELD_SQL[c] for c in PARSED_COLUMNS[2:])}, "
           f"kind FROM ({_LINE_KINDS}) WHERE kind <> 'blank'")

PARSED_LINES_SQL = (f"SELECT {', '.join(PARSED_COLUMNS)}, kind <> 'object' AS is_corrupt "
                    f"FROM ({_PARSED})")

MALFORMED_LINES_SQL = (f"SELECT line_id, snapshot_date, line, kind AS reason FROM ({_LINE_KINDS}) "
                       f"WHERE kind IN ('not_json', 'not_object')")

_CLEAN_OBJECTS = f"""
    SELECT * REPLACE (trim(country, ' ') AS country) FROM ({_PARSED})
    WHERE kind = 'object' AND country IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_id) = 1"""

CLEAN_LINES_SQL = f"SELECT {', '.join(PARSED_COLUMNS)} FROM ({_CLEAN_OBJECTS})"

NEWEST_SNAPSHOT_CLEAN_LINES_SQL = CLEAN_LINES_SQL.replace(
    "FROM raw_lines", "FROM raw_lines WHERE snapshot_date = (SELECT max(snapshot_date) FROM raw_lines)")

FIELD_KINDS_SQL = f"""
WITH o AS (SELECT snapshot_date, line FROM ({_LINE_KINDS}) WHERE kind = 'object'),
f AS (SELECT snapshot_date, key AS field,
             json_type(line, '$."' || key || '"') AS t,
             CAST(json_extract(line, '$."' || key || '"') AS VARCHAR) AS txt
      FROM o, unnest(json_keys(line)) AS u(key))
SELECT snapshot_date, field,
       CASE WHEN t = 'VARCHAR' THEN 'string' WHEN t = 'BOOLEAN' THEN 'boolean'
            WHEN t = 'NULL' THEN 'null' WHEN t = 'OBJECT' THEN 'object' WHEN t = 'ARRAY' THEN 'array'
            WHEN t IN ('BIGINT', 'UBIGINT', 'HUGEINT') THEN 'integer'
            WHEN regexp_full_match(txt, '-?[0-9]+') THEN 'integer'
            ELSE 'fraction' END AS kind,
       count(*) AS lines
FROM f GROUP BY 1, 2, 3"""
