"""Jobs whose results SQL can state, compared with DuckDB on the small
tables and on the copy with nulls, repeated rows and repeated keys."""

import pytest

from lakestrata.plans import changes, current, fetches, layers, raw_lines, records
from tests.oracle import assert_matches_sql, duck, rows

CASES = [
    (raw_lines.parse_raw_lines, raw_lines.PARSED_LINES_SQL),
    (raw_lines.quarantine_malformed_lines, raw_lines.MALFORMED_LINES_SQL),
    (raw_lines.refine_raw_snapshot, raw_lines.NEWEST_SNAPSHOT_CLEAN_LINES_SQL),
    (raw_lines.type_drift_report, raw_lines.FIELD_KINDS_SQL),
    (fetches.fetch_run_report, fetches.RUN_REPORT_SQL),
    (fetches.short_page_audit, fetches.SHORT_PAGES_SQL),
    (fetches.latest_good_fetch_per_day, fetches.LATEST_GOOD_RECORDS_SQL),
    (fetches.page_boundary_repeats, fetches.BOUNDARY_REPEATS_SQL),
    (fetches.scan_stop_at_error, fetches.LENIENT_RECORDS_SQL),
    (fetches.page_latency_quantiles, fetches.LATENCY_RANKS_SQL),
    (fetches.ingest_raw_snapshot, fetches.COMPLETED_RUN_RECORDS_SQL),
    (fetches.explode_page_records, fetches.ALL_ARRAY_RECORDS_SQL),
    (layers.refresh_all, layers.REFRESH_COUNTS_SQL),
    (records.summarize_breweries, records.BREWERY_COUNTS_SQL),
    (records.refine_breweries_ordered, records.EARLIEST_CLEAN_ROWS_SQL),
    (records.latest_brewery_version, records.NEWEST_VERSION_ROWS_SQL),
    (records.counts_per_snapshot, records.BREWERY_COUNTS_PER_SNAPSHOT_SQL),
    (records.snapshot_diff, records.SNAPSHOT_CHANGES_SQL),
    (records.first_seen_per_day, records.FIRST_SEEN_SQL),
    (records.brewery_history_versions, records.HISTORY_VERSIONS_SQL),
    (records.snapshot_quality_report, records.SNAPSHOT_QUALITY_SQL),
    (records.field_null_profile, records.FIELD_NULL_PROFILE_SQL),
    (records.duplicate_id_report, records.DUPLICATE_IDS_SQL),
    (records.case_variant_countries, records.COUNTRY_SPELLINGS_SQL),
    (records.brewery_type_variants, records.TYPE_SPELLINGS_SQL),
    (records.fill_missing_country, records.FILLED_COUNTRY_SQL),
    (current.summarize_silver, current.SUMMARY_COUNTS_SQL),
    (current.count_by_country_state, current.COUNTRY_STATE_COUNTS_SQL),
    (current.country_type_share, current.TYPE_SHARES_SQL),
    (current.top_countries, current.TOP_COUNTRIES_SQL),
    (current.countries_in_silver, current.COUNTRY_TOTALS_SQL),
    (current.coordinate_validity_report, current.COORDINATE_CLASSES_SQL),
    (current.stale_current_rows, current.STALE_ROWS_SQL),
    (current.orphan_silver_countries, current.ORPHAN_COUNTRIES_SQL),
    (current.overwrite_country_partitions, current.COUNTRY_OVERWRITE_SQL),
    (current.upsert_current_breweries, current.ID_UPSERT_SQL),
    (current.read_country_partition, current.ONE_COUNTRY_ROWS_SQL),
    (current.export_named_country_files, current.ALL_CURRENT_ROWS_SQL),
    (current.link_duplicate_listings, current.LINKED_GROUPS_SQL),
    (changes.changes_latest_per_id, changes.NEWEST_EVENTS_SQL),
    (changes.apply_change_feed, changes.MERGED_TABLE_SQL),
    (changes.clean_table_compaction, changes.FOLDED_TABLE_SQL),
    (changes.change_activity_by_country_day, changes.ACTIVITY_BY_DAY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, job, sql):
    source = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, source), sql, source)


@pytest.mark.parametrize("job,sql", [(changes.change_activity_by_country_day, changes.ACTIVITY_BY_DAY_SQL),
                                     (records.snapshot_quality_report, records.SNAPSHOT_QUALITY_SQL)])
def test_utc_days_do_not_depend_on_session_zone(spark, sf001, job, sql):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = job(spark, sf001).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert rows(got) == rows(duck(sf001).execute(sql).fetchall())
