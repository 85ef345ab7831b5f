"""Streaming jobs over files landing in a folder: results after a restart
equal the batch computation, and a replayed batch changes nothing."""

import datetime as dt

from lakestrata.operators.changes import apply_changes, newest_event_per_id
from lakestrata.streaming import changes as SC
from lakestrata.streaming import raw_lines as SR
from lakestrata.streaming.logs import read_log, write_batch

CHANGE_SCHEMA = ("change_id long, id string, op string, event_time timestamp, arrival_time timestamp, "
                 "name string, brewery_type string, city string, state_province string, "
                 "country string, website_url string")
T = dt.datetime(2025, 6, 1, 10, 0, 0)


def ev(cid, bid, op, minutes, late_minutes=1, country="Chile", btype="micro", name="n"):
    return (cid, bid, op, T + dt.timedelta(minutes=minutes),
            T + dt.timedelta(minutes=minutes + late_minutes), name if op == "upsert" else None,
            btype if op == "upsert" else None, None, None,
            country if op == "upsert" else None, None)


# Made-up change events in arrival order, split over three landed files.
BATCHES = [
    [ev(1, "a", "upsert", 0, country=" Chile "), ev(2, "b", "upsert", 5),
     ev(2, "b", "upsert", 5), ev(3, "c", "upsert", 6, country=None)],
    [ev(4, "a", "upsert", 30, country="Peru"), ev(5, "c", "upsert", 40, btype="brewpub"),
     ev(6, "d", "delete", 41), ev(7, "b", "upsert", -200, late_minutes=300)],
    [ev(8, "a", "delete", 90), ev(2, "b", "upsert", 5), ev(9, "e", "upsert", 95, btype=None)],
]


def land(spark, folder, batches, start=0):
    for k, rows in enumerate(batches, start=start):
        spark.createDataFrame(rows, CHANGE_SCHEMA).coalesce(1).write.parquet(f"{folder}/chunk={k:04d}")


def stream_of(spark, folder):
    return (spark.readStream.schema(CHANGE_SCHEMA).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(folder))


def all_events(spark):
    return spark.createDataFrame([r for b in BATCHES for r in b], CHANGE_SCHEMA)


def test_refine_count_survives_restart(spark, workdir):
    landing = f"{workdir}/landing"
    paths = SC.StreamPaths(f"{workdir}/out", f"{workdir}/checkpoint")
    land(spark, landing, BATCHES[:2])
    SC.refine_count_stream(stream_of(spark, landing), paths).awaitTermination()
    land(spark, landing, BATCHES[2:], start=2)
    SC.refine_count_stream(stream_of(spark, landing), paths).awaitTermination()
    got = sorted(((r.country, r.brewery_type, r.brewery_count)
                  for r in SC.refine_counts(spark, paths).collect()), key=repr)
    # First upsert with a country per id by arrival: a (Chile), b (micro), c (brewpub), e.
    assert got == sorted([("Chile", "micro", 2), ("Chile", "brewpub", 1), ("Chile", None, 1)],
                         key=repr)
    emitted = read_log(spark, paths.log("counts"), SC.refine_counts(spark, paths).schema)
    assert emitted.select("batch_id").distinct().count() == 3


def test_apply_changes_stream_matches_batch_merge(spark, workdir):
    base = spark.createDataFrame(
        [("a", "old", "micro", "1 Main", "x", "s", "1", "Chile", 1.0, 2.0, "555", None,
          T - dt.timedelta(days=1)),
         ("d", "gone", "micro", None, "x", "s", None, "Peru", None, None, None, None,
          T - dt.timedelta(days=1)),
         ("z", "kept", "micro", None, "x", "s", None, "Peru", None, None, None, None,
          T + dt.timedelta(days=9)),
         (None, "no id", "micro", None, "x", "s", None, "Peru", None, None, None, None, T)],
        "id string, name string, brewery_type string, address_1 string, city string, "
        "state_province string, postal_code string, country string, longitude double, "
        "latitude double, phone string, website_url string, updated_at timestamp")
    landing = f"{workdir}/landing"
    paths = SC.StreamPaths(f"{workdir}/out", f"{workdir}/checkpoint")
    land(spark, landing, BATCHES[:1])
    SC.apply_changes_stream(stream_of(spark, landing), paths).awaitTermination()
    land(spark, landing, BATCHES[1:], start=1)
    SC.apply_changes_stream(stream_of(spark, landing), paths).awaitTermination()
    streamed = SC.current_table(spark, base, paths, all_events(spark).schema)
    batch = apply_changes(base, newest_event_per_id(all_events(spark)))
    assert sorted(streamed.collect(), key=repr) == sorted(batch.collect(), key=repr)
    assert {r.id for r in streamed.collect()} == {"b", "c", "e", "z", None}
    SC.publish_current_table(spark, base, paths, all_events(spark).schema, f"{workdir}/table")
    from lakestrata.sources.files import read_partitioned
    published = read_partitioned(spark, f"{workdir}/table", schema=streamed.schema)
    assert sorted(published.collect(), key=repr) == sorted(batch.collect(), key=repr)


def test_replayed_batch_changes_nothing(spark, workdir):
    log = f"{workdir}/log"
    df = spark.createDataFrame([(1, "x")], "k int, v string")
    write_batch(df, log, 0)
    write_batch(df, log, 1)
    write_batch(df, log, 1)
    assert read_log(spark, log, df.schema).count() == 2


def test_windowed_activity_drops_late_events(spark, workdir):
    landing = f"{workdir}/landing"
    paths = SC.StreamPaths(f"{workdir}/out", f"{workdir}/checkpoint")
    land(spark, landing, BATCHES)
    SC.windowed_activity_stream(stream_of(spark, landing), paths).awaitTermination()
    got = sorted((r.window_start, r.op, r.events) for r in SC.hourly_activity(spark, paths).collect())
    h10, h11 = T, T + dt.timedelta(hours=1)
    assert got == [(h10, "delete", 1), (h10, "upsert", 5), (h11, "delete", 1), (h11, "upsert", 1)]
    late = SC.late_events(spark, paths, all_events(spark).schema).collect()
    assert [r.change_id for r in late] == [7]


def test_windowed_activity_counts_events_delivered_far_out_of_order(spark, workdir):
    landing = f"{workdir}/landing"
    paths = SC.StreamPaths(f"{workdir}/out", f"{workdir}/checkpoint")
    # Made-up events: the last ones arrived ten hours before those delivered first.
    land(spark, landing, [[ev(1, "a", "upsert", 600)], [ev(2, "b", "upsert", 660)],
                          [ev(3, "c", "upsert", 0), ev(4, "d", "upsert", 1, late_minutes=180)],
                          [ev(3, "c", "upsert", 0), ev(1, "a", "upsert", 600)]])
    SC.windowed_activity_stream(stream_of(spark, landing), paths).awaitTermination()
    counts = {r.window_start: r.events for r in SC.hourly_activity(spark, paths).collect()}
    assert counts == {T + dt.timedelta(hours=h): 1 for h in (0, 10, 11)}
    assert [r.change_id for r in SC.late_events(spark, paths, all_events(spark).schema).collect()] == [4]


def test_raw_lines_stream_keeps_first_record(spark, workdir):
    schema = "line_id long, snapshot_date date, line string"
    day = dt.date(2025, 6, 1)
    # Made-up raw lines, one of them cut off.
    chunks = [[(1, day, '{"id": "a", "country": "B "}'), (2, day, '{"id": "a", "country": "C"}'),
               (3, day, "{broken")],
              [(4, day, '{"id": null, "country": "D"}'), (5, day, '{"id": "b"}'),
               (6, day, '{"id": null, "country": "E"}'), (0, day, '{"id": "b", "country": "F"}')]]
    landing = f"{workdir}/landing"
    for k, rows in enumerate(chunks):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{landing}/chunk={k:04d}")
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", "true").parquet(landing))
    paths = SC.StreamPaths(f"{workdir}/out", f"{workdir}/checkpoint")
    SR.raw_lines_to_silver_stream(stream, paths).awaitTermination()
    from lakestrata.plans.raw_lines import PARSED_COLUMNS, decode_lines
    rec_schema = decode_lines(spark.createDataFrame([], schema)).select(*PARSED_COLUMNS).schema
    got = sorted(((r.line_id, r.id, r.country)
                  for r in SR.clean_table(spark, paths, rec_schema).collect()), key=repr)
    assert got == sorted([(1, "a", "B"), (4, None, "D"), (0, "b", "F")], key=repr)
    bad = SR.quarantined(spark, paths, spark.createDataFrame(
        [], "line_id long, snapshot_date date, line string, reason string").schema).collect()
    assert [(r.line_id, r.reason) for r in bad] == [(3, "not_json")]


def test_refine_count_moves_an_id_when_an_earlier_arrival_lands_late(spark, workdir):
    landing = f"{workdir}/landing"
    paths = SC.StreamPaths(f"{workdir}/out", f"{workdir}/checkpoint")
    land(spark, landing, [[ev(1, "x", "upsert", 10, country="A")],
                          [ev(2, "x", "upsert", 5, country="B"), ev(3, "y", "upsert", 20, country="A")]])
    SC.refine_count_stream(stream_of(spark, landing), paths).awaitTermination()
    got = sorted((r.country, r.brewery_count) for r in SC.refine_counts(spark, paths).collect())
    assert got == [("A", 1), ("B", 1)]


def test_refine_count_keeps_first_sightings_without_a_call_per_id(spark, workdir):
    landing = f"{workdir}/landing"
    paths = SC.StreamPaths(f"{workdir}/out", f"{workdir}/checkpoint")
    # Made-up events: x moves twice, each time to an earlier arrival, and one comes again.
    land(spark, landing, [[ev(3, "x", "upsert", 30, country="A"), ev(4, "y", "upsert", 31, country="A")],
                          [ev(2, "x", "upsert", 20, country="B"), ev(4, "y", "upsert", 31, country="A")],
                          [ev(1, "x", "upsert", 10, country="C", btype=None), ev(5, "y", "upsert", 40, country="D")]])
    query = SC.refine_count_stream(stream_of(spark, landing), paths)
    query.awaitTermination()
    got = sorted((r.country, r.brewery_type, r.brewery_count) for r in SC.refine_counts(spark, paths).collect())
    assert got == [("A", "micro", 1), ("C", None, 1)]
    assert query.lastProgress["stateOperators"][0]["operatorName"] == "stateStoreSave"
