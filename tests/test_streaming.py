"""Streaming loads over landed line files: restarts and replays neither lose nor repeat a file."""

import datetime
import os
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from recordprep.operators.cleansing import cleansed_registrations
from recordprep.plans.loads import loadable_rows
from recordprep.plans.targets import read_targets
from recordprep.plans.warehouse import new_warehouse
from recordprep.sinks.storage import new_work_dir
from recordprep.sources.lines import records
from recordprep.sources.tables import read_table
from recordprep.streaming import loads as S
from recordprep.streaming.handover import batch_to_stream_handover
from recordprep.streaming.lines import FILES_SCHEMA, line_stream
from recordprep.streaming.watch import read_alerts, start_delivery_watch
from tests.test_cleansing import HEADER, lines_frame

SOURCES = ["facebook", "pinterest"]

# Made-up delivered files: (file_id, arrival, data lines).
FILES = [
    (1, "2026-01-01 10:15:00", ["Ann;;Lee;1990-01-02;US;f;facebook", "Ann;;Lee;1990-01-02;US;f;facebook",
                                "Bo;;Kim;1980-03-02;UK;m;pinterest", "Cy;x;Ng;1970-01-01;AU;f"]),
    (2, "2026-01-01 10:45:00", ["Ann;;Lee;1990-01-02;US;f;facebook", "Di;;Ox;1990-02-30;US;f;facebook"]),
    (3, "2026-01-02 08:00:00", ["ann;;Lee;01/02/1990;US;f;Face#book", "Ed;;Fu;1960-06-06;CA;m;mail", ""]),
]


def land(folder, file_id, arrived, rows):
    ts = datetime.datetime.fromisoformat(arrived)
    lines = [HEADER, *rows]
    table = pa.table({"file_id": pa.array([file_id] * len(lines), pa.int64()),
                      "line_no": pa.array(range(1, len(lines) + 1), pa.int64()),
                      "line": pa.array(lines, pa.string()),
                      "arrived_at": pa.array([ts] * len(lines), pa.timestamp("us"))})
    os.makedirs(folder, exist_ok=True)
    pq.write_table(table, os.path.join(folder, f"file-{file_id}.parquet"))


def expected_loaded(spark, folder):
    lines = spark.read.schema("file_id bigint, line_no bigint, line string, arrived_at timestamp_ntz").parquet(folder)
    rows = cleansed_registrations(records(lines, keep=["file_id"]), SOURCES, per=["file_id"])
    bad = rows.where(F.col("birthday").isNull()).select("file_id").distinct()
    ok = rows.where(F.col("route").isin(*SOURCES)).join(bad, "file_id", "left_anti")
    return Counter(ok.select("file_id", "customer", "birthday", "nationality", "sex", "route").collect())


def loaded(spark, out):
    return Counter(S.read_loaded(spark, out).drop("_created_at").collect())


def new_feed(spark):
    schema = [("customer", "string"), ("birthday", "date"), ("nationality", "string"), ("sex", "string"),
              ("_created_at", "timestamp_ntz")]
    return S.Feed(new_warehouse(spark, "t"), [(s, None) for s in SOURCES], schema, "feed")


def assert_in_tables(spark, feed, rows):
    """Files and catalog tables hold exactly ``rows``, and the audit counts them."""
    cols = ["customer", "birthday", "nationality", "sex", "route"]
    expected = Counter()
    for row, n in rows.items():
        expected[tuple(row[c] for c in cols)] += n
    wh = feed.warehouse
    stored = read_targets(spark, wh, feed.routes, feed.schema).select(*cols).collect()
    assert Counter(map(tuple, stored)) == expected
    tables = [spark.table(wh.table(f"{s}_data")).withColumn("route", F.lit(s)).select(*cols).collect() for s in SOURCES]
    assert Counter(tuple(r) for t in tables for r in t) == expected
    status = wh.read_status(spark).collect()
    assert {r.status for r in status} == {"succeeded"}
    assert sum(r.n_rows for r in status) == sum(expected.values())


def test_restart_loads_each_file_once(spark, tmp_dir):
    landing = os.path.join(tmp_dir, "landing")
    for f in FILES[:2]:
        land(landing, *f)
    out, feed = new_work_dir(spark, "t-stream"), new_feed(spark)
    stream = line_stream(spark, landing, max_files_per_trigger=1)
    S.run_stream(stream, S.registration_batches(out, feed), f"{out}/_checkpoint").awaitTermination()
    first = loaded(spark, out)
    assert {r.file_id for r in first} == {1}
    land(landing, *FILES[2])
    S.run_stream(line_stream(spark, landing, max_files_per_trigger=1), S.registration_batches(out, feed),
                 f"{out}/_checkpoint").awaitTermination()
    S.run_stream(line_stream(spark, landing), S.registration_batches(out, feed),
                 f"{out}/_checkpoint").awaitTermination()
    assert loaded(spark, out) == expected_loaded(spark, landing)
    assert_in_tables(spark, feed, loaded(spark, out))
    rejected = spark.read.parquet(f"{out}/rejected").collect()
    assert [(r.file_id, r.n_bad_dates) for r in rejected] == [(2, 1)]


def test_replayed_batch_replaces_its_output(spark, tmp_dir):
    landing = os.path.join(tmp_dir, "landing")
    for f in FILES:
        land(landing, *f)
    out, feed = new_work_dir(spark, "t-replay"), new_feed(spark)
    batch = spark.read.schema("file_id bigint, line_no bigint, line string, arrived_at timestamp_ntz").parquet(landing)
    handler = S.registration_batches(out, feed)
    handler(batch, 0)
    handler(batch, 0)
    assert loaded(spark, out) == expected_loaded(spark, landing)
    assert_in_tables(spark, feed, loaded(spark, out))


def test_files_split_over_batches_count_as_whole(spark, tmp_dir):
    landing = os.path.join(tmp_dir, "landing")
    for f in FILES:
        land(landing, *f)
    lines = spark.read.schema("file_id bigint, line_no bigint, line string, arrived_at timestamp_ntz").parquet(landing)
    # The repeated line of file 1 and the unreadable date of file 2 come in the second batch; the third is a replay.
    parts = [(lines.where("line_no <= 2"), 0), (lines.where("line_no > 2"), 1), (lines.where("line_no > 2"), 1)]
    out, feed = new_work_dir(spark, "t-split"), new_feed(spark)
    load, count = S.registration_batches(out, feed), S.route_count_batches(out, SOURCES)
    for part, batch_id in parts:
        load(part, batch_id)
        count(part, batch_id)
    assert loaded(spark, out) == expected_loaded(spark, landing)
    assert_in_tables(spark, feed, loaded(spark, out))
    assert {r.route: r.n_rows for r in S.read_route_counts(spark, out, SOURCES).collect()} == {
        "facebook": 4, "pinterest": 1, "other": 1}


def test_route_counts_hourly_first_seen_and_ragged(spark, tmp_dir):
    landing = os.path.join(tmp_dir, "landing")
    for f in FILES:
        land(landing, *f)
    out = new_work_dir(spark, "t-many")

    def run(handler, ck):
        S.run_stream(line_stream(spark, landing, max_files_per_trigger=1), handler, ck).awaitTermination()

    run(S.route_count_batches(out, SOURCES), f"{out}/_ck1")
    run(S.route_count_batches(out, SOURCES), f"{out}/_ck1")
    assert {r.route: r.n_rows for r in S.read_route_counts(spark, out, SOURCES).collect()} == {
        "facebook": 4, "pinterest": 1, "other": 1}
    run(S.hourly_arrival_batches(out), f"{out}/_ck2")
    hours = {(str(r.window_start), r.n_records, r.n_files) for r in S.read_hourly_arrivals(spark, out).collect()}
    assert hours == {("2026-01-01 10:00:00", 6, 2), ("2026-01-02 08:00:00", 3, 1)}
    S.start_first_seen(line_stream(spark, landing, max_files_per_trigger=1), out, f"{out}/_ck3").awaitTermination()
    seen = {(r.customer, str(r.birthday)): r.first_file_id for r in S.read_first_seen(spark, out).collect()}
    assert seen == {("Ann Lee", "1990-01-02"): 1, ("Bo Kim", "1980-03-02"): 1, ("Ed Fu", "1960-06-06"): 3}
    q = S.start_ragged_quarantine(line_stream(spark, landing), f"{out}/ragged", f"{out}/_ck4")
    q.awaitTermination()
    S.start_ragged_quarantine(line_stream(spark, landing), f"{out}/ragged", f"{out}/_ck4").awaitTermination()
    ragged = {(r.file_id, r.line_no, r.n_fields) for r in spark.read.parquet(f"{out}/ragged").collect()}
    assert ragged == {(1, 5, 6), (3, 4, 1)}


def test_first_seen_keeps_state_across_restarts(spark, tmp_dir):
    landing = os.path.join(tmp_dir, "landing")
    for f in FILES[:2]:
        land(landing, *f)
    out = new_work_dir(spark, "t-first")
    ck = f"{out}/_checkpoint"
    S.start_first_seen(line_stream(spark, landing, max_files_per_trigger=1), out, ck).awaitTermination()
    land(landing, *FILES[2])
    # Made-up late copy: same arrival as file 1 but a smaller file id, landing after a restart.
    land(landing, 0, "2026-01-01 10:15:00", ["Bo;;Kim;1980-03-02;UK;m;pinterest"])
    S.start_first_seen(line_stream(spark, landing, max_files_per_trigger=1), out, ck).awaitTermination()
    S.start_first_seen(line_stream(spark, landing), out, ck).awaitTermination()
    seen = {(r.customer, str(r.birthday)): (r.first_file_id, str(r.first_arrived_at))
            for r in S.read_first_seen(spark, out).collect()}
    assert seen == {("Ann Lee", "1990-01-02"): (1, "2026-01-01 10:15:00"),
                    ("Bo Kim", "1980-03-02"): (0, "2026-01-01 10:15:00"),
                    ("Ed Fu", "1960-06-06"): (3, "2026-01-02 08:00:00")}
    emitted = Counter((r.customer, r._batch_id) for r in spark.read.parquet(f"{out}/first_seen").collect())
    assert sum(n for (c, _), n in emitted.items() if c == "Ann Lee") == 1


def test_handover_loads_every_file_once(spark, sf0001):
    cut = [datetime.datetime(2026, 5, 1), datetime.datetime(2026, 9, 1)]
    lines = read_table(spark, sf0001, "reg_lines")
    arrival = {r.file_id: r.t for r in lines.groupBy("file_id").agg(F.min("arrived_at").alias("t")).collect()}
    cols = ["customer", "birthday", "nationality", "sex", "route"]
    early = lines.where(F.col("file_id").isin([f for f, t in arrival.items() if t < cut[0]]))
    expected = Counter(("batch", *r) for r in loadable_rows(early, SOURCES, cut[0]).select(*cols).collect())
    rows = cleansed_registrations(records(lines, keep=["file_id"]), SOURCES, per=["file_id"]).select("file_id", *cols).collect()
    bad = {r.file_id for r in rows if r.birthday is None}
    for r in rows:
        if arrival[r.file_id] >= cut[0] and r.file_id not in bad and r.route in SOURCES:
            expected[("incremental" if arrival[r.file_id] < cut[1] else "stream", *r[1:])] += 1
    got = batch_to_stream_handover(spark, sf0001)
    assert Counter(map(tuple, got.select("stage", *cols).collect())) == expected
    assert {stage for stage, *_ in expected} == {"batch", "incremental", "stream"}


def test_delivery_alerts_survive_restarts(spark, tmp_dir):
    """Made-up files of one 4-byte line and a terminator each; file 2 never comes, 3 comes late, 4 in two parts, 5 is due after the last line."""
    exported = {1: "2026-01-01 10:00:00", 2: "2026-01-01 11:00:00", 3: "2026-01-01 12:00:00", 4: "2026-01-01 12:00:00", 5: "2026-01-03 12:30:00"}
    arrivals = [(1, "2026-01-01 10:30:00"), (4, "2026-01-01 13:00:00"), (3, "2026-01-03 09:00:00.000001"), (4, "2026-01-03 10:00:00"), (9, "2026-01-04 00:00:00")]
    announced, landing = os.path.join(tmp_dir, "files"), os.path.join(tmp_dir, "landing")
    time = datetime.datetime.fromisoformat
    spark.createDataFrame([(i, f"f{i}", time(t), 10 if i == 4 else 5, "LF") for i, t in exported.items()], FILES_SCHEMA).coalesce(1).write.parquet(announced)
    os.makedirs(landing)

    def run():
        files = line_stream(spark, announced, schema=FILES_SCHEMA)
        start_delivery_watch(files, line_stream(spark, landing, max_files_per_trigger=1), f"{tmp_dir}/out", f"{tmp_dir}/checkpoint").awaitTermination()
        return {(r.file_id, r.bytes_in_time, r.completed_at) for r in read_alerts(spark, f"{tmp_dir}/out").collect()}

    def deliver(some):
        for i, at in some:
            table = pa.table({"file_id": pa.array([i], pa.int64()), "line_no": pa.array([1], pa.int64()), "line": ["abcd"], "arrived_at": pa.array([time(at)], pa.timestamp("us"))})
            pq.write_table(table, os.path.join(landing, f"{at[:10]}-{at[11:13]}-{i}.parquet"))

    deliver(arrivals[:2])
    assert run() == set()
    deliver(arrivals[2:3])
    assert run() == {(2, 0, None), (3, 0, time(arrivals[2][1])), (4, 5, None)}
    deliver(arrivals[3:])
    want = {(2, 0, None), (3, 0, time(arrivals[2][1])), (4, 5, time(arrivals[3][1]))}
    assert run() == want and run() == want
    rows = spark.read.parquet(f"{tmp_dir}/out/alerts")
    assert rows.groupBy("file_id", "completed").count().where("count > 1").count() == 0


def test_batch_reads_only_the_months_of_its_own_files(spark):
    out = new_work_dir(spark, "t-months")
    row = "Ann;;Lee;1990-01-02;US;f;facebook"

    def handle(batch_id, *args):
        batch = lines_frame(spark, *args)
        return S.whole_files(batch, batch_id, out, S.arrival_months(batch, batch_id, out))

    assert handle(0, [row], 1, "2026-01-31 23:59:59").count() == 1
    assert handle(1, [row], 2, "2026-02-01 00:00:00").count() == 1
    again = handle(2, [row, row], 2, "2026-02-01 00:00:00")
    assert again.count() == 3
    assert {f.split("_month=")[1][:10] for f in again.inputFiles()} == {"2026-02-01"}
