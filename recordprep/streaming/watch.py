"""Watching deliveries: an alert for each announced file that isn't complete in time.

Announcements and delivered lines are two streams that meet in one state per file.  The arrival of lines is the clock: once
it has passed a file's deadline, a timer opens the alert, whether or not a line of the file ever comes.
An alert is closed when the file is complete.  State, timers and clock are in the checkpoint, and
each batch's alerts are written in a partition of their own, so a restart neither repeats nor loses one.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from datetime import timedelta

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from recordprep.sinks.storage import read_parquet_or_empty
from recordprep.streaming.loads import write_batch

MAX_WAIT = timedelta(hours=24)

#: What is known of a file: its announcement (the deadline is null before it comes), bytes and lines by arrival as JSON, and
#: whether its alert is open, or all is done.  Times are microseconds.
STATE = "file_name string, deadline long, n_bytes long, line_end long, arrivals string, phase string"
ALERTS = "file_id long, file_name string, deadline long, bytes_in_time long, completed long"


def _micros(time: str) -> Column:
    """Microseconds since 1970 of a zone-less time, whatever the session's time zone."""
    seconds = F.unix_date(F.to_date(time)).cast("long") * 86_400 + F.hour(time) * 3600 + F.minute(time) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), F.col(time)) * 1_000_000).cast("long")


def _watch(key: tuple[int], rows: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    name, deadline, n_bytes, line_end, arrivals, phase = state.get if state.exists else (None, None, None, None, "{}", "waiting")
    held = json.loads(arrivals)
    for batch in [] if state.hasTimedOut else rows:
        told = batch[batch["deadline"].notna()]
        if len(told) and deadline is None:
            name, deadline, n_bytes, line_end = told.iloc[0][["file_name", "deadline", "n_bytes", "line_end"]]
        for at, sizes in batch[batch["arrived"].notna()].groupby("arrived")["size"]:
            size, lines = held.get(str(int(at)), (0, 0))
            held[str(int(at))] = size + int(sizes.sum()), lines + len(sizes)

    def alert(in_time: int, completed: int | None) -> pd.DataFrame:
        return pd.DataFrame({"file_id": [key[0]], "file_name": [name], "deadline": [int(deadline)], "bytes_in_time": [in_time], "completed": pd.array([completed], "Int64")})

    if deadline is not None and phase != "done":
        in_time = total = 0
        completed = None
        for at in sorted(map(int, held)):
            size, lines = held[str(at)]
            total += size + lines * int(line_end)
            in_time = total if at <= deadline else in_time
            completed = at if completed is None and total >= n_bytes else completed
        if completed is None and n_bytes <= 0:
            completed = deadline
        late = state.hasTimedOut or any(int(at) > deadline for at in held) or state.getCurrentWatermarkMs() * 1000 > deadline
        if completed is not None and completed <= deadline:
            phase = "done"
        elif completed is not None:
            phase = "done"
            yield alert(in_time, completed)
        elif late and phase == "waiting":
            phase = "open"
            yield alert(in_time, None)
        if phase == "done":
            held = {}
    state.update((name, *(None if x is None else int(x) for x in (deadline, n_bytes, line_end)), json.dumps(held) if phase != "done" else "{}", phase))
    if phase == "waiting" and deadline is not None:
        state.setTimeoutTimestamp(max(int(deadline) // 1000 + 1, state.getCurrentWatermarkMs() + 1))


def start_delivery_watch(files: DataFrame, lines: DataFrame, out_dir: str, checkpoint: str, max_wait: timedelta = MAX_WAIT,
                         available_now: bool = True) -> StreamingQuery:
    """Write alerts on ``files`` whose ``lines`` don't sum up to ``n_bytes`` within ``max_wait`` of their export, under ``out_dir/alerts``."""
    wait, none = int(max_wait.total_seconds() * 1_000_000), F.lit(None).cast("long")
    # Without a time of its own, an announcement is never late and doesn't move the clock.
    announced = (files.select("file_id", "file_name", (_micros("exported_at") + wait).alias("deadline"), "n_bytes",
                              F.when(F.col("line_ending") == "CRLF", 2).otherwise(1).cast("long").alias("line_end"), none.alias("arrived"), none.alias("size"),
                              F.lit(None).cast("timestamp").alias("clock")))
    arrived = (lines.select("file_id", F.lit(None).cast("string").alias("file_name"), none.alias("deadline"), none.alias("n_bytes"), none.alias("line_end"),
                            _micros("arrived_at").alias("arrived"), F.octet_length("line").cast("long").alias("size"),
                            F.timestamp_micros(_micros("arrived_at")).alias("clock")))
    alerts = announced.union(arrived).withWatermark("clock", "1 millisecond").groupBy("file_id").applyInPandasWithState(_watch, ALERTS, STATE, "update", GroupStateTimeout.EventTimeTimeout)
    writer = (alerts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, batch_id: write_batch(batch, f"{out_dir}/alerts", batch_id)))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per alert; ``completed_at`` is null while it is open."""
    rows = read_parquet_or_empty(spark, f"{out_dir}/alerts", ALERTS + ", _batch_id bigint")
    time = lambda micros: F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=(micros / F.lit(1_000_000).cast("decimal(10,0)")).cast("decimal(18,6)"))
    return (rows.groupBy("file_id", "file_name", "deadline").agg(F.max("bytes_in_time").alias("bytes_in_time"), F.min("completed").alias("completed"))
            .select("file_id", "file_name", time(F.col("deadline")).alias("deadline"), "bytes_in_time", time(F.col("completed")).alias("completed_at")))
