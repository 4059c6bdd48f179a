"""Builders for small inputs that the tests make themselves."""

from __future__ import annotations

import datetime as dt
import json
import os
import time

from pyspark.sql import DataFrame, SparkSession

from clickgraph.schemas import MESSAGE_SCHEMA

DAY = dt.datetime(2017, 2, 7, 16, 34, 0)


def at(second: int, minute_offset: int = 0) -> dt.datetime:
    return DAY + dt.timedelta(minutes=minute_offset, seconds=second)


def payload(prev, curr, ts, kind="link", **extra) -> str:
    body = {"prev_title": prev, "curr_title": curr, "type": kind, "timestamp": ts}
    body.update(extra)
    return json.dumps(body)


def messages(spark: SparkSession, rows: list[tuple], first_id: int = 1) -> DataFrame:
    """Messages from (arrival time, value) pairs, all on the click topic."""
    data = [
        (first_id + i, "clickstream", 0, first_id + i, arrival, value)
        for i, (arrival, value) in enumerate(rows)
    ]
    return spark.createDataFrame(data, MESSAGE_SCHEMA)


def stage_batches(spark: SparkSession, folder: str, batches: list[DataFrame]) -> None:
    """Write each frame as its own click_messages file set, oldest first, so a
    file stream with one file per trigger sees them as separate micro-batches."""
    for i, df in enumerate(batches):
        df.coalesce(1).write.parquet(os.path.join(folder, f"click_messages_{i:04d}.parquet"))
        time.sleep(0.05)


def edges(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "prev_title string, curr_title string, n bigint")


# The small graph: two external referrers, pages A and B, dead end C.
SMALL_GRAPH = [
    ("other-google", "A", 3),
    ("other-google", "B", 1),
    ("other-bing", "A", 2),
    ("A", "B", 1),
    ("A", "C", 1),
    ("B", "A", 1),
    ("B", "C", 3),
]


def single_clicks(rows: list[tuple]) -> list[tuple]:
    """Expand (prev, curr, n) rows into n single clicks each."""
    return [(p, c) for p, c, n in rows for _ in range(n)]
