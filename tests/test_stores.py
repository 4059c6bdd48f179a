"""Stored tables: what a later write replaces and what it leaves alone."""

import datetime as dt
import os
import tempfile
import time
from pathlib import Path

from clickgraph.operators import pagerank
from clickgraph.session import shared_dir
from clickgraph.sources.tables import loop_store, spread, stored

PAIRS = "source string, topic string, count bigint"


def test_steps_to_settle():
    assert pagerank.steps_to_settle(2_000_000) == 205
    assert pagerank.steps_to_settle(0) > 0


def test_rankings_keep_only_their_last_steps(spark):
    tables = lambda name: {*Path(shared_dir(spark).removeprefix("file:"), "clickgraph").glob(f"{name}-*")}
    links = spark.createDataFrame([(f"P{i}", f"P{i + 1}", 1) for i in range(8)], "prev_title string, curr_title string, n bigint")
    before = tables("page-ranks")
    assert pagerank.rank_graphs(links, {"n": 6}).count() == 9
    assert len(tables("page-ranks") - before) == 3  # the starting ranks and two steps
    before = tables("rank-state")
    assert pagerank.settle_click_ranks(links).count() == 9
    assert len(tables("rank-state") - before) == 2


def test_only_inputs_with_few_splits_are_spread(spark):
    cores = spark.sparkContext.defaultParallelism
    assert spread(spark.range(0, 100, 1, cores - 1)).rdd.getNumPartitions() == cores - 1
    assert spread(spark.range(0, 100, 1, cores // 2)).rdd.getNumPartitions() == cores


def test_storing_a_table_leaves_no_shuffle_files(spark):
    local = Path(os.environ.get("SPARK_LOCAL_DIRS") or tempfile.gettempdir())
    files = lambda: {*local.glob("blockmgr-*/*/shuffle_*.data")}
    before = files()
    # Frames that are still in use keep their shuffle files from being collected as garbage.
    twos, threes = (spark.range(1000).selectExpr(f"id % {n} AS k").groupBy("k").count() for n in (2, 3))
    assert len(stored(twos, "counts").collect()) == 2
    assert len(loop_store(spark, "counts")(threes).collect()) == 3
    ends = time.monotonic() + 10
    while files() - before and time.monotonic() < ends:
        time.sleep(0.2)
    assert not files() - before
