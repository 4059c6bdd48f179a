"""Command-line entry points for the jobs, for ``spark-submit`` or ``python -m clickgraph``.

    python -m clickgraph top-pairs ARCHIVE BY_SOURCE BY_TOPIC [--k 10]
    python -m clickgraph pair-stores ARCHIVE BY_SOURCE BY_TOPIC
    python -m clickgraph rank ARCHIVE HISTORY ITERATIONS [--date YYYY-MM-DD]
    python -m clickgraph live SERVERS TABLE QUARANTINE CHECKPOINT [--every '1 second']
    python -m clickgraph archive SERVERS ARCHIVE CHECKPOINT [--every '1 minute']

ARCHIVE is a folder pattern of archive hours, such as
``/archive/topic=clickstream/hour=*``. The rank date defaults to today (the day
of the run, not of the clicks).
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from clickgraph.operators.clicks import CLICK_TOPIC
from clickgraph.plans import jobs
from clickgraph.session import use_utc
from clickgraph.sources.topic import read_kafka_topic
from clickgraph.streaming import archive, live


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="clickgraph")
    sub = p.add_subparsers(dest="job", required=True)
    t = sub.add_parser("top-pairs", help="count pairs over the archive, replace both stores with the top k")
    t.add_argument("archive")
    t.add_argument("by_source")
    t.add_argument("by_topic")
    t.add_argument("--k", type=int, default=10)
    s = sub.add_parser("pair-stores", help="store every pair count in both layouts")
    s.add_argument("archive")
    s.add_argument("by_source")
    s.add_argument("by_topic")
    r = sub.add_parser("rank", help="rank pages over the archive and replace the run date in the history")
    r.add_argument("archive")
    r.add_argument("history")
    r.add_argument("iterations", type=int)
    r.add_argument("--date", type=dt.date.fromisoformat, default=None)
    r.add_argument("--k", type=int, default=100)
    lv = sub.add_parser("live", help="live per-referrer counts from a Kafka topic")
    lv.add_argument("servers")
    lv.add_argument("table")
    lv.add_argument("quarantine")
    lv.add_argument("checkpoint")
    lv.add_argument("--topic", default=CLICK_TOPIC)
    lv.add_argument("--every", default="1 second")
    ar = sub.add_parser("archive", help="archive a Kafka topic in hourly folders")
    ar.add_argument("servers")
    ar.add_argument("archive")
    ar.add_argument("checkpoint")
    ar.add_argument("--topic", default=CLICK_TOPIC)
    ar.add_argument("--every", default="1 minute")
    return p


def run(spark: SparkSession, argv: list[str] | None = None) -> None:
    args = parser().parse_args(argv)
    use_utc(spark)
    if args.job == "top-pairs":
        jobs.top_pairs_job(spark, args.archive, args.by_source, args.by_topic, args.k)
    elif args.job == "pair-stores":
        jobs.pair_store_job(spark, args.archive, args.by_source, args.by_topic)
    elif args.job == "rank":
        day = args.date or dt.datetime.now(dt.timezone.utc).date()
        jobs.rank_job(spark, args.archive, args.history, day, args.iterations, args.k)
    elif args.job == "live":
        msgs = read_kafka_topic(spark, args.servers, args.topic)
        live.start_live_counts(msgs, args.table, args.quarantine, args.checkpoint, args.every, args.topic).awaitTermination()
    elif args.job == "archive":
        msgs = read_kafka_topic(spark, args.servers, args.topic)
        archive.start_archive(msgs, args.archive, args.checkpoint, args.every, args.topic).awaitTermination()


def main() -> None:
    run(SparkSession.builder.appName("clickgraph").getOrCreate())


if __name__ == "__main__":
    main()
