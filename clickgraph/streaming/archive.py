"""Archive the raw click topic: payloads unchanged, one per line, in hourly folders.

Folders are named by topic, arrival hour (``yyyyMMddHH``, UTC) and micro-batch.
A micro-batch that is repeated after a failure replaces its own folders, so
whoever reads the folders by pattern finds every line once. Each hour of a
micro-batch gets as many files as its bytes need. Its messages are read again to
write them, not kept in memory, as their text is most of the data.

A line ends with a newline only. The few payloads that hold a newline themselves
have it marked (see :func:`to_line`), so they stay on one line and come back whole.
Files are gzipped, as payloads are much alike. Such a file is read by one task, but
none has more lines than one task wrote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickgraph.functions.timefmt import hour_label
from clickgraph.operators.clicks import CLICK_TOPIC, decode_lines
from clickgraph.streaming.runner import with_trigger


#: Bytes of an hour's lines that one task writes.
BYTES_PER_WRITER = 128 << 20
#: Stands before a letter for a newline (n) or for itself (r). JSON text can't hold it.
_MARK = "\x1e"


def to_line(value: Column) -> Column:
    """A payload as one line: unchanged unless it holds a newline or the mark."""
    marked = F.replace(value, F.lit(_MARK), F.lit(_MARK + "r"))
    return F.replace(marked, F.lit("\n"), F.lit(_MARK + "n"))


def from_line(line: Column) -> Column:
    """The payload that :func:`to_line` made the line of."""
    marked = F.replace(line, F.lit(_MARK + "n"), F.lit("\n"))
    return F.replace(marked, F.lit(_MARK + "r"), F.lit(_MARK))


def _read_lines(spark: SparkSession, path: str, schema: str, all_below: bool = False) -> DataFrame:
    rows = spark.read.schema(schema).option("lineSep", "\n").option("recursiveFileLookup", all_below).text(path)
    return rows.withColumn("value", from_line(F.col("value")))


def archive_lines(messages: DataFrame, topic: str = CLICK_TOPIC) -> DataFrame:
    """The lines to archive: non-null payloads of one topic with their folder labels."""
    kept = messages.where((F.col("topic") == F.lit(topic)) & F.col("value").isNotNull())
    line = to_line(F.col("value")).alias("value")
    return kept.select(line, "topic", hour_label(F.col("arrival_ts")).alias("hour"), F.xxhash64("value", "arrival_ts").alias("_deal"))


def _write_lines(lines: DataFrame, archive_dir: str, epoch_id: int, max_records: int | None) -> None:
    writers = F.ceil(F.sum(F.octet_length("value") + 1) / F.lit(BYTES_PER_WRITER))
    # One row per hour of the micro-batch.
    hours = lines.groupBy("hour").agg(writers.alias("_writers"))
    dealt = lines.join(F.broadcast(hours), "hour").withColumn("_writer", F.pmod("_deal", "_writers"))
    writer = (
        dealt.repartition("hour", "_writer")
        .select("value", "topic", "hour", F.lit(int(epoch_id)).cast("long").alias("epoch"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("lineSep", "\n")
        .option("compression", "gzip")
        .partitionBy("topic", "hour", "epoch")
    )
    if max_records:
        writer = writer.option("maxRecordsPerFile", int(max_records))
    writer.text(archive_dir)


def start_archive(
    messages: DataFrame,
    archive_dir: str,
    checkpoint: str,
    every: str | None = "1 minute",
    topic: str = CLICK_TOPIC,
    max_records_per_file: int | None = None,
) -> StreamingQuery:
    """Start the archiver. ``max_records_per_file`` rolls files by line count."""

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        _write_lines(archive_lines(batch, topic), archive_dir, epoch_id, max_records_per_file)

    writer = messages.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return with_trigger(writer, every).start()


def read_archive(spark: SparkSession, archive_dir: str, topic: str = CLICK_TOPIC) -> DataFrame:
    """Archived payloads with their hour label."""
    rows = _read_lines(spark, archive_dir, "value string, topic string, hour string, epoch bigint")
    return rows.where(F.col("topic") == F.lit(topic)).select("value", "hour")


def archive_pattern(archive_dir: str, topic: str = CLICK_TOPIC, hours: str = "*") -> str:
    """Folder pattern of an archive's hours, as the batch jobs read it."""
    return f"{archive_dir.rstrip('/')}/topic={topic}/hour={hours}"


def scan_archive(spark: SparkSession, pattern: str) -> DataFrame:
    """Clicks from archive files matched by a folder pattern, with the declared
    click schema applied line by line; lines that do not decode are left out."""
    return decode_lines(_read_lines(spark, pattern, "value string", all_below=True))


def lines_per_file(mean_line_bytes: float, roll_bytes: int = 20_000_000, check_every: int = 1000) -> int:
    """Lines per archive file: the first multiple of ``check_every`` lines whose
    expected size passes ``roll_bytes`` at the measured mean line size."""
    if not mean_line_bytes or mean_line_bytes <= 0:
        return check_every
    blocks = int(roll_bytes // (check_every * mean_line_bytes)) + 1
    return blocks * check_every


def start_rolling_archive(
    messages: DataFrame,
    archive_dir: str,
    checkpoint: str,
    every: str | None = "1 minute",
    topic: str = CLICK_TOPIC,
    roll_bytes: int = 20_000_000,
    check_every: int = 1000,
) -> StreamingQuery:
    """Archive with files rolled by size, the way a single spooling consumer rolls
    its file: each file holds a multiple of ``check_every`` lines and just passes
    ``roll_bytes``. Each micro-batch measures its mean line size, sets Spark's
    per-file line limit from it, and writes into its own epoch folder, replaced
    on replay."""

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        lines = archive_lines(batch, topic)
        mean = lines.agg(F.avg(F.octet_length("value") + 1).alias("m")).first()["m"]
        _write_lines(lines, archive_dir, epoch_id, lines_per_file(mean, roll_bytes, check_every))

    writer = messages.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return with_trigger(writer, every).start()


def archive_files(spark: SparkSession, archive_dir: str, topic: str = CLICK_TOPIC) -> DataFrame:
    """One row per archive file: its hour, name, lines and bytes."""
    schema = "value string, topic string, hour string, epoch bigint"
    rows = spark.read.schema(schema).option("lineSep", "\n").text(archive_dir)
    return (
        rows.where(F.col("topic") == F.lit(topic))
        .withColumn("file", F.input_file_name())
        .groupBy("hour", "file")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum(F.octet_length("value") + 1).cast("long").alias("bytes"))
    )
