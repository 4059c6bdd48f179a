"""The click topic: publishing payloads and reading messages back.

With a broker list the Kafka source and sink are used (the Kafka connector
must be on the classpath). Without one, a topic is a folder of Parquet files
partitioned by topic name, holding the same columns a Kafka record has, which
is what jobs and checks use where no broker runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickgraph.operators.clicks import CLICK_TOPIC


def publish(values: DataFrame, topic: str = CLICK_TOPIC, servers: str | None = None, path: str | None = None) -> None:
    """Send one unkeyed message per row of ``values`` (a ``value`` column)."""
    out = values.select(F.lit(None).cast("binary").alias("key"), F.col("value").cast("string").alias("value"))
    if servers:
        (
            out.write.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("topic", topic)
            .save()
        )
        return
    if not path:
        raise ValueError("publish needs either broker servers or a topic folder path")
    out.withColumn("topic", F.lit(topic)).write.mode("append").partitionBy("topic").parquet(path)


def read_published(spark: SparkSession, path: str, topic: str = CLICK_TOPIC) -> DataFrame:
    """Messages of a folder topic: topic and value."""
    rows = spark.read.schema("key binary, value string, topic string").parquet(path)
    return rows.where(F.col("topic") == F.lit(topic)).select("topic", "value")


def read_kafka_topic(spark: SparkSession, servers: str, topic: str = CLICK_TOPIC) -> DataFrame:
    """A Kafka topic as a stream with the declared message columns.

    Kafka records carry no message number, so ``message_id`` is built from the
    partition and offset, which identify a record uniquely.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .load()
    )
    return raw.select(
        (F.col("partition").cast("long") * F.lit(1 << 40) + F.col("offset")).alias("message_id"),
        F.col("topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("arrival_ts"),
        F.col("value").cast("string").alias("value"),
    )
