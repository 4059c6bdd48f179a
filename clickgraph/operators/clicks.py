"""Decode raw click messages into typed clicks and quarantine the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickgraph.functions.payload import parse_payload, reject_reason, strict_click_time

CLICK_TOPIC = "clickstream"


def on_topic(messages: DataFrame, topic: str = CLICK_TOPIC) -> DataFrame:
    return messages.where(F.col("topic") == F.lit(topic))


def with_payload(messages: DataFrame) -> DataFrame:
    """Add the parsed payload, the strictly parsed click time and the reject reason.

    The payload is produced by a generator (``inline`` of a one-element array).
    The optimizer does not move filters below a generator, so the JSON is
    parsed once per message, after any repartitioning, even though several
    later columns and filters read it. Otherwise each reference would be
    inlined into the pushed-down filter and parse the payload again.
    """
    parsed = parse_payload(F.col("value"))
    staged = messages.select("*", F.inline(F.array(F.struct(parsed.alias("_payload")))))
    return staged.withColumn("_click_time", strict_click_time(F.col("_payload.timestamp"))).withColumn(
        "_reason", reject_reason(F.col("_payload"), F.col("_click_time"))
    )


def _clicks(staged: DataFrame, keep: list[str]) -> DataFrame:
    return staged.where(F.col("_reason").isNull()).select(
        *keep,
        F.col("_payload.prev_title").alias("prev_title"),
        F.col("_payload.curr_title").alias("curr_title"),
        F.col("_payload.type").alias("type"),
        F.col("_click_time").alias("timestamp"),
    )


def _rejects(staged: DataFrame, keep: list[str]) -> DataFrame:
    return staged.where(F.col("_reason").isNotNull()).select(
        *keep, "value", F.col("_reason").alias("reason")
    )


def decode_clicks(messages: DataFrame, topic: str = CLICK_TOPIC, keep: list[str] | None = None) -> DataFrame:
    """Good payloads of one topic as clicks: message_id, titles, type and click time.

    ``keep`` names extra message columns to carry along (for example
    ``arrival_ts`` for the live jobs). Works on batch and streaming frames.
    """
    keep = ["message_id"] + [c for c in (keep or []) if c != "message_id"]
    return _clicks(with_payload(on_topic(messages, topic)), keep)


def rejected_payloads(messages: DataFrame, topic: str = CLICK_TOPIC, keep: list[str] | None = None) -> DataFrame:
    """Messages of one topic that :func:`decode_clicks` does not keep, with the reason."""
    keep = ["message_id"] + [c for c in (keep or []) if c != "message_id"]
    return _rejects(with_payload(on_topic(messages, topic)), keep)


def stage_payloads(messages: DataFrame, topic: str = CLICK_TOPIC) -> DataFrame:
    """Messages of one topic with their parse; persist it to split it twice."""
    return with_payload(on_topic(messages, topic))


def split_staged(staged: DataFrame, keep: list[str] | None = None):
    """(clicks, rejects) from a :func:`stage_payloads` frame."""
    keep = ["message_id"] + [c for c in (keep or []) if c != "message_id"]
    return _clicks(staged, keep), _rejects(staged, keep)


def split_payloads(messages: DataFrame, topic: str = CLICK_TOPIC, keep: list[str] | None = None):
    """Both halves from one parse: (clicks, rejects). They split the topic exactly."""
    return split_staged(stage_payloads(messages, topic), keep)


def decode_lines(lines: DataFrame) -> DataFrame:
    """Clicks from archive lines (a ``value`` column); bad lines are left out."""
    staged = with_payload(lines)
    return staged.where(F.col("_reason").isNull()).select(
        F.col("_payload.prev_title").alias("prev_title"),
        F.col("_payload.curr_title").alias("curr_title"),
        F.col("_payload.type").alias("type"),
        F.col("_click_time").alias("timestamp"),
    )
