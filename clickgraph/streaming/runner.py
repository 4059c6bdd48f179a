"""Starting and finishing streaming queries.

Production jobs run on a processing-time trigger until stopped. Backfills and
checks use ``availableNow``: the query drains what the source holds in one or
more micro-batches, commits every batch to its checkpoint and ends.
"""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def with_trigger(writer: DataStreamWriter, every: str | None) -> DataStreamWriter:
    """``every`` is an interval such as '1 second', or None to drain and stop."""
    if every is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=every)


def drain(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to end, surfacing its failure if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
