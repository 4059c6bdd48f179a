"""Time renderings used by the serving layer."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# HTTP date text, as web responses carry times: 'Tue, 07 Feb 2017 16:34:48 GMT'.
HTTP_DATE_FORMAT = "EEE, dd MMM yyyy HH:mm:ss 'GMT'"


def http_date(ts: Column) -> Column:
    """Render a UTC timestamp as HTTP date text (the session zone must be UTC)."""
    return F.date_format(ts, HTTP_DATE_FORMAT)


def epoch_ms(ts: Column) -> Column:
    """Milliseconds since 1970-01-01 00:00:00 UTC."""
    return F.unix_millis(ts)


def hour_label(ts: Column) -> Column:
    """Folder label for an arrival hour, ``yyyyMMddHH`` in UTC."""
    return F.date_format(ts, "yyyyMMddHH")
