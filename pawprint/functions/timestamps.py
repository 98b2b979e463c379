"""UTC readings and renderings of timestamps that do not depend on the session time zone.

Spark parses and formats timestamps in the session time zone. Where that zone skips or repeats
an hour, shifting the result cannot mend it, so these helpers never pass through local time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_utc(text: Column, pattern: str) -> Column:
    """Read wall-clock ``text`` as a UTC time; null when it does not match ``pattern``."""
    return F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(pattern + "X"))


def utc_date(ts: Column) -> Column:
    """The UTC calendar day of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_stamp(ts: Column) -> Column:
    """Render a timestamp as yyyyMMddHHmmss in UTC."""
    second = F.pmod(F.unix_seconds(ts), F.lit(86400))
    clock = F.format_string("%02d%02d%02d", F.floor(second / 3600), F.floor(second / 60) % 60, second % 60)
    return F.concat(F.translate(utc_date(ts).cast("string"), "-", ""), clock)


def utc_hour(ts: Column) -> Column:
    """Start of the UTC hour containing a timestamp."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)
