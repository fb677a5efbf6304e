"""Lenient parsing of timestamps sent as text by the catalogue API."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shapes: yyyy-MM-dd, yyyy/MM/dd, or yyyy-MM-dd then 'T' or a space then
# HH:mm:ss with an optional fraction and an optional 'Z'. All are read as UTC.
DATE_DASH = r"^\d{4}-\d{2}-\d{2}$"
DATE_SLASH = r"^\d{4}/\d{2}/\d{2}$"
DATE_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?Z?$"


def parse_utc_timestamp(text: Column) -> Column:
    """Parse one of the accepted shapes as a UTC timestamp; anything else is NULL.

    Impossible dates or times (2025-02-30, 25:00:00) are NULL as well.
    """
    s = text.cast("string")
    iso = (
        F.when(s.rlike(DATE_DASH), F.concat(s, F.lit("T00:00:00Z")))
        .when(s.rlike(DATE_SLASH), F.concat(F.translate(s, "/", "-"), F.lit("T00:00:00Z")))
        .when(s.rlike(DATE_TIME), F.concat(F.regexp_replace(F.translate(s, " ", "T"), "Z$", ""), F.lit("Z")))
    )
    return iso.try_cast("timestamp")
