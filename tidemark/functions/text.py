"""String expressions for customer and report columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_name(first: Column, last: Column) -> Column:
    """First name, one space, last name; NULL if either part is NULL."""
    return F.concat(first, F.lit(" "), last)


def email_domain(email: Column) -> Column:
    """Text between the first ``@`` and the next ``@`` or the end; NULL without ``@``."""
    parts = F.split(email, "@", -1)
    return F.when(F.size(parts) >= 2, F.get(parts, 1))


def percent_text(rate: Column) -> Column:
    """A percentage with at most two places as text: 100 -> '100%', 12.5 -> '12.5%'."""
    fixed = rate.cast("decimal(38,2)").cast("string")
    trimmed = F.regexp_replace(fixed, r"\.?0+$", "")
    return F.when(rate.isNotNull(), F.concat(trimmed, F.lit("%")))
