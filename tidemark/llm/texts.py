"""Word splitting shared by the text operators."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Digits, ASCII letters in lower case and every character beyond ASCII.
WORD = r"[0-9a-z\x{80}-\x{10FFFF}]+"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case; other letters keep their case. NULL counts as empty.

    ``lower`` is much faster than ``translate`` and does the same on pure ASCII texts.
    """
    text = F.coalesce(text, F.lit(""))
    return (F.when(F.length(text) == F.octet_length(text), F.lower(text))
            .otherwise(F.translate(text, ascii_uppercase, ascii_lowercase)))


def words(text: Column) -> Column:
    """The words of a text in order, as an array (empty for NULL)."""
    return F.regexp_extract_all(ascii_lower(text), F.lit(WORD), F.lit(0))
