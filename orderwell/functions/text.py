"""Text cleaning expressions."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def strip_spaces(c: Column | str) -> Column:
    """Remove leading and trailing ASCII spaces only (tabs and no-break spaces stay)."""
    return F.trim(F.col(c) if isinstance(c, str) else c)


def blank_to_null(c: Column | str) -> Column:
    """The space-trimmed value, or NULL when it is empty."""
    return F.nullif(strip_spaces(c), F.lit(""))


def is_blank(c: Column | str) -> Column:
    """True for NULL or for text that is empty after trimming spaces."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNull() | (F.trim(c) == "")


def collapse_whitespace(c: Column | str) -> Column:
    """Strip both ends and turn every run of Unicode whitespace into one space.

    Most values are ASCII text with single spaces at most, which needs no search by pattern.
    """
    c = F.col(c) if isinstance(c, str) else c
    plain = F.octet_length(c) == F.char_length(c)
    for run in ("  ", "\t", "\n", "\v", "\f", "\r"):
        plain = plain & ~F.contains(c, F.lit(run))
    return F.trim(F.when(plain, c).otherwise(F.regexp_replace(c, r"(?U)\s+", " ")))


def strip_all_spaces(c: Column | str) -> Column:
    """Remove white space of any kind from both ends, no-break spaces included."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


@F.pandas_udf(StringType())
def compose_accents(texts: pd.Series) -> pd.Series:
    """Texts in composed Unicode form (NFC), so that spellings that look the same are equal."""
    return texts.str.normalize("NFC")
