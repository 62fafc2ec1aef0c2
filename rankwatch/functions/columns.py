"""Scalar column expressions: casts, dates, bands and text normalisation.

Everything here except ``nfc`` is a built-in Spark expression and stays inside
whole-stage code generation. ``nfc`` needs Unicode normalisation, which Spark SQL
lacks, so it is an Arrow-batched pandas UDF with an ASCII fast path.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankwatch.schemas import COUNT_COLS

# Counts re-saved through a float column end in ".0"; the load accepts that form.
_TRAILING_ZERO = r"\.0$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _strict_count(c, target: str) -> Column:
    """Count text to ``target``; text that is not a number or does not fit fails
    the job whatever the session's ANSI setting, and null stays null."""
    text = _col(c)
    value = F.regexp_replace(text, _TRAILING_ZERO, "").try_cast(target)
    failure = F.raise_error(F.concat(F.lit(f"count does not fit {target}: "), text))
    return F.when(text.isNotNull() & value.isNull(), failure).otherwise(value)


def count_as_long(c) -> Column:
    """Decimal count text (optionally ending in ".0") to BIGINT."""
    return _strict_count(c, "bigint")


def count_as_int(c) -> Column:
    """Decimal count text (optionally ending in ".0") to INT; beyond 32 bits fails."""
    return _strict_count(c, "int")


def cast_counts(df):
    """Cast the three count columns: views to BIGINT, likes and comments to INT."""
    return df.withColumns({
        "view_count": count_as_long("view_count"),
        "like_count": count_as_int("like_count"),
        "comment_count": count_as_int("comment_count"),
    })


def publish_time(c) -> Column:
    """ISO-8601 publish time to its wall-clock TIMESTAMP_NTZ; the zone suffix is dropped."""
    return _col(c).cast("timestamp_ntz")


def age_days(date_col="date_extract", ts_col="time_published") -> Column:
    """Calendar days from the publish date to the snapshot date (negative if later)."""
    return F.datediff(_col(date_col), F.to_date(_col(ts_col)))


def item_count(c) -> Column:
    """Number of elements of an array column, 0 for a null array in any session."""
    c = _col(c)
    return F.when(c.isNull(), F.lit(0)).otherwise(F.size(c))


def rank_band(rank_col="rank", width: int = 10) -> Column:
    """1-based band of ``width`` consecutive ranks (1..10 -> 1)."""
    return (F.floor((_col(rank_col) - 1) / width) + 1).cast("int")


def week_start(date_col="date_extract") -> Column:
    """The Monday on or before a date."""
    return F.date_trunc("week", _col(date_col)).cast("date")


def utc_date(ts_col) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.to_date(F.convert_timezone(F.current_timezone(), F.lit("UTC"), _col(ts_col).cast("timestamp_ntz")))


def html_unescape_basic(c) -> Column:
    """Replace the five entities search titles carry by their characters, in one pass."""
    out = _col(c)
    for entity, char in (("&quot;", '"'), ("&#39;", "'"), ("&lt;", "<"), ("&gt;", ">")):
        out = F.replace(out, F.lit(entity), F.lit(char))
    # "&amp;" goes last so that an escaped entity such as "&amp;lt;" stays "&lt;".
    return F.replace(out, F.lit("&amp;"), F.lit("&"))


def _nfc_series(s: pd.Series) -> pd.Series:
    def one(v):
        if v is None or (isinstance(v, float) and pd.isna(v)) or v.isascii():
            return v
        return unicodedata.normalize("NFC", v)

    return s.map(one)


@F.pandas_udf(T.StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC normal form; null stays null."""
    return _nfc_series(s)


@F.pandas_udf(T.BooleanType())
def is_nfc(s: pd.Series) -> pd.Series:
    """True when text is already in Unicode NFC (null counts as normalised).

    Uses the C-level quick check, which is far cheaper than normalising.
    """
    return s.map(lambda v: True if v is None else unicodedata.is_normalized("NFC", v))


def blank_trim(c) -> Column:
    """Trim white space (including Unicode spaces) at both ends."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def has_padding(c) -> Column:
    return _col(c).rlike(r"(?U)^\s|\s\z")


def zero_fill_counts(df):
    """Missing counts become 0, and nothing else changes."""
    return df.fillna({c: 0 for c in COUNT_COLS})
