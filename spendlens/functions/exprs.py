"""Scalar column expressions: funnel tagging, date validation, labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Campaign-name keywords that mark a retargeting campaign (matched lower-cased).
RETARGETING_KEYWORDS = ("retarget", "remarket")

# ISO day, optionally followed by 'T' and a time of day.
ISO_DAY_PATTERN = r"^(\d{4}-\d{2}-\d{2})(T([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?)?\z"

# Characters stripped from catalog IDs and review comments: what Python's
# str.strip() removes for ASCII text (blank, tab, newline, CR, VT, FF).
_WS = r"[ \t\n\r\x0b\x0c]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


_KEYWORD_PATTERN = "(?iu)" + "|".join(RETARGETING_KEYWORDS)


def funnel_stage(campaign: Column | str) -> Column:
    """'retargeting' if the campaign contains a retargeting keyword in any case, else 'prospecting'.

    A case-insensitive (Unicode-aware) regex search gives the same answer as
    lower-casing and searching, without materializing a lower-cased copy of
    every campaign name; names are long and often accented, where
    lower-casing takes a slow path.
    """
    hit = F.coalesce(_col(campaign).rlike(_KEYWORD_PATTERN), F.lit(False))
    return F.when(hit, F.lit("retargeting")).otherwise(F.lit("prospecting"))


def parse_iso_day(text: Column | str) -> Column:
    """The calendar day named by ISO text, or NULL if the text is not a real ISO day."""
    t = _col(text)
    shaped = t.rlike(ISO_DAY_PATTERN)
    return F.when(shaped, F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd"))


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (blanks, tabs, newlines)."""
    return F.regexp_replace(_col(c), rf"^{_WS}+|{_WS}+$", "")


def row_hash(columns: list[str], seed: int = 0) -> Column:
    """A hash of whole rows.  Spark's hash skips nulls, so where they are is hashed too."""
    return F.xxhash64(F.lit(seed), *columns, *[F.isnull(c) for c in columns])


def utc_date(ts: Column | str) -> Column:
    """Calendar day of an instant in UTC, independent of the session time zone."""
    secs = F.unix_seconds(_col(ts))
    return F.date_from_unix_date(F.floor(secs / F.lit(86400)).cast("int"))


def safe_div(num: Column, den: Column) -> Column:
    """num / den, NULL unless den > 0."""
    return F.when(den > 0, num / den)


def confidence_label(score: Column | str) -> Column:
    """High / Medium / Low by inclusive bounds 0.85 and 0.70; Unknown when missing."""
    s = _col(score)
    return (
        F.when(s.isNull(), F.lit("Unknown"))
        .when(s >= 0.85, F.lit("High"))
        .when(s >= 0.70, F.lit("Medium"))
        .otherwise(F.lit("Low"))
    )


def accuracy_label(mape: Column | str) -> Column:
    """High / Medium / Low by strict error bounds 0.15 and 0.30; Unknown when missing."""
    m = _col(mape)
    return (
        F.when(m.isNull(), F.lit("Unknown"))
        .when(m < 0.15, F.lit("High"))
        .when(m < 0.30, F.lit("Medium"))
        .otherwise(F.lit("Low"))
    )
