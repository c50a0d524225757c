"""Rounding and summation that give the same answer on every engine.

Money figures shown to users and compared against guardrails are rounded to
cents the way Python's ``round(x, 2)`` does: half to even, judged on the exact
binary value of the double (2.675 -> 2.67).  ``format_number`` formats with
Java's HALF_EVEN on the exact binary value, so parsing its text back gives
that result without a UDF.

Sums of doubles depend on the order rows arrive in, and a last-bit change can
flip a rounding tie.  ``exact_sum`` adds whole millionths as decimals, which is
associative, so any partitioning gives the same double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000


def r2(c: Column | str) -> Column:
    """Round to 2 decimals, half to even on the binary value, with -0.0 as 0.0."""
    c = F.col(c) if isinstance(c, str) else c
    text = F.regexp_replace(F.format_number(c, 2), ",", "")
    return text.cast("double") + F.lit(0.0)


def round_half_even(c: Column | str, places: int = 0) -> Column:
    """Round the scaled value half to even (``rint``), as pandas ``round`` does."""
    c = F.col(c) if isinstance(c, str) else c
    if places == 0:
        return F.rint(c) + F.lit(0.0)
    scale = float(10**places)
    return F.rint(c * scale) / F.lit(scale) + F.lit(0.0)


def exact_sum(c: Column | str) -> Column:
    """Order-independent sum of a money column (NULL when every input is NULL)."""
    c = F.col(c) if isinstance(c, str) else c
    micros = F.floor(c * F.lit(float(MICROS)) + F.lit(0.5)).cast("decimal(38,0)")
    return F.sum(micros).cast("double") / F.lit(float(MICROS))
