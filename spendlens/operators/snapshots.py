"""What changed between two deliveries of one export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def snapshot_changes(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """Every distinct row that the two deliveries hold in different numbers, with ``change``.

    Rows are compared whole; null equals null only.  Rows with the same ``keys`` belong together: if some
    of them gained copies and others lost some, they are ``changed``, otherwise ``added`` or ``withdrawn``.
    Replacing ``copies_before`` by ``copies_after`` turns the old delivery into the new one.
    """
    columns = before.columns
    both = before.withColumn("is_new", F.lit(False)).unionByName(after.select(columns).withColumn("is_new", F.lit(True)))
    # One aggregation counts both sides, and repeats collapse before the shuffle.
    counts = both.groupBy(columns).agg(F.count_if(~F.col("is_new")).alias("copies_before"), F.count_if("is_new").alias("copies_after"))
    grown = F.col("copies_after") > F.col("copies_before")
    changed = counts.where("copies_before <> copies_after")
    mixed = changed.groupBy(keys).agg((F.bool_or(grown) & F.bool_or(~grown)).alias("mixed"))
    own, other = changed.alias("own"), mixed.alias("other")
    same = [F.col(f"own.{k}").eqNullSafe(F.col(f"other.{k}")) for k in keys]
    change = F.when(F.col("mixed"), "changed").when(grown, "added").otherwise("withdrawn")
    return own.join(other, same).select("own.*", change.alias("change"))
