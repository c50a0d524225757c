"""Diminishing-returns exponent per channel: slope of ln(revenue) on ln(spend).

One aggregation per channel with Spark's ``regr_slope`` (partial aggregation,
no Python), guarded so channels with too few or too uniform rows fall back to
the default exponent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.operators.features import CHANNEL

DEFAULT_ELASTICITY = 0.85
ELASTICITY_MIN = 0.55
ELASTICITY_MAX = 0.95
MIN_ROWS = 5
MIN_LOG_SPEND_STD = 0.02


def spend_elasticity(features: DataFrame, keys=CHANNEL) -> DataFrame:
    used = F.col("spend") > 0
    used = used & (F.col("revenue") > 0)
    x = F.when(used, F.ln("spend"))
    y = F.when(used, F.ln("revenue"))
    agg = features.groupBy(*keys).agg(
        F.count_if(used).alias("n_used"),
        F.stddev_pop(x).alias("sd"),
        F.regr_slope(y, x).alias("slope"),
    )
    fitted = (F.col("n_used") >= MIN_ROWS) & (F.col("sd") >= MIN_LOG_SPEND_STD) & F.col("slope").isNotNull()
    clipped = F.least(F.greatest(F.col("slope"), F.lit(ELASTICITY_MIN)), F.lit(ELASTICITY_MAX))
    return agg.select(
        *keys,
        F.col("n_used").cast("bigint").alias("n_used"),
        F.when(fitted, clipped).otherwise(F.lit(DEFAULT_ELASTICITY)).alias("elasticity"),
        F.coalesce(fitted, F.lit(False)).alias("fitted"),
    )
