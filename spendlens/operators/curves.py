"""Saturating spend-to-revenue curves per channel, solved without a UDF.

For a channel with daily spend c, forecast revenue R and marginal ROAS m, the
curve bends with b = m / average ROAS (clipped to [0.35, 0.98], or 0.85 when
the average is not positive).  Near-linear channels (b >= 0.97) follow the
tangent line; otherwise revenue = R (1 - e^(-x s / c)) / (1 - e^(-x)), where x
solves e^x - 1 = x / b so that the curve's slope at c matches m.  The root is
found by 80 bisection steps of a higher-order ``aggregate`` over one array,
then 100 points are exploded -- all inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

B_MIN, B_MAX, B_DEFAULT, B_LINEAR = 0.35, 0.98, 0.85, 0.97
X_LO, X_HI, BISECTIONS = 1e-4, 60.0, 80
POINTS = 100


def bend(c_roas, c_marginal):
    ratio = F.least(F.greatest(c_marginal / c_roas, F.lit(B_MIN)), F.lit(B_MAX))
    return F.when(c_roas > 0, ratio).otherwise(F.lit(B_DEFAULT))


def solve_x(b):
    """Root of e^x - 1 = x / b on [1e-4, 60] by bisection."""
    init = F.struct(F.lit(X_LO).alias("lo"), F.lit(X_HI).alias("hi"))

    def step(acc, _):
        mid = (acc["lo"] + acc["hi"]) / 2.0
        above = (F.exp(mid) - 1.0 - mid / b) > 0
        return F.struct(
            F.when(above, acc["lo"]).otherwise(mid).alias("lo"),
            F.when(above, mid).otherwise(acc["hi"]).alias("hi"),
        )

    found = F.aggregate(F.sequence(F.lit(1), F.lit(BISECTIONS)), init, step)
    return (found["lo"] + found["hi"]) / 2.0


def response_curves(channels: DataFrame, points: int = POINTS) -> DataFrame:
    c = F.col("current_spend")
    base = channels.where(
        (c > 0) & F.col("forecast_revenue").isNotNull() & F.col("marginal_roas").isNotNull()
    ).select(
        "account_id", "channel", "current_spend", "forecast_revenue", "marginal_roas",
        bend(F.col("forecast_roas"), F.col("marginal_roas")).alias("b"),
    )
    solved = base.select("*", F.when(F.col("b") < B_LINEAR, solve_x(F.col("b"))).alias("x"))
    pts = solved.select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point_index"))
    s = F.lit(0.2) * c + F.col("point_index") * (F.lit(1.6) * c) / F.lit(float(points - 1))
    R, m, x = F.col("forecast_revenue"), F.col("marginal_roas"), F.col("x")
    linear = F.greatest(F.lit(0.0), R + m * (s - c))
    curved = R * (F.lit(1.0) - F.exp(-x * s / c)) / (F.lit(1.0) - F.exp(-x))
    return pts.select(
        "account_id", "channel", F.col("point_index").cast("int").alias("point_index"),
        s.alias("spend"),
        F.when(F.col("b") >= B_LINEAR, linear).otherwise(curved).alias("revenue"),
    )
