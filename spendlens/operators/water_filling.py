"""Multi-channel water-filling: equalize marginal ROAS within guardrails.

The single-move allocator shifts money once, from the worst channel to the
best.  Moving budget in ever smaller steps from the lowest- to the
highest-marginal channel converges to the allocation where every channel
that is not held by a guardrail earns the same marginal ROAS, lambda.  Under
the elasticity model revenue_i(s) = R_i (s / c_i)^e_i, so channel i's
marginal at spend s is m_i (s / c_i)^(e_i - 1) and its spend at level lambda
is s_i(lambda) = c_i (lambda / m_i)^(1 / (e_i - 1)), clipped to its bounds:

* it keeps at least ``min_spend_pct`` of its spend and changes by at most
  ``max_change_pct`` of it;
* it grows to at most ``max_spend_mult`` times its spend, and only if its
  forecast confidence meets ``confidence_threshold``.

The total spend is fixed, and sum_i s_i(lambda) falls as lambda rises, so
lambda is found by bisection: 100 steps of a higher-order ``aggregate`` over
each account's channel array (a handful of entries), entirely in the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions import r2

BISECTIONS = 100
# A channel whose next dollar earns nothing still takes part, so that the total stays whole.
LEAST_MARGINAL = 1e-9


def _spend_at(ch, lam):
    """Clipped spend of channel struct ``ch`` at marginal level ``lam``."""
    free = ch["c"] * F.pow(lam / ch["m"], F.lit(1.0) / (ch["e"] - F.lit(1.0)))
    s = F.when(ch["m"] > 0, free).otherwise(ch["lo"])
    return F.least(F.greatest(s, ch["lo"]), ch["hi"])


def water_filling_allocation(channels: DataFrame, guardrails: DataFrame) -> DataFrame:
    kept = channels.where(
        F.col("marginal_roas").isNotNull() & (F.col("current_spend") > 0) & F.col("elasticity").isNotNull()
    ).join(guardrails, "account_id")
    c = F.col("current_spend")
    trusted = F.coalesce(F.col("confidence") >= F.col("confidence_threshold"), F.lit(False))
    lo = F.greatest(c * F.col("min_spend_pct"), c * (F.lit(1.0) - F.col("max_change_pct")))
    hi = F.when(
        trusted, F.least(c * F.col("max_spend_mult"), c * (F.lit(1.0) + F.col("max_change_pct")))
    ).otherwise(c)
    ch = kept.select(
        "account_id",
        F.struct(
            F.col("channel").alias("channel"),
            c.alias("c"),
            F.col("forecast_revenue").alias("R"),
            F.greatest("marginal_roas", F.lit(LEAST_MARGINAL)).alias("m"),
            F.least(F.col("elasticity"), F.lit(0.999)).alias("e"),
            F.least(lo, c).alias("lo"),
            F.greatest(hi, c).alias("hi"),
        ).alias("ch"),
    )
    acct = ch.groupBy("account_id").agg(F.collect_list("ch").alias("chs"))
    total = F.aggregate(F.col("chs"), F.lit(0.0), lambda acc, x: acc + x["c"])
    top = F.aggregate(F.col("chs"), F.lit(1e-9), lambda acc, x: F.greatest(acc, x["m"]))

    def used(lam):
        return F.aggregate(F.col("chs"), F.lit(0.0), lambda acc, x: acc + _spend_at(x, lam))

    def step(state, _):
        mid = (state["lo"] + state["hi"]) / 2.0
        over = used(mid) > total
        return F.struct(
            F.when(over, mid).otherwise(state["lo"]).alias("lo"),
            F.when(over, state["hi"]).otherwise(mid).alias("hi"),
        )

    init = F.struct(F.lit(0.0).alias("lo"), (top * 4.0 + 1.0).alias("hi"))
    solved = acct.select(
        "account_id", "chs",
        F.aggregate(F.sequence(F.lit(1), F.lit(BISECTIONS)), init, step).alias("lam_state"),
    ).select("account_id", "chs", ((F.col("lam_state.lo") + F.col("lam_state.hi")) / 2.0).alias("lam"))
    rows = solved.select("account_id", "lam", F.explode("chs").alias("x"))
    x = F.col("x")
    s = _spend_at(x, F.col("lam"))
    out = rows.select(
        "account_id",
        x["channel"].alias("channel"),
        x["c"].alias("current_spend"),
        s.alias("s"),
        x["R"].alias("R"), x["m"].alias("m"), x["e"].alias("e"), x["lo"].alias("lo"), x["hi"].alias("hi"),
        F.col("lam").alias("equalized_marginal_roas"),
    )
    ratio = F.col("s") / F.col("current_spend")
    return out.select(
        "account_id", "channel", "current_spend",
        r2("s").alias("recommended_spend"),
        r2(F.col("s") - F.col("current_spend")).alias("delta"),
        F.col("m").alias("marginal_roas_before"),
        (F.col("m") * F.pow(ratio, F.col("e") - F.lit(1.0))).alias("marginal_roas_after"),
        (F.col("R") * F.pow(ratio, F.col("e")) - F.col("R")).alias("revenue_change"),
        F.when(F.col("s") <= F.col("lo") + 1e-9, F.lit("lower"))
        .when(F.col("s") >= F.col("hi") - 1e-9, F.lit("upper"))
        .alias("bound"),
        "equalized_marginal_roas",
    )
