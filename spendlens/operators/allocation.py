"""Budget allocation: rank channels, pick a donor and a recipient, bound the move.

The allocator solves every portfolio at once as one relational plan.  A
portfolio is identified by ``keys`` -- the account, or (account, scenario)
for what-if runs -- and every step is a per-portfolio aggregation or a join
on those keys; nothing loops on the driver.  Channels per portfolio are few,
so windows partitioned by the portfolio keys stay small even when one
account dominates the fact table.

Comparisons use the rounded channel figures, as users see them: a marginal
ROAS of 3.996 shows as 4.00 and at a floor of 4.0 is neither donor nor
recipient.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions import exact_sum, r2
from spendlens.sources.schemas import GUARDRAIL_COLUMNS

ACCOUNT = ("account_id",)

# Guardrail defaults applied when an account or scenario leaves a value unset.
DEFAULT_GUARDRAILS = {
    "roas_floor": 4.0,
    "max_change_pct": 0.20,
    "confidence_threshold": 0.60,
    "min_spend_pct": 0.10,
    "max_spend_mult": 3.0,
}

# Largest scenario grid that is broadcast to every task.
MAX_BROADCAST_SCENARIOS = 10_000

# Binding-constraint codes, in tie-break order.
CAP_ORDER = ("max_change", "donor_min_spend", "recipient_max_spend")


def resolve_guardrails(accounts: DataFrame, settings: DataFrame | None, scenarios: DataFrame | None = None) -> DataFrame:
    """Per portfolio: scenario value, else the account's setting, else the default.

    ``accounts`` has one row per account.  With ``scenarios`` the result has
    one row per (account, scenario); the scenario table is normally a small
    fixed grid and is broadcast after its size has been checked.
    """
    base = accounts.select("account_id").distinct()
    if settings is not None:
        base = base.join(
            settings.select("account_id", *[F.col(c).alias(f"acct_{c}") for c in GUARDRAIL_COLUMNS]),
            "account_id",
            "left",
        )
    else:
        base = base.select("account_id", *[F.lit(None).cast("double").alias(f"acct_{c}") for c in GUARDRAIL_COLUMNS])
    if scenarios is None:
        return base.select(
            "account_id",
            *[F.coalesce(F.col(f"acct_{c}"), F.lit(DEFAULT_GUARDRAILS[c])).alias(c) for c in GUARDRAIL_COLUMNS],
        )
    grid = scenarios.select("scenario_id", *[F.col(c).alias(f"scn_{c}") for c in GUARDRAIL_COLUMNS])
    # Broadcast the grid only once its size is known to be small; a larger
    # grid is joined the ordinary way.
    small = grid.limit(MAX_BROADCAST_SCENARIOS + 1).count() <= MAX_BROADCAST_SCENARIOS
    return base.crossJoin(F.broadcast(grid) if small else grid).select(
        "account_id",
        "scenario_id",
        *[
            F.coalesce(F.col(f"scn_{c}"), F.col(f"acct_{c}"), F.lit(DEFAULT_GUARDRAILS[c])).alias(c)
            for c in GUARDRAIL_COLUMNS
        ],
    )


def _portfolio_channels(channels: DataFrame, guardrails: DataFrame, keys) -> DataFrame:
    """Channels with non-null marginal ROAS and spend, joined to their portfolio's guardrails."""
    kept = channels.where(F.col("marginal_roas").isNotNull() & F.col("current_spend").isNotNull())
    return kept.join(guardrails, "account_id")


def rank_channels_unselected(channels: DataFrame, guardrails: DataFrame, keys=ACCOUNT) -> DataFrame:
    """Ranked channels with eligibility flags, before the move is known."""
    pc = _portfolio_channels(channels, guardrails, keys)
    w = Window.partitionBy(*keys).orderBy(F.col("marginal_roas").desc(), F.col("channel").asc())
    conf = F.when(~F.isnan(F.col("confidence")), F.col("confidence"))
    return pc.select(
        *keys,
        F.row_number().over(w).cast("int").alias("rank"),
        "channel", "platform", "funnel_stage", "current_spend", "forecast_revenue",
        "marginal_roas",
        F.col("forecast_roas").alias("average_roas"),
        "confidence", "confidence_label",
        (F.col("marginal_roas") < F.col("roas_floor")).alias("eligible_donor"),
        ((F.col("marginal_roas") > F.col("roas_floor"))
         & F.coalesce(conf >= F.col("confidence_threshold"), F.lit(False))).alias("eligible_recipient"),
        *GUARDRAIL_COLUMNS,
    )


def select_transfer_pair(ranked: DataFrame, keys=ACCOUNT) -> DataFrame:
    """Donor = least (marginal, channel) among donors; recipient = greatest among recipients."""
    donor = F.min(
        F.when(F.col("eligible_donor"), F.struct("marginal_roas", "channel", "current_spend"))
    )
    recipient = F.max(
        F.when(
            F.col("eligible_recipient"),
            F.struct("marginal_roas", "channel", "current_spend", "confidence", "confidence_label"),
        )
    )
    agg = ranked.groupBy(*keys).agg(donor.alias("d"), recipient.alias("r"))
    return agg.select(
        *keys,
        F.col("d.channel").alias("donor"),
        F.col("d.marginal_roas").alias("donor_marginal_roas"),
        F.col("d.current_spend").alias("donor_spend"),
        F.col("r.channel").alias("recipient"),
        F.col("r.marginal_roas").alias("recipient_marginal_roas"),
        F.col("r.current_spend").alias("recipient_spend"),
        F.col("r.confidence").alias("recipient_confidence"),
        F.col("r.confidence_label").alias("recipient_confidence_label"),
    )


def bound_transfer(pair: DataFrame, guardrails: DataFrame, keys=ACCOUNT) -> DataFrame:
    """The tightest of three caps bounds the move; the earliest cap wins a tie."""
    p = pair.where(
        F.col("donor").isNotNull() & F.col("recipient").isNotNull() & (F.col("donor") != F.col("recipient"))
    ).join(guardrails, list(keys))
    d, r = F.col("donor_spend"), F.col("recipient_spend")
    caps = p.select(
        *keys,
        (F.col("max_change_pct") * F.least(d, r)).alias("cap_max_change"),
        (d * (F.lit(1.0) - F.col("min_spend_pct"))).alias("cap_donor_min_spend"),
        (F.col("max_spend_mult") * r - r).alias("cap_recipient_max_spend"),
    )
    a, b, c = F.col("cap_max_change"), F.col("cap_donor_min_spend"), F.col("cap_recipient_max_spend")
    binding = (
        F.when((a <= b) & (a <= c), F.lit(CAP_ORDER[0]))
        .when(b <= c, F.lit(CAP_ORDER[1]))
        .otherwise(F.lit(CAP_ORDER[2]))
    )
    return caps.select(
        *keys, "cap_max_change", "cap_donor_min_spend", "cap_recipient_max_spend",
        binding.alias("binding_constraint"),
        F.greatest(F.lit(0.0), F.least(a, b, c)).alias("shift"),
    )


def transfer_impact(ranked: DataFrame, pair: DataFrame, bound: DataFrame, keys=ACCOUNT) -> DataFrame:
    """Daily revenue gain and blended ROAS before and after, over ranked channels."""
    totals = ranked.groupBy(*keys).agg(
        exact_sum("current_spend").alias("total_spend"),
        exact_sum("forecast_revenue").alias("total_revenue"),
    )
    moved = pair.join(bound, list(keys)).select(
        *keys,
        ((F.col("recipient_marginal_roas") - F.col("donor_marginal_roas")) * F.col("shift")).alias("gain"),
    )
    out = totals.join(moved, list(keys), "left").withColumn("gain", F.coalesce(F.col("gain"), F.lit(0.0)))
    pos = F.col("total_spend") > 0
    return out.select(
        *keys, "total_spend", "total_revenue", "gain",
        F.when(pos, F.col("total_revenue") / F.col("total_spend")).alias("blended_roas_before"),
        F.when(pos, (F.col("total_revenue") + F.col("gain")) / F.col("total_spend")).alias("blended_roas_after"),
    )


def recommend_reallocation(
    portfolios: DataFrame, pair: DataFrame, bound: DataFrame, impact: DataFrame, keys=ACCOUNT
) -> DataFrame:
    """One row per portfolio: a bounded move, or no change with the reason."""
    j = (
        portfolios.select(*keys).distinct()
        .join(pair, list(keys), "left")
        .join(bound, list(keys), "left")
        .join(impact, list(keys), "left")
    )
    move = F.col("shift").isNotNull()
    reason = (
        F.when(move, F.lit("move"))
        .when(F.col("donor").isNull(), F.lit("no_donor"))
        .when(F.col("recipient").isNull(), F.lit("no_recipient"))
        .otherwise(F.lit("same_channel"))
    )

    def on_move(c):
        return F.when(move, c)

    return j.select(
        *keys,
        F.when(move, F.lit("reallocate")).otherwise(F.lit("no_change")).alias("status"),
        reason.alias("reason_code"),
        on_move(F.col("donor")).alias("donor"),
        on_move(F.col("recipient")).alias("recipient"),
        on_move(F.col("donor_marginal_roas")).alias("donor_marginal_roas"),
        on_move(F.col("recipient_marginal_roas")).alias("recipient_marginal_roas"),
        F.when(move, r2("shift")).otherwise(F.lit(0.0)).alias("budget_shift"),
        F.when(move, r2("gain")).otherwise(F.lit(0.0)).alias("expected_revenue_gain"),
        r2("blended_roas_before").alias("blended_roas_before"),
        F.when(move, r2("blended_roas_after")).otherwise(r2("blended_roas_before")).alias("blended_roas_after"),
        on_move(F.col("recipient_confidence_label")).alias("confidence"),
        on_move(F.col("recipient_confidence")).alias("confidence_score"),
        on_move(F.col("binding_constraint")).alias("binding_constraint"),
        F.coalesce(r2("total_spend"), F.lit(0.0)).alias("total_spend"),
        on_move(F.col("shift")).alias("raw_shift"),
    )


RECOMMENDATION_COLUMNS = (
    "status", "reason_code", "donor", "recipient", "donor_marginal_roas", "recipient_marginal_roas",
    "budget_shift", "expected_revenue_gain", "blended_roas_before", "blended_roas_after",
    "confidence", "confidence_score", "binding_constraint", "total_spend",
)


class Allocation:
    """All allocator tables for one set of channels and guardrails."""

    def __init__(self, channels: DataFrame, guardrails: DataFrame, keys=ACCOUNT):
        self.keys = tuple(keys)
        self.channels = channels
        self.guardrails = guardrails
        self.ranked_base = rank_channels_unselected(channels, guardrails, self.keys)
        self.pair = select_transfer_pair(self.ranked_base, self.keys)
        self.bound = bound_transfer(self.pair, guardrails, self.keys)
        self.impact = transfer_impact(self.ranked_base, self.pair, self.bound, self.keys)
        portfolios = channels.select("account_id").distinct()
        if self.keys != ACCOUNT:
            portfolios = portfolios.join(guardrails.select(*self.keys), "account_id")
        self.full = recommend_reallocation(portfolios, self.pair, self.bound, self.impact, self.keys)

    def recommendation(self) -> DataFrame:
        return self.full.select(*self.keys, *RECOMMENDATION_COLUMNS)

    def ranking(self) -> DataFrame:
        rec = self.full.select(*self.keys, "status", F.col("donor").alias("_d"), F.col("recipient").alias("_r"))
        j = self.ranked_base.join(rec, list(self.keys), "left")
        moving = F.col("status") == "reallocate"
        selected = (
            F.when(moving & (F.col("channel") == F.col("_d")), F.lit("donor"))
            .when(moving & (F.col("channel") == F.col("_r")), F.lit("recipient"))
        )
        return j.select(
            *self.keys, "rank", "channel", "current_spend", "marginal_roas", "average_roas",
            "confidence", "confidence_label", "eligible_donor", "eligible_recipient",
            selected.alias("selected"),
        )

    def allocation(self) -> DataFrame:
        rec = self.full.select(*self.keys, "status", "donor", "recipient", "raw_shift")
        j = self.ranked_base.join(rec, list(self.keys), "left")
        moving = F.col("status") == "reallocate"
        is_d = moving & (F.col("channel") == F.col("donor"))
        is_r = moving & (F.col("channel") == F.col("recipient"))
        s = F.col("raw_shift")
        return j.select(
            *self.keys, "channel", "platform", "funnel_stage", "current_spend",
            F.when(is_d, r2(F.col("current_spend") - s))
            .when(is_r, r2(F.col("current_spend") + s))
            .otherwise(F.col("current_spend")).alias("recommended_spend"),
            F.when(is_d, r2(-s)).when(is_r, r2(s)).otherwise(F.lit(0.0)).alias("delta"),
            "marginal_roas", "confidence",
        )

    def constraint_report(self) -> DataFrame:
        rec = self.full.join(self.guardrails, list(self.keys), "left")
        return constraint_rows(rec, self.keys)


def _pct(c) -> F.Column:
    return F.concat(F.format_number(c * F.lit(100.0), 0), F.lit("%"))


def _money(c) -> F.Column:
    return F.concat(F.lit("$"), F.format_number(c, 2))


def _row(position, name, status, detail) -> F.Column:
    return F.struct(
        F.lit(position).alias("position"), F.lit(name).alias("name"), status.alias("status"), detail.alias("detail")
    )


def constraint_rows(rec: DataFrame, keys=ACCOUNT) -> DataFrame:
    """Guardrail rows per recommendation: five for a move, one for no change."""
    bind_max = F.col("binding_constraint") == "max_change"
    rows = F.array(
        _row(1, "budget_neutral", F.lit("satisfied"), F.lit("total daily spend is unchanged")),
        _row(
            2, "max_change",
            F.when(bind_max, F.lit("binding")).otherwise(F.lit("satisfied")),
            F.concat(F.lit("move limited to "), _pct(F.col("max_change_pct")),
                     F.lit(" of the smaller channel's daily spend")),
        ),
        _row(
            3, "roas_floor", F.lit("triggered"),
            F.concat(F.lit("donor marginal ROAS "), F.format_number(F.col("donor_marginal_roas"), 2),
                     F.lit(" is below the floor of "), F.format_number(F.col("roas_floor"), 2)),
        ),
        _row(
            4, "confidence", F.lit("satisfied"),
            F.concat(F.lit("recipient confidence "), F.format_number(F.col("confidence_score"), 2),
                     F.lit(" meets the threshold of "), F.format_number(F.col("confidence_threshold"), 2)),
        ),
        _row(
            5, "min_max_spend",
            F.when(bind_max, F.lit("satisfied")).otherwise(F.lit("binding")),
            F.concat(F.lit("donor keeps at least "), _pct(F.col("min_spend_pct")),
                     F.lit(" of its spend; recipient grows to at most "),
                     F.format_number(F.col("max_spend_mult"), 2), F.lit("x its spend; shift "),
                     _money(F.col("budget_shift"))),
        ),
    )
    first_only = F.slice(rows, 1, 1)
    chosen = F.when(F.col("status") == "reallocate", rows).otherwise(first_only)
    out = rec.select(*keys, F.explode(chosen).alias("c"))
    return out.select(
        *keys,
        F.col("c.position").cast("int").alias("position"),
        F.col("c.name").alias("name"),
        F.col("c.status").alias("status"),
        F.col("c.detail").alias("detail"),
    )


def marginal_extremes(channels: DataFrame) -> DataFrame:
    """Highest and lowest marginal ROAS channel per account; ties to the first channel by name."""
    c = channels.where(F.col("marginal_roas").isNotNull())
    agg = c.groupBy("account_id").agg(
        F.min(F.struct((-F.col("marginal_roas")).alias("k"), "channel", "marginal_roas")).alias("hi"),
        F.min(F.struct(F.col("marginal_roas").alias("k"), "channel", "marginal_roas")).alias("lo"),
    )
    both = agg.select(
        "account_id",
        F.explode(
            F.array(
                F.struct(F.lit("highest").alias("extreme"), F.col("hi.channel").alias("channel"),
                         F.col("hi.marginal_roas").alias("marginal_roas")),
                F.struct(F.lit("lowest").alias("extreme"), F.col("lo.channel").alias("channel"),
                         F.col("lo.marginal_roas").alias("marginal_roas")),
            )
        ).alias("e"),
    )
    return both.select("account_id", "e.extreme", "e.channel", "e.marginal_roas")


def flag_diminishing_returns(channels: DataFrame, guardrails: DataFrame) -> DataFrame:
    """Channels whose next dollar earns less than the account's ROAS floor."""
    c = channels.where(F.col("marginal_roas").isNotNull()).join(
        guardrails.select("account_id", "roas_floor"), "account_id"
    )
    sat = F.col("marginal_roas") < F.col("roas_floor")
    return c.select(
        "account_id", "channel", "marginal_roas", "roas_floor",
        F.when(sat, F.lit("Approaching Saturation")).otherwise(F.lit("Headroom")).alias("status"),
        sat.alias("saturated"),
    )


def budget_movers(allocation: DataFrame) -> DataFrame:
    """Channels whose budget changes, with direction and size."""
    return allocation.where(F.abs(F.col("delta")) > 1e-6).select(
        "account_id", "channel",
        F.when(F.col("delta") > 0, F.lit("increase")).otherwise(F.lit("decrease")).alias("direction"),
        F.abs(F.col("delta")).alias("amount"),
        "current_spend", "recommended_spend",
    )


def roas_comparison(channels: DataFrame) -> DataFrame:
    """Average and marginal ROAS per channel in long form."""
    return channels.select(
        "account_id", "channel",
        F.explode(F.array(
            F.struct(F.lit("average").alias("kind"), F.col("forecast_roas").alias("roas")),
            F.struct(F.lit("marginal").alias("kind"), F.col("marginal_roas").alias("roas")),
        )).alias("k"),
    ).select("account_id", "channel", "k.kind", "k.roas")


def allocation_comparison(allocation: DataFrame) -> DataFrame:
    """Current and recommended daily spend per channel in long form."""
    return allocation.select(
        "account_id", "channel",
        F.explode(F.array(
            F.struct(F.lit("current").alias("kind"), F.col("current_spend").alias("spend")),
            F.struct(F.lit("recommended").alias("kind"), F.col("recommended_spend").alias("spend")),
        )).alias("k"),
    ).select("account_id", "channel", "k.kind", "k.spend")


def portfolio_kpis(channels: DataFrame, recommendation: DataFrame, horizon: int = 7) -> DataFrame:
    """Total daily spend, horizon revenue, blended ROAS and the move's expected gain."""
    agg = channels.groupBy("account_id").agg(
        exact_sum("current_spend").alias("total_daily_spend"),
        exact_sum("forecast_revenue").alias("rev"),
    )
    j = agg.join(recommendation.select("account_id", "expected_revenue_gain"), "account_id", "left")
    return j.select(
        "account_id", "total_daily_spend",
        (F.col("rev") * F.lit(float(horizon))).alias("horizon_revenue"),
        F.when(F.col("total_daily_spend") > 0, F.col("rev") / F.col("total_daily_spend")).alias("blended_roas"),
        F.coalesce(F.col("expected_revenue_gain"), F.lit(0.0)).alias("expected_gain"),
    )
