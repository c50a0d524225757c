"""What follows a review decision: campaign budgets to set, and what the move earned.

Both work on facts that hold the latest pull of each row key.  Facts are summed per
day or per campaign before they meet the decisions, so an account with very many rows
costs no more than its number of days and campaigns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions import exact_sum, parse_iso_day, safe_div
from spendlens.operators.features import account_span
from spendlens.operators.summaries import channel_name

WINDOW_DAYS = 7
APPROVED = ("approved", "modified_approved")


def decision_outcomes(log: DataFrame, facts: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Daily spend and revenue in the ``days`` days before and after each approved decision.

    The day of the decision belongs to neither.  Without facts over both windows, or with
    a timestamp that is no day, ``complete`` is false and the figures are null.
    """
    made = log.where(F.col("action").isin(*APPROVED)).select(
        "account_id", "log_seq", "donor", "recipient", "budget_shift", "expected_revenue_gain",
        parse_iso_day(F.substring("timestamp", 1, 10)).alias("decided"),
    )
    daily = (
        facts.groupBy("account_id", "date", channel_name("platform", "funnel_stage").alias("channel"))
        .agg(exact_sum("spend").alias("spend"), exact_sum("revenue").alias("revenue"))
    )
    made = made.join(account_span(facts), "account_id", "left").withColumn(
        "complete",
        F.coalesce(
            (F.date_sub("decided", days) >= F.col("first_date")) & (F.date_add("decided", days) <= F.col("last_date")),
            F.lit(False),
        ),
    )
    # One row for each day of both windows makes this an equality join on account and day.
    offsets = F.when(F.col("complete"), F.array_remove(F.sequence(F.lit(-days), F.lit(days)), 0))
    around = made.select("*", F.explode_outer(offsets).alias("offset")).withColumn("date", F.date_add("decided", F.col("offset")))
    keys = ("account_id", "log_seq", "donor", "recipient", "budget_shift", "expected_revenue_gain", "complete")

    sums = {}
    for when, inside in (("before", F.col("offset") < 0), ("after", F.col("offset") > 0)):
        for name, value, wanted in (
            ("donor_spend", "spend", F.col("channel") == F.col("donor")),
            ("recipient_spend", "spend", F.col("channel") == F.col("recipient")),
            ("spend", "spend", F.lit(True)),
            ("revenue", "revenue", F.lit(True)),
        ):
            total = F.coalesce(exact_sum(F.when(inside & wanted, F.col(value))), F.lit(0.0))
            sums[f"{name}_{when}"] = F.when(F.col("complete"), total / F.lit(float(days)))
    found = around.join(daily, ["account_id", "date"], "left").groupBy(*keys).agg(*[c.alias(n) for n, c in sums.items()])
    return found.select(
        *keys,
        "donor_spend_before", "donor_spend_after", "recipient_spend_before", "recipient_spend_after",
        "revenue_before", "revenue_after",
        (F.col("revenue_after") - F.col("revenue_before")).alias("revenue_change"),
        safe_div(F.col("revenue_before"), F.col("spend_before")).alias("roas_before"),
        safe_div(F.col("revenue_after"), F.col("spend_after")).alias("roas_after"),
    )


def campaign_budgets(log: DataFrame, facts: DataFrame, guardrails: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Daily budgets that carry out each account's latest decision, if it was approved.

    A campaign's old budget is its mean daily spend over the account's last ``days`` days.
    The donor's campaigns give the shift and the recipient's take it, in proportion to their
    old budgets; the shift is at most ``max_change_pct`` of either channel.
    """
    columns = ("log_seq", "action", "donor", "recipient", "budget_shift")
    latest = log.groupBy("account_id").agg(F.max_by(F.struct(*columns), "log_seq").alias("d")).select("account_id", "d.*")
    planned = latest.where(F.col("action").isin(*APPROVED) & (F.col("donor") != F.col("recipient")) & (F.col("budget_shift") > 0))
    last = account_span(facts).select("account_id", "last_date")
    recent = facts.join(last, "account_id").where(F.col("date") > F.date_sub("last_date", days))
    budgets = (
        recent.groupBy("account_id", "platform", "campaign", channel_name("platform", "funnel_stage").alias("channel"))
        .agg((exact_sum("spend") / F.lit(float(days))).alias("old_budget"))
        .where("old_budget > 0")
        .join(planned, "account_id")
        .where("channel = donor or channel = recipient")
    )
    gives = F.col("channel") == F.col("donor")
    limits = (
        budgets.groupBy("account_id")
        .agg(
            F.sum(F.when(gives, F.col("old_budget"))).alias("donor_budget"),
            F.sum(F.when(~gives, F.col("old_budget"))).alias("recipient_budget"),
        )
        .where("donor_budget is not null and recipient_budget is not null")
        .join(guardrails.select("account_id", "max_change_pct"), "account_id")
    )
    shift = F.least("budget_shift", F.col("max_change_pct") * F.col("donor_budget"), F.col("max_change_pct") * F.col("recipient_budget"))
    share = F.when(gives, -F.col("old_budget") / F.col("donor_budget")).otherwise(F.col("old_budget") / F.col("recipient_budget"))
    return (
        budgets.join(limits, "account_id")
        .withColumn("shift", shift)
        .where("shift > 0")
        .withColumn("change", F.col("shift") * share)
        .select(
            "account_id", "log_seq", "channel", "platform", "campaign", "old_budget", "change",
            (F.col("old_budget") + F.col("change")).alias("new_budget"),
        )
    )


def decision_in_force(log: DataFrame, facts: DataFrame) -> DataFrame:
    """Each channel's days with facts, and the approved decision that applied then.

    A decision applies to its donor and its recipient from the day after it was made until the next one; of
    several on one day, the last in the log applies.  Days before the first decision have none.
    """
    channel = ("account_id", "channel")
    daily = facts.groupBy("account_id", channel_name("platform", "funnel_stage").alias("channel"), "date").agg(
        exact_sum("spend").alias("spend"), exact_sum("revenue").alias("revenue")
    )
    side = lambda name: F.struct(F.col(name).alias("channel"), F.lit(name).alias("role"))
    sides = F.when(F.col("donor") == F.col("recipient"), F.array(side("donor"))).otherwise(F.array(side("donor"), side("recipient")))
    made = (
        log.where(F.col("action").isin(*APPROVED))
        .select("account_id", "log_seq", "budget_shift", parse_iso_day(F.substring("timestamp", 1, 10)).alias("date"), F.explode(sides).alias("side"))
        .where("date is not null and side.channel is not null")
        .select("account_id", "side.channel", "date", F.struct("log_seq", "side.role", "budget_shift", F.col("date").alias("decided")).alias("decision"))
    )
    # Decisions take their place among the days, behind the day on which they were made; the last one before a day applies.
    timeline = daily.unionByName(made, allowMissingColumns=True)
    order = Window.partitionBy(*channel).orderBy("date", F.asc_nulls_first("decision.log_seq"))
    applied = timeline.withColumn("applied", F.last("decision", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1)))
    return applied.where("decision is null").select(
        *channel, "date", "spend", "revenue", "applied.log_seq", "applied.role", "applied.budget_shift",
        F.datediff("date", "applied.decided").alias("days_in_force"),
    )
