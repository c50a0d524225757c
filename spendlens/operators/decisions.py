"""Review decisions: validate reviews, price them, and track decision state.

Reviews are joined to their account's recommendation on ``account_id``; every
check is a column expression, and reviews that cannot be applied come back in
a second table with the first reason found rather than being dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlens.functions import confidence_label, r2, strip_ws
from spendlens.sources.schemas import GUARDRAIL_COLUMNS

DEFAULT_APPROVER = "demo_user"

# Reviewer-facing labels of logged actions; other values pass through.
ACTION_LABELS = {
    "approved": "✅ Approved",
    "rejected": "❌ Rejected",
    "modified_approved": "✏️ Modified then Approved",
}

_REC_COLS = (
    "status", "donor", "recipient", "donor_marginal_roas", "recipient_marginal_roas", "budget_shift",
    "blended_roas_before", "total_spend", "confidence", "binding_constraint",
)


def _joined(reviews: DataFrame, rec: DataFrame) -> DataFrame:
    r = rec.select("account_id", F.lit(True).alias("has_rec"), *_REC_COLS)
    j = reviews.join(r, "account_id", "left")
    amount = F.coalesce(F.col("amount"), F.col("budget_shift"))
    blank = F.coalesce(strip_ws(F.col("comment")) == "", F.lit(True))
    reason = (
        F.when(F.col("has_rec").isNull(), F.lit("no_recommendation"))
        .when(F.col("status") != "reallocate", F.lit("nothing_to_review"))
        .when(blank, F.lit("blank_comment"))
        .when((amount < 0) | (amount > F.col("budget_shift")), F.lit("amount_out_of_range"))
    )
    return j.select("*", amount.alias("a"), reason.alias("invalid_reason"))


def invalid_reviews(reviews: DataFrame, rec: DataFrame) -> DataFrame:
    """Reviews that cannot be applied, with the first reason that applies."""
    j = _joined(reviews, rec)
    return j.where(F.col("invalid_reason").isNotNull()).select(
        "log_seq", "account_id", F.col("invalid_reason").alias("reason"), "amount"
    )


def apply_reviews(reviews: DataFrame, rec: DataFrame) -> DataFrame:
    """Valid reviews priced as decisions: approved, modified then approved, or rejected."""
    j = _joined(reviews, rec).where(F.col("invalid_reason").isNull())
    modified = F.abs(F.col("a") - F.col("budget_shift")) > 1e-6
    gain = (F.col("recipient_marginal_roas") - F.col("donor_marginal_roas")) * F.col("a")
    after = F.when(
        F.col("total_spend") != 0, F.col("blended_roas_before") + gain / F.col("total_spend")
    ).otherwise(F.col("blended_roas_before"))
    action = (
        F.when(~F.col("approve"), F.lit("rejected"))
        .when(modified, F.lit("modified_approved"))
        .otherwise(F.lit("approved"))
    )
    return j.select(
        "log_seq", "account_id",
        action.alias("action"),
        r2("a").alias("approved_shift"),
        modified.alias("modified"),
        r2(gain).alias("expected_revenue_gain"),
        r2(after).alias("blended_roas_after"),
        strip_ws(F.col("comment")).alias("note"),
    )


def decision_records(applied: DataFrame, reviews: DataFrame, rec: DataFrame, guardrails: DataFrame) -> DataFrame:
    """Applied reviews conformed to the audit log's row schema."""
    j = (
        applied.join(reviews.select("log_seq", "approver", F.col("timestamp").alias("review_ts")), "log_seq")
        .join(rec.select("account_id", *_REC_COLS), "account_id")
        .join(guardrails, "account_id", "left")
    )
    constraints = F.to_json(F.struct(*[F.col(c) for c in GUARDRAIL_COLUMNS]))
    return j.select(
        "log_seq", "account_id",
        F.date_format(F.col("review_ts"), "yyyy-MM-dd'T'HH:mm:ss").alias("timestamp"),
        "action",
        F.coalesce(F.col("approver"), F.lit(DEFAULT_APPROVER)).alias("approver"),
        "donor", "recipient",
        r2("budget_shift").alias("optimizer_shift"),
        r2("approved_shift").alias("budget_shift"),
        "modified", "expected_revenue_gain", "blended_roas_before", "blended_roas_after",
        "confidence", "binding_constraint", "note",
        constraints.alias("constraints"),
        F.lit("rule-based").alias("explanation_source"),
    )


def standing_approvals(moves: DataFrame, rules: DataFrame, channels: DataFrame) -> DataFrame:
    """What each account's standing rule says about its recommended move: approved, cut to the rule's limit, or held.

    ``moves`` are risk-adjusted recommendations.  The rule with the greatest ``rule_id`` counts.  A move is held
    without a rule, if the recipient's forecast is less certain than the rule asks, or if the rule allows no shift.
    """
    rule = rules.groupBy("account_id").agg(F.max(F.struct("rule_id", "approver", "min_confidence", "max_daily_shift")).alias("rule"))
    sure = channels.select("account_id", F.col("channel").alias("recipient"), "confidence")
    judged = moves.where("status = 'reallocate'").join(rule, "account_id", "left").join(sure, ["account_id", "recipient"], "left")
    limit, least, shift = F.col("rule.max_daily_shift"), F.col("rule.min_confidence"), F.col("budget_shift")
    unsure = least.isNotNull() & (F.col("confidence").isNull() | (F.col("confidence") < least))
    action = (
        F.when(F.col("rule").isNull() | unsure | (limit <= 0), "held")
        .when(limit < shift, "modified_approved")
        .otherwise("approved")
    )
    approved = F.when(F.col("action") == "held", 0.0).when(F.col("action") == "approved", shift).otherwise(limit)
    return judged.withColumn("action", action).withColumn("approved_shift", approved).select(
        "account_id", "rule.rule_id", "rule.approver", "action", "donor", "recipient", "approved_shift",
        ((F.col("recipient_marginal_roas") - F.col("donor_marginal_roas")) * F.col("approved_shift")).alias("expected_revenue_gain"),
    )


def standing_records(judged: DataFrame, moves: DataFrame, channels: DataFrame, guardrails: DataFrame, days: DataFrame) -> DataFrame:
    """Approvals under standing rules as audit log rows, without ``log_seq`` and the time of the decision.

    ``note`` names the rule and the last report day (``days``: account_id, last_date) behind the move,
    so each account has one such decision for each state of its data.
    """
    sure = channels.select("account_id", F.col("channel").alias("recipient"), confidence_label("confidence").alias("confidence"))
    rows = (
        judged.where("action <> 'held'")
        .join(moves.select("account_id", "budget_shift"), "account_id")
        .join(sure, ["account_id", "recipient"], "left")
        .join(guardrails, "account_id", "left")
        .join(days, "account_id", "left")
    )
    return rows.select(
        "account_id", "action", F.coalesce("approver", F.lit(DEFAULT_APPROVER)).alias("approver"), "donor", "recipient",
        r2("budget_shift").alias("optimizer_shift"),
        r2("approved_shift").alias("budget_shift"),
        (F.col("action") == "modified_approved").alias("modified"),
        r2("expected_revenue_gain").alias("expected_revenue_gain"),
        "confidence",
        F.concat(F.lit("standing rule "), "rule_id", F.lit(", data up to "), F.coalesce(F.col("last_date").cast("string"), F.lit("unknown"))).alias("note"),
        F.to_json(F.struct(*GUARDRAIL_COLUMNS)).alias("constraints"),
        F.lit("rule-based").alias("explanation_source"),
    )


def decision_history(log: DataFrame) -> DataFrame:
    """Reviewer-facing history with readable labels and the amount actually moved."""
    counts = log.groupBy("account_id").agg(F.count(F.lit(1)).alias("decisions"))
    label = F.col("action")
    for k, v in ACTION_LABELS.items():
        label = F.when(F.col("action") == k, F.lit(v)).otherwise(label)
    return log.join(counts, "account_id").select(
        "account_id", "log_seq", "timestamp", "approver", "donor", "recipient",
        "optimizer_shift", "budget_shift",
        F.when(F.col("action") == "rejected", F.lit(0.0)).otherwise(F.col("budget_shift")).alias("effective_shift"),
        label.alias("decision_label"),
        "note", "decisions",
    )


CONSTRAINTS_JSON = T.StructType([T.StructField(c, T.DoubleType()) for c in GUARDRAIL_COLUMNS])


def decision_status(rec: DataFrame, log: DataFrame, guardrails: DataFrame) -> DataFrame:
    """Per account: is the current recommendation open, frozen by a decision, or empty?"""
    latest = log.groupBy("account_id").agg(
        F.max(F.struct("log_seq", "donor", "recipient", "optimizer_shift", "constraints")).alias("d")
    )
    parsed = F.from_json(F.col("d.constraints"), CONSTRAINTS_JSON, {"mode": "PERMISSIVE"})
    j = rec.join(latest, "account_id", "left").join(guardrails, "account_id", "left").select(
        "*", parsed.alias("pc")
    )
    same = (
        (F.col("d.donor") == F.col("donor"))
        & (F.col("d.recipient") == F.col("recipient"))
        & (F.col("d.optimizer_shift") == F.col("budget_shift"))
        & (F.col("pc.roas_floor") == F.col("roas_floor"))
        & (F.col("pc.max_change_pct") == F.col("max_change_pct"))
        & (F.col("pc.confidence_threshold") == F.col("confidence_threshold"))
    )
    status = (
        F.when(F.col("status") == "no_change", F.lit("nothing_to_review"))
        .when(F.col("d").isNotNull() & F.coalesce(same, F.lit(False)), F.lit("frozen"))
        .otherwise(F.lit("open"))
    )
    return j.select("account_id", status.alias("status"), F.col("d.log_seq").alias("latest_log_seq"))
