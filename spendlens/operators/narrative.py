"""Explanations of recommendations: fact sheets, narratives, sections, ranking tables.

All text is assembled with column expressions (``concat``, ``format_number``,
``to_json``), one row per recommendation, so explanations for every account
come out of the same distributed job as the recommendations themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.sources.schemas import GUARDRAIL_COLUMNS

RULE_BASED = "rule-based"

CAP_WORDS = {
    "max_change": "the daily change limit",
    "donor_min_spend": "the donor's minimum spend",
    "recipient_max_spend": "the recipient's maximum spend",
}

REASON_WORDS = {
    "no_donor": "no channel earns less than the ROAS floor on its next dollar, so there is nothing to take budget from",
    "no_recipient": "no trusted channel earns more than the ROAS floor on its next dollar, so there is nowhere to move budget",
    "same_channel": "the only candidate donor and recipient are the same channel",
}


def _num(c, places=2):
    return F.format_number(c, places)


def _money(c):
    return F.concat(F.lit("$"), F.format_number(c, 2))


def _lookup(mapping: dict, c):
    expr = None
    for k, v in mapping.items():
        expr = F.when(c == k, F.lit(v)) if expr is None else expr.when(c == k, F.lit(v))
    return expr.otherwise(c)


def recommendation_narrative(rec: DataFrame, guardrails: DataFrame) -> DataFrame:
    """One plain-language paragraph per recommendation, from the figures alone."""
    j = rec.join(guardrails, "account_id", "left")
    move = F.concat(
        F.lit("Move "), _money(F.col("budget_shift")), F.lit(" of daily budget from "), F.col("donor"),
        F.lit(" (marginal ROAS "), _num(F.col("donor_marginal_roas")), F.lit(") to "), F.col("recipient"),
        F.lit(" (marginal ROAS "), _num(F.col("recipient_marginal_roas")), F.lit(")."),
        F.lit(" The donor's next dollar returns less than the ROAS floor of "), _num(F.col("roas_floor")),
        F.lit(" while the recipient's returns more, so the move is expected to add "),
        _money(F.col("expected_revenue_gain")), F.lit(" of revenue per day and lift blended ROAS from "),
        _num(F.col("blended_roas_before")), F.lit(" to "), _num(F.col("blended_roas_after")),
        F.lit(". The size of the move is set by "), _lookup(CAP_WORDS, F.col("binding_constraint")),
        F.lit(". Forecast confidence for the recipient is "), F.lower(F.col("confidence")),
        F.lit(" ("), _num(F.col("confidence_score")), F.lit(")."),
    )
    stay = F.concat(
        F.lit("Keep the current budget: "), _lookup(REASON_WORDS, F.col("reason_code")),
        F.lit(". Blended ROAS stays at "), F.coalesce(_num(F.col("blended_roas_before")), F.lit("n/a")),
        F.lit(" on "), _money(F.col("total_spend")), F.lit(" of daily spend, against a ROAS floor of "),
        _num(F.col("roas_floor")), F.lit("."),
    )
    return j.select(
        "account_id",
        F.when(F.col("status") == "reallocate", move).otherwise(stay).alias("narrative"),
        F.lit(RULE_BASED).alias("source"),
        F.lit(None).cast("string").alias("model"),
    )


def recommendation_sections(rec: DataFrame, constraints: DataFrame, guardrails: DataFrame) -> DataFrame:
    """Four titled Markdown sections per recommendation."""
    bullets = constraints.groupBy("account_id").agg(
        F.array_sort(
            F.collect_list(F.struct("position", F.concat(F.lit("- **"), F.col("name"), F.lit("**: "),
                                                         F.col("status"), F.lit(" -- "),
                                                         F.coalesce(F.col("detail"), F.lit(""))).alias("line")))
        ).alias("items")
    )
    j = rec.join(guardrails, "account_id", "left").join(bullets, "account_id", "left")
    moving = F.col("status") == "reallocate"
    recommendation = F.when(
        moving,
        F.concat(F.lit("**Move "), _money(F.col("budget_shift")), F.lit("/day** from **"), F.col("donor"),
                 F.lit("** to **"), F.col("recipient"), F.lit("**.")),
    ).otherwise(F.lit("**No change** to the current budget."))
    why = F.when(
        moving,
        F.concat(F.lit("- "), F.col("donor"), F.lit(" returns "), _num(F.col("donor_marginal_roas")),
                 F.lit(" on its next dollar, below the floor of "), _num(F.col("roas_floor")), F.lit("\n- "),
                 F.col("recipient"), F.lit(" returns "), _num(F.col("recipient_marginal_roas")),
                 F.lit(", with "), F.lower(F.col("confidence")), F.lit(" confidence ("),
                 _num(F.col("confidence_score")), F.lit(")")),
    ).otherwise(F.concat(F.lit("- "), _lookup(REASON_WORDS, F.col("reason_code"))))
    impact = F.concat(
        F.lit("- Expected revenue gain: "), _money(F.col("expected_revenue_gain")), F.lit("/day\n"),
        F.lit("- Blended ROAS: "), F.coalesce(_num(F.col("blended_roas_before")), F.lit("n/a")), F.lit(" -> "),
        F.coalesce(_num(F.col("blended_roas_after")), F.lit("n/a")), F.lit("\n"),
        F.lit("- Total daily spend: "), _money(F.col("total_spend")), F.lit(" (unchanged)"),
    )
    lines = F.transform(F.coalesce(F.col("items"), F.array()), lambda x: x["line"])
    constraint_body = F.when(F.size(lines) > 0, F.array_join(lines, "\n")).otherwise(
        F.lit("_No constraints were evaluated._")
    )
    sections = F.array(
        F.struct(F.lit(1).alias("position"), F.lit("Recommendation").alias("title"), recommendation.alias("body")),
        F.struct(F.lit(2).alias("position"), F.lit("Why").alias("title"), why.alias("body")),
        F.struct(F.lit(3).alias("position"), F.lit("Impact").alias("title"), impact.alias("body")),
        F.struct(F.lit(4).alias("position"), F.lit("Constraints").alias("title"), constraint_body.alias("body")),
    )
    return j.select("account_id", F.explode(sections).alias("s")).select(
        "account_id", F.col("s.position").cast("int").alias("position"), "s.title", "s.body"
    )


def recommendation_facts(
    rec: DataFrame, guardrails: DataFrame, constraints: DataFrame, ranking: DataFrame, allocation: DataFrame
) -> DataFrame:
    """A nested JSON fact sheet per recommendation, the input to any explainer."""
    cons = constraints.groupBy("account_id").agg(
        F.array_sort(F.collect_list(F.struct("position", "name", "status", "detail"))).alias("constraints")
    )
    rank = ranking.groupBy("account_id").agg(
        F.array_sort(
            F.collect_list(
                F.struct("rank", "channel", "current_spend", "marginal_roas", "average_roas", "confidence",
                         "eligible_donor", "eligible_recipient", "selected")
            )
        ).alias("ranking")
    )
    allo = allocation.groupBy("account_id").agg(
        F.array_sort(
            F.collect_list(F.struct("channel", "current_spend", "recommended_spend", "delta", "marginal_roas"))
        ).alias("allocation")
    )
    j = (
        rec.join(guardrails, "account_id", "left")
        .join(cons, "account_id", "left")
        .join(rank, "account_id", "left")
        .join(allo, "account_id", "left")
    )
    decision = F.when(
        F.col("status") == "reallocate",
        F.concat(F.lit("move "), _money(F.col("budget_shift")), F.lit("/day from "), F.col("donor"),
                 F.lit(" to "), F.col("recipient")),
    ).otherwise(F.lit("no change"))
    facts = F.struct(
        decision.alias("decision"),
        F.struct(
            "status", "budget_shift", "expected_revenue_gain", "blended_roas_before", "blended_roas_after",
            "total_spend", "donor", "recipient", "donor_marginal_roas", "recipient_marginal_roas",
            "confidence", "confidence_score", "binding_constraint",
        ).alias("headline"),
        F.struct(*GUARDRAIL_COLUMNS).alias("guardrails"),
        F.coalesce(F.col("constraints"), F.array()).alias("constraints"),
        F.coalesce(F.col("ranking"), F.array()).alias("ranking"),
        F.coalesce(F.col("allocation"), F.array()).alias("allocation"),
        F.col("reason_code").alias("reason"),
    )
    return j.select(
        "account_id", "status",
        F.to_json(facts, {"ignoreNullFields": "false"}).alias("facts_json"),
    )


def ranking_report(ranking: DataFrame) -> DataFrame:
    """The channel ranking formatted for reviewers."""
    conf = F.when(
        F.col("confidence").isNotNull(),
        F.concat(F.format_number(F.col("confidence") * 100.0, 0), F.lit("% ("), F.col("confidence_label"), F.lit(")")),
    ).otherwise(F.lit("-"))
    return ranking.select(
        "account_id", "rank", "channel",
        F.concat(F.lit("$"), F.format_number(F.col("current_spend"), 0), F.lit("/day")).alias("spend_per_day"),
        F.concat(F.format_number(F.col("average_roas"), 2), F.lit("x")).alias("average_roas"),
        F.concat(F.format_number(F.col("marginal_roas"), 2), F.lit("x")).alias("marginal_roas"),
        conf.alias("confidence"),
        F.when(F.col("eligible_donor"), F.lit("yes")).otherwise(F.lit("")).alias("can_give"),
        F.when(F.col("eligible_recipient"), F.lit("yes")).otherwise(F.lit("")).alias("can_receive"),
        F.when(F.col("selected") == "donor", F.lit("<- donor"))
        .when(F.col("selected") == "recipient", F.lit("-> recipient"))
        .otherwise(F.lit("")).alias("selected"),
    )
