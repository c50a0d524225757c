"""Named jobs: each takes ``(spark, base_dir)`` and returns a lazy DataFrame.

``base_dir`` holds the input tables as ``<name>.parquet``.  Jobs compose the
operators of :mod:`spendlens.operators`; the stand-in forecast family
(``standin_*``, ``order_forecast_band`` and the summaries and allocator
reports built on them) uses the closed-form predictions so its figures are
fully determined by the data, while ``forecast_segments``, ``backtest_mape``
and ``recommend_budget_moves`` use the fitted boosted-tree models.
"""

from __future__ import annotations

import hashlib
import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession


from spendlens.operators import (
    connectors,
    curves,
    decisions,
    delivery,
    drift,
    intervals,
    narrative,
    outcomes,
    risk,
    snapshots,
    suggest,
    water_filling,
)
from spendlens.operators import (
    allocation as alloc,
    elasticity,
    features as feat,
    forecast as fc,
    identity,
    ingest,
    models,
    normalize,
    quality,
    summaries,
    timelines,
)
from spendlens.session import storage_dir, store_path
from spendlens.plans import attribution_job, budget_job, increments, ingest_job, period_reports, review_job
from spendlens.sources import decision_log as dlog
from spendlens.sources import fs
from spendlens.sources.tables import read_table, table_path
from spendlens.streaming import conversions, exports_stream, sessions


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` into the session's shared storage folder, cutting its lineage."""
    storage_dir(df.sparkSession)
    return df.checkpoint(eager=True)


class Tables:
    """Lazy derived tables of one input folder, shared within a job's plan."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @cached_property
    def meta(self) -> DataFrame:
        return self.read("meta_export")

    @cached_property
    def google(self) -> DataFrame:
        return self.read("google_export")

    @cached_property
    def catalog(self) -> DataFrame:
        return self.read("sku_catalog")

    @cached_property
    def settings(self) -> DataFrame:
        return self.read("account_settings")

    @cached_property
    def unfilled(self) -> DataFrame:
        return normalize.union_exports([normalize.normalize_meta(self.meta), normalize.normalize_google(self.google)])

    @cached_property
    def facts(self) -> DataFrame:
        return normalize.impute_missing(self.unfilled)

    @cached_property
    def latest_facts(self) -> DataFrame:
        return ingest.ingest_exports(self.meta, self.google)

    @cached_property
    def crosswalk(self) -> DataFrame:
        return identity.build_crosswalk(self.catalog)

    @cached_property
    def reconciled(self) -> DataFrame:
        return identity.reconcile_skus(self.facts, self.crosswalk)

    @cached_property
    def features(self) -> DataFrame:
        return feat.prepare_features(self.reconciled)

    @cached_property
    def matched(self) -> DataFrame:
        # Spans, splits, spends, elasticity, segment ROAS and the backtest all read these few columns.
        # Storing them once keeps the raw exports from being parsed and joined again for each.
        return materialize(feat.matched_rows(self.reconciled).select(*feat.SEGMENT, "date", "spend", "revenue"))

    @cached_property
    def stored_features(self) -> DataFrame:
        return feat.with_calendar(self.matched)

    @cached_property
    def history(self) -> DataFrame:
        return feat.history_timeline(self.features)

    @cached_property
    def split(self) -> DataFrame:
        return feat.holdout_split(self.matched)

    @cached_property
    def spend(self) -> DataFrame:
        return feat.assumed_spend(self.matched)

    @cached_property
    def grid(self) -> DataFrame:
        return feat.future_grid(self.matched, self.spend)

    @cached_property
    def elasticity(self) -> DataFrame:
        return elasticity.spend_elasticity(self.matched)

    # The fitted models.
    @cached_property
    def model_forecast(self) -> DataFrame:
        # Training runs once; every report of the job reads the checkpoint.
        models.ship_package(self.spark, store_path(self.spark, "pyfiles"))
        fitted = materialize(models.fit_models(self.stored_features))
        return materialize(fc.order_forecast_band(models.score_grid(self.grid, fitted)))

    @cached_property
    def model_quality(self) -> DataFrame:
        models.ship_package(self.spark, store_path(self.spark, "pyfiles"))
        return materialize(models.backtest_mape(self.stored_features, self.split))

    # The stand-in forecast family.
    @cached_property
    def raw_standin(self) -> DataFrame:
        return fc.standin_forecast(self.matched, self.grid)

    @cached_property
    def forecast(self) -> DataFrame:
        return fc.order_forecast_band(self.raw_standin)

    @cached_property
    def quality(self) -> DataFrame:
        return fc.standin_model_quality(self.matched, self.split)

    @cached_property
    def confidence(self) -> DataFrame:
        return summaries.forecast_confidence(self.quality)

    @cached_property
    def channels(self) -> DataFrame:
        # The allocator reads the channel summary several times; a reliable
        # checkpoint keeps the forecast chain from being planned and run again
        # for each read.  The table has a few rows per account.
        return materialize(summaries.channel_summary(self.forecast, self.elasticity, self.confidence))

    @cached_property
    def guardrails(self) -> DataFrame:
        return alloc.resolve_guardrails(self.channels.select("account_id").distinct(), self.settings)

    @cached_property
    def allocation(self) -> alloc.Allocation:
        return alloc.Allocation(self.channels, self.guardrails)

    @cached_property
    def recommendation(self) -> DataFrame:
        return self.allocation.recommendation()

    @cached_property
    def forecast_tl(self) -> DataFrame:
        return timelines.forecast_timeline(self.forecast)

    @cached_property
    def reviews(self) -> DataFrame:
        return self.read("review_requests")

    @cached_property
    def decision_log(self) -> DataFrame:
        return dlog.dedupe_log(self.read("decision_log"))

    def input_key(self, *names: str) -> str:
        """A short fingerprint of the input files, naming this input's stored state."""
        parts = [self.base_dir]
        for n in names:
            fsys, p = fs._fs(self.spark, table_path(self.base_dir, n))
            if not fsys.exists(p):
                parts.append(f"{n}:absent")
                continue
            st = fsys.getFileStatus(p)
            parts.append(f"{n}:{st.getLen()}:{st.getModificationTime()}")
        return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


def as_landing(base_dir: str, name: str) -> str:
    """A pattern that matches a table's file, which the file-stream source takes as a place where files arrive."""
    return table_path(base_dir, name)[:-1] + "[t]"


# -- ingest and canonical facts ---------------------------------------------

def normalize_meta_export(spark, base_dir):
    """Meta export rows with a real report day, in the canonical fact schema (measures keep NULLs)."""
    return normalize.normalize_meta(Tables(spark, base_dir).meta)


def normalize_google_export(spark, base_dir):
    """Google export rows with a real report day, in the canonical fact schema (measures keep NULLs)."""
    return normalize.normalize_google(Tables(spark, base_dir).google)


def classify_funnel_stage(spark, base_dir):
    """Every distinct campaign name per platform with its funnel stage and row count."""
    t = Tables(spark, base_dir)
    return normalize.classify_funnel_stage(t.meta, t.google)


def unify_ad_exports(spark, base_dir):
    """Both normalized exports in one fact table, missing measures filled with 0."""
    return Tables(spark, base_dir).facts


def missing_value_report(spark, base_dir):
    """Per account and measure, the NULL cells zero-filling replaced, with the account total."""
    return normalize.missing_value_report(Tables(spark, base_dir).unfilled)


def ingest_ad_exports(spark, base_dir):
    """Write the canonical facts, latest pull of each row key, and the rejected rows; return the facts."""
    t = Tables(spark, base_dir)
    store = store_path(spark, "loads", t.input_key("meta_export", "google_export"))
    return ingest_job.load_exports(spark, t.meta, t.google, store)[0]


def load_connector_pages(spark, base_dir):
    """Write the facts in report pages fetched from further platforms, and the pages that can't be loaded; return the facts."""
    t = Tables(spark, base_dir)
    store = store_path(spark, "connector_loads", t.input_key("connector_pages"))
    return ingest_job.load_connector_pages(t.read("connector_pages"), store)[0]


def connector_field_profile(spark, base_dir):
    """Which fields each platform's interface sends, of which kind and since when, to notice a changed format."""
    return connectors.field_profile(Tables(spark, base_dir).read("connector_pages"))


def quarantine_bad_export_rows(spark, base_dir):
    """Export rows that fail validation, with the reason, to fix at the source."""
    t = Tables(spark, base_dir)
    return ingest.quarantine_bad_rows(t.meta, t.google)


def export_duplicate_audit(spark, base_dir):
    """Per account and platform: repeated deliveries, restated keys and late pulls."""
    t = Tables(spark, base_dir)
    return ingest.export_duplicate_audit(t.meta, t.google)


# -- product identity and data quality --------------------------------------

def build_crosswalk(spark, base_dir):
    """The wide SKU catalog as a long map from platform product ID to SKU."""
    return Tables(spark, base_dir).crosswalk


def reconcile_skus(spark, base_dir):
    """Every fact row with its catalog SKU and a matched / unmatched tag."""
    return Tables(spark, base_dir).reconciled


def unmatched_product_ids(spark, base_dir):
    """Product IDs each account spends on that the catalog cannot identify, with rows, spend and revenue."""
    return identity.unmatched_product_ids(Tables(spark, base_dir).reconciled)


def reconciliation_report(spark, base_dir):
    """Per account: matched and unmatched rows, matched SKUs, unmatched keys and spend, match rate."""
    return identity.reconciliation_report(Tables(spark, base_dir).reconciled)


def crosswalk_conflicts(spark, base_dir):
    """Product IDs the catalog lists under several SKUs, and the spend that double counts."""
    t = Tables(spark, base_dir)
    return identity.crosswalk_conflicts(t.crosswalk, t.facts)


def matched_skus(spark, base_dir):
    """Distinct SKUs with matched spend, per account."""
    return identity.matched_skus(Tables(spark, base_dir).reconciled)


def source_coverage(spark, base_dir):
    """Per account, rows, distinct days and date range per platform and in total."""
    return quality.source_coverage(Tables(spark, base_dir).facts)


def data_quality_issues(spark, base_dir):
    """Per account: unknown product IDs, imputed cells and unequal platform day counts."""
    t = Tables(spark, base_dir)
    return quality.data_quality_issues(
        t.facts,
        identity.unmatched_product_ids(t.reconciled),
        normalize.missing_value_report(t.unfilled),
        quality.source_coverage(t.facts),
    )


# -- features and history ----------------------------------------------------

def prepare_features(spark, base_dir):
    """Matched fact rows the models train on, with day of week, time index and funnel flag."""
    return Tables(spark, base_dir).features


def history_timeline(spark, base_dir):
    """Daily spend and revenue of the modelled history per account."""
    return Tables(spark, base_dir).history


def trailing_revenue(spark, base_dir):
    """Revenue of each account's latest seven observed days, the baseline for the forecast."""
    return feat.trailing_revenue(Tables(spark, base_dir).history)


def holdout_split(spark, base_dir):
    """Per account and platform, the cutoff that holds out the last three days for backtesting."""
    return feat.holdout_split(Tables(spark, base_dir).features)


def assumed_spend(spark, base_dir):
    """The daily spend assumed for each segment over the horizon: its recent mean spend."""
    return feat.assumed_spend(Tables(spark, base_dir).features)


def future_grid(spark, base_dir):
    """Feature rows to score: every segment on each of the seven days after the account's last day."""
    features = Tables(spark, base_dir).features
    return feat.future_grid(features, feat.assumed_spend(features))


def spend_elasticity(spark, base_dir):
    """Each channel's diminishing-returns exponent from a log-log fit, clipped, with a default."""
    return elasticity.spend_elasticity(Tables(spark, base_dir).features)


def channel_efficiency_kpis(spark, base_dir):
    """Whole-history ROAS and new-customer cost per acquisition per channel."""
    return feat.channel_efficiency_kpis(Tables(spark, base_dir).facts)


def rolling_channel_roas(spark, base_dir):
    """Seven-calendar-day rolling spend, revenue and ROAS per channel and date."""
    return feat.rolling_channel_roas(Tables(spark, base_dir).features)


def history_rollup(spark, base_dir):
    """Spend and revenue per account at platform x SKU, platform and account level."""
    return feat.history_rollup(Tables(spark, base_dir).features)


def daily_revenue_quantiles(spark, base_dir):
    """Approximate P10, P50 and P90 of daily channel revenue, for band sanity checks."""
    return feat.daily_revenue_quantiles(Tables(spark, base_dir).features)


# -- fitted models ------------------------------------------------------------

def fit_revenue_model(spark, base_dir):
    """The point boosted-tree revenue model per account and platform, with its trees and fit statistics."""
    t = Tables(spark, base_dir)
    models.ship_package(spark, store_path(spark, "pyfiles"))
    return models.fit_models(t.stored_features, names=("point",))


def fit_quantile_band(spark, base_dir):
    """The P10 and P90 boosted-tree models per account and platform, with fit statistics."""
    t = Tables(spark, base_dir)
    models.ship_package(spark, store_path(spark, "pyfiles"))
    return models.fit_models(t.stored_features, names=("p10", "p90"))


def backtest_mape(spark, base_dir):
    """Each account-platform model's error on its held-out last three days (MAPE)."""
    return Tables(spark, base_dir).model_quality


def forecast_segments(spark, base_dir):
    """Seven-day revenue forecast with a P10-P90 band and a +10% spend probe for every segment."""
    return Tables(spark, base_dir).model_forecast


# -- stand-in forecast family -------------------------------------------------

def standin_forecast(spark, base_dir):
    """Closed-form stand-in predictions per grid row, so downstream reports are exactly checkable."""
    return Tables(spark, base_dir).raw_standin


def order_forecast_band(spark, base_dir):
    """Stand-in predictions turned into a non-negative, ordered forecast band."""
    return Tables(spark, base_dir).forecast


def standin_model_quality(spark, base_dir):
    """Closed-form backtest error per account and platform using the train-period ROAS."""
    return Tables(spark, base_dir).quality


def forecast_confidence(spark, base_dir):
    """Backtest error turned into a 0-1 confidence score and a label."""
    return Tables(spark, base_dir).confidence


def platform_summary(spark, base_dir):
    """Per platform: daily forecast spend, revenue, ROAS, probe marginal ROAS and confidence."""
    t = Tables(spark, base_dir)
    return summaries.platform_summary(t.forecast, t.confidence)


def channel_summary(spark, base_dir):
    """Per channel: daily spend, forecast revenue, ROAS, elasticity-based marginal ROAS and confidence."""
    return Tables(spark, base_dir).channels


def forecast_accuracy(spark, base_dir):
    """Per account, forecast error and accuracy label per platform and over all platforms."""
    return summaries.forecast_accuracy(Tables(spark, base_dir).quality)


def forecast_timeline(spark, base_dir):
    """Daily forecast spend, revenue and band per account, for the forecast chart."""
    return Tables(spark, base_dir).forecast_tl


def combined_timeline(spark, base_dir):
    """History and forecast revenue in one daily series with the last history date."""
    t = Tables(spark, base_dir)
    return timelines.combined_timeline(t.history, t.forecast_tl)


def forecast_kpis(spark, base_dir):
    """Horizon revenue, spend, ROAS and change against the trailing seven days."""
    t = Tables(spark, base_dir)
    return timelines.forecast_kpis(t.forecast_tl, feat.trailing_revenue(t.history))


def forecast_filter_kpis(spark, base_dir):
    """The headline forecast figures for every setting of the platform and SKU filters."""
    t = Tables(spark, base_dir)
    return timelines.forecast_filter_kpis(t.forecast, t.matched, summaries.forecast_accuracy(t.quality))


def forecast_detail(spark, base_dir):
    """The user-facing daily forecast table: whole-unit amounts and ROAS to two places."""
    return timelines.forecast_detail(Tables(spark, base_dir).forecast_tl)


def sku_forecast_timeline(spark, base_dir):
    """Daily history and forecast per account and SKU, filtered after forecasting."""
    t = Tables(spark, base_dir)
    return timelines.sku_forecast_timeline(t.features, t.forecast)


# -- allocation ---------------------------------------------------------------

def rank_channels(spark, base_dir):
    """Channels ranked by marginal ROAS with donor / recipient eligibility and the selected pair."""
    return Tables(spark, base_dir).allocation.ranking()


def select_transfer_pair(spark, base_dir):
    """Each account's donor and recipient channel under its guardrails."""
    return Tables(spark, base_dir).allocation.pair.drop("recipient_confidence_label")


def bound_transfer(spark, base_dir):
    """The size of each move: the tightest of three caps, and which one binds."""
    return Tables(spark, base_dir).allocation.bound


def transfer_impact(spark, base_dir):
    """Expected daily revenue gain and blended ROAS before and after each move."""
    return Tables(spark, base_dir).allocation.impact


def recommend_reallocation(spark, base_dir):
    """One budget-neutral recommendation per account, or no change with the reason."""
    return Tables(spark, base_dir).recommendation


def recommended_allocation(spark, base_dir):
    """Current and recommended daily spend per channel; totals unchanged."""
    return Tables(spark, base_dir).allocation.allocation()


def constraint_report(spark, base_dir):
    """Each guardrail per account and whether the recommendation satisfied, triggered or hit it."""
    return Tables(spark, base_dir).allocation.constraint_report()


def constraint_scenarios(spark, base_dir):
    """Every account's recommendation under each what-if guardrail setting, without refitting."""
    t = Tables(spark, base_dir)
    grid = t.read("scenario_grid")
    accounts = t.channels.select("account_id").distinct()
    guard = alloc.resolve_guardrails(accounts, t.settings, grid)
    a = alloc.Allocation(t.channels, guard, keys=("account_id", "scenario_id"))
    return a.recommendation().select(
        "account_id", "scenario_id", "status", "reason_code", "donor", "recipient", "budget_shift",
        "expected_revenue_gain", "blended_roas_before", "blended_roas_after", "binding_constraint",
    )


def marginal_extremes(spark, base_dir):
    """Per account, the channels with the highest and lowest marginal ROAS."""
    return alloc.marginal_extremes(Tables(spark, base_dir).channels)


def flag_diminishing_returns(spark, base_dir):
    """Channels whose next dollar returns less than the account's ROAS floor."""
    t = Tables(spark, base_dir)
    return alloc.flag_diminishing_returns(t.channels, t.guardrails)


def budget_movers(spark, base_dir):
    """Channels whose budget the recommendation changes, with direction and size."""
    return alloc.budget_movers(Tables(spark, base_dir).allocation.allocation())


def roas_comparison(spark, base_dir):
    """Average and marginal ROAS per channel in long form, for charting."""
    return alloc.roas_comparison(Tables(spark, base_dir).channels)


def allocation_comparison(spark, base_dir):
    """Current and recommended daily spend per channel in long form, for charting."""
    return alloc.allocation_comparison(Tables(spark, base_dir).allocation.allocation())


def portfolio_kpis(spark, base_dir):
    """Headline figures per account: daily spend, horizon revenue, blended ROAS, expected gain."""
    t = Tables(spark, base_dir)
    return alloc.portfolio_kpis(t.channels, t.recommendation)




def risk_adjusted_reallocation(spark, base_dir):
    """A budget move per account only where the recipient's cautious return beats the donor's hopeful one."""
    t = Tables(spark, base_dir)
    return risk.risk_adjusted_reallocation(t.channels, t.forecast, t.guardrails)


def response_curves(spark, base_dir):
    """100 points of each channel's saturating spend-to-revenue curve around current spend."""
    return curves.response_curves(Tables(spark, base_dir).channels)


def water_filling_allocation(spark, base_dir):
    """Budget moved across all channels until marginal ROAS equalizes or a guardrail binds."""
    t = Tables(spark, base_dir)
    return water_filling.water_filling_allocation(t.channels, t.guardrails)


# -- explanations -------------------------------------------------------------

def recommendation_facts(spark, base_dir):
    """A nested JSON fact sheet per recommendation, the input to any explainer."""
    t = Tables(spark, base_dir)
    a = t.allocation
    return narrative.recommendation_facts(
        t.recommendation, t.guardrails, a.constraint_report(), a.ranking(), a.allocation()
    )


def recommendation_narrative(spark, base_dir):
    """A plain-language paragraph per account explaining the recommendation."""
    t = Tables(spark, base_dir)
    return narrative.recommendation_narrative(t.recommendation, t.guardrails)


def recommendation_sections(spark, base_dir):
    """Four titled Markdown sections per recommendation: recommendation, why, impact, constraints."""
    t = Tables(spark, base_dir)
    return narrative.recommendation_sections(t.recommendation, t.allocation.constraint_report(), t.guardrails)


def ranking_report(spark, base_dir):
    """The channel ranking formatted for the people who review moves."""
    return narrative.ranking_report(Tables(spark, base_dir).allocation.ranking())


# -- reviews and the audit log --------------------------------------------------

def apply_reviews(spark, base_dir):
    """Valid review responses priced as decisions: approved, modified then approved, or rejected."""
    t = Tables(spark, base_dir)
    return decisions.apply_reviews(t.reviews, t.recommendation)


def invalid_reviews(spark, base_dir):
    """Reviews that cannot be applied, with the first reason found."""
    t = Tables(spark, base_dir)
    return decisions.invalid_reviews(t.reviews, t.recommendation)


def decision_records(spark, base_dir):
    """Applied reviews conformed to the audit log's row schema."""
    t = Tables(spark, base_dir)
    applied = decisions.apply_reviews(t.reviews, t.recommendation)
    return decisions.decision_records(applied, t.reviews, t.recommendation, t.guardrails)


def read_decision_log(spark, base_dir):
    """The audit log with one row per (account, log position), tolerant of older schemas."""
    return Tables(spark, base_dir).decision_log


def decision_history(spark, base_dir):
    """Decision history per account with readable labels and the amount actually moved."""
    return decisions.decision_history(Tables(spark, base_dir).decision_log)


def decision_status(spark, base_dir):
    """Whether each account's current recommendation awaits review or is frozen by a decision."""
    t = Tables(spark, base_dir)
    return decisions.decision_status(t.recommendation, t.decision_log, t.guardrails)


def record_review_decisions(spark, base_dir):
    """Validate reviews and append their decisions to the stored audit log exactly once."""
    t = Tables(spark, base_dir)
    key = t.input_key("decision_log", "review_requests", "meta_export", "google_export", "sku_catalog")
    log, _ = review_job.record_review_decisions(
        spark, t.reviews, t.recommendation, t.guardrails,
        log_dir=store_path(spark, "decision_log", key),
        existing_log=t.read("decision_log"),
    )
    return log


def apply_standing_approvals(spark, base_dir):
    """Approve the moves that each account's standing rule allows, log the approvals, and hold the rest for a person."""
    t = Tables(spark, base_dir)
    moves = materialize(risk.risk_adjusted_reallocation(t.channels, t.forecast, t.guardrails))
    judged = decisions.standing_approvals(moves, t.read("standing_approvals"), t.channels)
    days = feat.account_span(t.matched)
    key = t.input_key("decision_log", "standing_approvals", "meta_export", "google_export", "sku_catalog")
    review_job.record_standing_approvals(
        spark, decisions.standing_records(judged, moves, t.channels, t.guardrails, days),
        log_dir=store_path(spark, "standing_log", key),
        existing_log=t.read("decision_log"),
    )
    return judged


def measure_decision_outcomes(spark, base_dir):
    """What each approved move was expected to earn, next to spend and revenue before and after it."""
    t = Tables(spark, base_dir)
    return outcomes.decision_outcomes(t.decision_log, ingest.ingest_exports(t.meta, t.google))


def plan_campaign_budgets(spark, base_dir):
    """Write the campaign budgets that carry out each account's approved decision, with the old ones for rollback."""
    t = Tables(spark, base_dir)
    guardrails = alloc.resolve_guardrails(t.decision_log.select("account_id"), t.settings)
    plan = outcomes.campaign_budgets(t.decision_log, ingest.ingest_exports(t.meta, t.google), guardrails)
    path = f"{store_path(spark, 'campaign_budgets')}/plan-{uuid.uuid4().hex[:12]}"
    plan.write.parquet(path)
    return spark.read.schema(plan.schema).parquet(path)


def decision_in_force(spark, base_dir):
    """Spend and revenue of each channel and day, next to the approved decision that applied."""
    t = Tables(spark, base_dir)
    return outcomes.decision_in_force(t.decision_log, t.latest_facts)


# -- campaign delivery, audiences and deliveries of the catalog ------------------

def campaign_overlap(spark, base_dir):
    """Products that several campaigns advertise on the same days, and the spend with which they compete."""
    t = Tables(spark, base_dir)
    return delivery.campaign_overlap(t.latest_facts, t.crosswalk)


def delivery_gaps(spark, base_dir):
    """Pauses in each campaign's delivery, to find ads that stopped unnoticed."""
    return delivery.delivery_gaps(Tables(spark, base_dir).latest_facts)


def roas_intervals(spark, base_dir):
    """Each account's ROAS with a 90% interval, to tell a real difference from chance."""
    return intervals.roas_intervals(Tables(spark, base_dir).latest_facts)


def export_snapshot_changes(spark, base_dir):
    """Catalog lines that were added, changed or withdrawn since the delivery before."""
    t = Tables(spark, base_dir)
    return snapshots.snapshot_changes(t.catalog, t.read("sku_catalog_next"), ["account_id", "sku"])


def audience_overlap(spark, base_dir):
    """Shop visitors that each platform and both platforms reach, per month and in all, from stored daily sketches."""
    visits = Tables(spark, base_dir).read("ad_visits")
    stored = period_reports.write_summaries(period_reports.visitor_summaries(visits), store_path(spark, "daily_visitors"))
    return period_reports.audience_overlap(stored)


def top_products_any_period(spark, base_dir):
    """Products that take most of an account's ad clicks, per month and in all, from stored daily summaries."""
    facts = Tables(spark, base_dir).latest_facts
    stored = period_reports.write_summaries(period_reports.click_summaries(facts), store_path(spark, "daily_clicks"))
    return period_reports.top_products(stored)


# -- visits, orders and events ---------------------------------------------------

def event_sessions(spark, base_dir):
    """Each user's sessions, grouped from the stream of events."""
    store = store_path(spark, "event_sessions", Tables(spark, base_dir).input_key("events"))
    return sessions.stream_event_sessions(spark, as_landing(base_dir, "events"), store)


def stream_conversion_match(spark, base_dir):
    """Each shop order with the ad visit that led to it, from streams of both."""
    store = store_path(spark, "conversions", Tables(spark, base_dir).input_key("ad_visits", "shop_orders"))
    return conversions.stream_conversion_match(spark, as_landing(base_dir, "ad_visits"), as_landing(base_dir, "shop_orders"), store)


def reconcile_shop_revenue(spark, base_dir):
    """Revenue that the platforms claim next to what the shop sold, per account, channel and week."""
    t = Tables(spark, base_dir)
    return attribution_job.reconcile_shop_revenue(t.latest_facts, t.read("ad_visits"), t.read("shop_orders"), store_path(spark, "attribution"))


# -- monitoring and identity suggestions ---------------------------------------

def forecast_drift_monitor(spark, base_dir):
    """How far realized channel revenue strays from a one-day-ahead forecast, with a drift flag."""
    return drift.forecast_drift_monitor(Tables(spark, base_dir).features)


def suggest_crosswalk_matches(spark, base_dir):
    """Candidate catalog SKUs for unmatched product IDs, by normalized ID and shared numbers."""
    t = Tables(spark, base_dir)
    return suggest.suggest_crosswalk_matches(t.reconciled, t.catalog, t.crosswalk)


# -- stored-table jobs ------------------------------------------------------------

def merge_export_increments(spark, base_dir):
    """Store the export pull days that are new, and return the facts of all of them."""
    t = Tables(spark, base_dir)
    key = t.input_key("meta_export", "google_export")
    return increments.merge_export_increments(spark, t.meta, t.google, store_path(spark, "fact_increments", key))


def stream_ad_exports(spark, base_dir):
    """Stream both exports into stored pulls, and return the facts of all of them."""
    t = Tables(spark, base_dir)
    key = t.input_key("meta_export", "google_export")
    return exports_stream.stream_ad_exports(
        spark,
        as_landing(base_dir, "meta_export"),
        as_landing(base_dir, "google_export"),
        store_dir=store_path(spark, "fact_stream", key),
        checkpoint_dir=store_path(spark, "fact_stream_checkpoint", key),
    )


def recommend_budget_moves(spark, base_dir):
    """The whole job: raw exports to one recommendation per account, writing every table."""
    t = Tables(spark, base_dir)
    key = t.input_key("meta_export", "google_export", "sku_catalog", "account_settings")
    return budget_job.recommend_budget_moves(
        spark, t.meta, t.google, t.catalog, t.settings, out_dir=store_path(spark, "budget_moves", key)
    )
