"""Reference SQL (DuckDB dialect) for the jobs whose results the input fully determines.

Each statement restates a job's definition directly in SQL over the input
tables registered as views under their names (``meta_export``,
``google_export``, ``sku_catalog``, ...).  The tests run every statement and
compare it with the Spark job of the same name, so the two formulations check
each other.  Shared steps are common table expressions, composed below.

Conventions shared with the Spark side: money sums add whole millionths
(``ES``) so they do not depend on row order, and ``R2`` rounds half to even
on the binary value, as Python's ``round(x, 2)`` does.
"""

from __future__ import annotations


def ES(x: str) -> str:
    """Order-independent sum of a money expression."""
    return f"(sum(floor(({x}) * 1000000 + 0.5)::HUGEINT)::DOUBLE / 1000000)"


def R2(x: str) -> str:
    """Round to 2 decimals, half to even on the binary value; -0.0 becomes 0.0."""
    return f"(printf('%.2f', {x})::DOUBLE + 0.0)"


ISO_DAY = r"^(\d{4}-\d{2}-\d{2})(T([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?)?$"
WS = r"[ \t\n\r\x0b\x0c]"


def _day(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, '{ISO_DAY}') "
        f"THEN CAST(try_strptime(substr({col}, 1, 10), '%Y-%m-%d') AS DATE) END"
    )


def _funnel(col: str) -> str:
    return (
        f"CASE WHEN contains(lower({col}), 'retarget') OR contains(lower({col}), 'remarket') "
        "THEN 'retargeting' ELSE 'prospecting' END"
    )


def _strip(col: str) -> str:
    return f"regexp_replace({col}, '^{WS}+|{WS}+$', '', 'g')"


CTE = {}
CTE["meta_n"] = f"""
SELECT account_id, {_day('date')} AS date, 'Meta' AS platform, campaign_name AS campaign,
       {_funnel('campaign_name')} AS funnel_stage, product_id AS platform_product_id,
       spend, impressions, clicks, purchases AS conversions, purchase_value AS revenue, new_customers
FROM meta_export WHERE {_day('date')} IS NOT NULL"""
CTE["google_n"] = f"""
SELECT account_id, {_day('day')} AS date, 'Google' AS platform, campaign,
       {_funnel('campaign')} AS funnel_stage, item_id AS platform_product_id,
       cost AS spend, impr AS impressions, clicks, conversions, conv_value AS revenue, new_cust AS new_customers
FROM google_export WHERE {_day('day')} IS NOT NULL"""
CTE["unfilled"] = "SELECT * FROM meta_n UNION ALL SELECT * FROM google_n"
CTE["facts"] = """
SELECT account_id, date, platform, campaign, funnel_stage, platform_product_id,
       coalesce(spend, 0.0) AS spend, coalesce(impressions, 0) AS impressions, coalesce(clicks, 0) AS clicks,
       coalesce(conversions, 0.0) AS conversions, coalesce(revenue, 0.0) AS revenue,
       coalesce(new_customers, 0) AS new_customers
FROM unfilled"""
CTE["xwalk"] = f"""
SELECT * FROM (
  SELECT account_id, 'Meta' AS platform, {_strip('meta_product_id')} AS platform_product_id, sku, product_name
  FROM sku_catalog
  UNION ALL
  SELECT account_id, 'Google' AS platform, {_strip('google_item_id')} AS platform_product_id, sku, product_name
  FROM sku_catalog
) WHERE platform_product_id IS NOT NULL AND platform_product_id <> ''"""
CTE["reconciled"] = """
SELECT f.*, x.sku, x.product_name,
       CASE WHEN x.sku IS NULL THEN 'unmatched_no_crosswalk' ELSE 'matched' END AS match_status
FROM facts f LEFT JOIN xwalk x
  ON f.account_id = x.account_id AND f.platform = x.platform AND f.platform_product_id = x.platform_product_id"""
CTE["kept"] = """
SELECT * FROM reconciled WHERE match_status = 'matched' AND spend IS NOT NULL AND revenue IS NOT NULL"""
CTE["span"] = "SELECT account_id, min(date) AS first_date, max(date) AS last_date FROM kept GROUP BY account_id"
CTE["feats"] = """
SELECT k.*, (isodow(k.date) - 1)::INTEGER AS dow, datediff('day', s.first_date, k.date)::INTEGER AS t_index,
       CASE WHEN k.funnel_stage = 'retargeting' THEN 1 ELSE 0 END AS funnel
FROM kept k JOIN span s USING (account_id)"""
CTE["history"] = f"""
SELECT account_id, date, {ES('spend')} AS spend, {ES('revenue')} AS revenue, 'History' AS type
FROM feats GROUP BY account_id, date"""
CTE["pairdaily"] = "SELECT account_id, platform, date, count(*) AS n FROM feats GROUP BY ALL"
CTE["split"] = """
SELECT account_id, platform, count(*) AS distinct_dates,
       CASE WHEN count(*) >= 6 THEN max(CASE WHEN rn = 3 THEN date END) END AS cutoff_date,
       (CASE WHEN count(*) >= 6 THEN sum(n) - sum(CASE WHEN rn <= 3 THEN n ELSE 0 END) ELSE 0 END)::BIGINT AS train_rows,
       (CASE WHEN count(*) >= 6 THEN sum(CASE WHEN rn <= 3 THEN n ELSE 0 END) ELSE 0 END)::BIGINT AS test_rows,
       sum(n)::BIGINT AS n_train
FROM (SELECT *, row_number() OVER (PARTITION BY account_id, platform ORDER BY date DESC) AS rn FROM pairdaily)
GROUP BY account_id, platform"""
SEG = "account_id, platform, sku, funnel_stage, campaign, platform_product_id"
CTE["spend"] = f"""
SELECT {SEG},
       CASE WHEN count(*) FILTER (WHERE f.date >= s.last_date - INTERVAL 6 DAY) > 0
            THEN {ES('CASE WHEN f.date >= s.last_date - INTERVAL 6 DAY THEN spend END')}
                 / count(*) FILTER (WHERE f.date >= s.last_date - INTERVAL 6 DAY)
            ELSE {ES('spend')} / count(*) END AS assumed_spend,
       count(*) FILTER (WHERE f.date >= s.last_date - INTERVAL 6 DAY)::BIGINT AS recent_rows
FROM feats f JOIN span s USING (account_id)
GROUP BY {SEG}"""
CTE["grid"] = f"""
SELECT {SEG}, CAST(s.last_date + h * INTERVAL 1 DAY AS DATE) AS date, assumed_spend AS spend,
       (isodow(CAST(s.last_date + h * INTERVAL 1 DAY AS DATE)) - 1)::INTEGER AS dow,
       datediff('day', s.first_date, CAST(s.last_date + h * INTERVAL 1 DAY AS DATE))::INTEGER AS t_index,
       CASE WHEN funnel_stage = 'retargeting' THEN 1 ELSE 0 END AS funnel
FROM spend JOIN span s USING (account_id), range(1, 8) t(h)"""
CTE["elasticity"] = """
SELECT account_id, platform, funnel_stage, n_used::BIGINT AS n_used,
       CASE WHEN n_used >= 5 AND sd >= 0.02 AND slope IS NOT NULL THEN least(greatest(slope, 0.55), 0.95) ELSE 0.85 END
         AS elasticity,
       coalesce(n_used >= 5 AND sd >= 0.02 AND slope IS NOT NULL, false) AS fitted
FROM (
  SELECT account_id, platform, funnel_stage,
         count(*) FILTER (WHERE spend > 0 AND revenue > 0) AS n_used,
         stddev_pop(CASE WHEN spend > 0 AND revenue > 0 THEN ln(spend) END) AS sd,
         regr_slope(CASE WHEN spend > 0 AND revenue > 0 THEN ln(revenue) END,
                    CASE WHEN spend > 0 AND revenue > 0 THEN ln(spend) END) AS slope
  FROM feats GROUP BY account_id, platform, funnel_stage)"""
CTE["rho"] = f"""
SELECT {SEG}, CASE WHEN {ES('spend')} <> 0 THEN {ES('revenue')} / {ES('spend')} ELSE 0.0 END AS rho
FROM feats GROUP BY {SEG}"""
CTE["raw"] = f"""
SELECT g.account_id, g.platform, g.sku, g.funnel_stage, g.campaign, g.platform_product_id, g.date,
       g.spend AS assumed_spend, g.dow,
       coalesce(r.rho, 0.0) * g.spend * CAST(97 + g.dow AS DOUBLE) / 100.0 AS raw_point
FROM grid g LEFT JOIN rho r
  ON g.account_id IS NOT DISTINCT FROM r.account_id AND g.platform IS NOT DISTINCT FROM r.platform
 AND g.sku IS NOT DISTINCT FROM r.sku AND g.funnel_stage IS NOT DISTINCT FROM r.funnel_stage
 AND g.campaign IS NOT DISTINCT FROM r.campaign AND g.platform_product_id IS NOT DISTINCT FROM r.platform_product_id"""
CTE["standin"] = f"""
SELECT {SEG}, date, assumed_spend, raw_point,
       raw_point * CASE WHEN dow = 0 THEN 1.02::DOUBLE ELSE 0.85::DOUBLE END AS raw_low,
       raw_point * CASE WHEN dow = 6 THEN 0.98::DOUBLE ELSE 1.15::DOUBLE END AS raw_high,
       raw_point * 1.07::DOUBLE AS raw_bump
FROM raw"""
CTE["band"] = f"""
SELECT {SEG}, date, assumed_spend,
       greatest(raw_point, 0.0) AS pred_revenue,
       greatest(least(raw_low, raw_point), 0.0) AS pred_low,
       greatest(raw_high, raw_point, 0.0) AS pred_high,
       greatest(raw_bump, 0.0) AS pred_revenue_bump
FROM standin"""
CTE["quality"] = f"""
SELECT s.account_id, s.platform, m.mape, s.n_train
FROM split s LEFT JOIN (
  SELECT f.account_id, f.platform,
         avg(abs((f.revenue - r.rho * f.spend) / f.revenue)) AS mape
  FROM feats f
  JOIN split s2 ON f.account_id = s2.account_id AND f.platform = s2.platform
  JOIN (
    SELECT f.account_id, f.platform,
           CASE WHEN {ES('CASE WHEN f.date < s.cutoff_date THEN f.spend END')} <> 0
                THEN {ES('CASE WHEN f.date < s.cutoff_date THEN f.revenue END')}
                     / {ES('CASE WHEN f.date < s.cutoff_date THEN f.spend END')} END AS rho
    FROM feats f JOIN split s ON f.account_id = s.account_id AND f.platform = s.platform
    GROUP BY f.account_id, f.platform
  ) r ON f.account_id = r.account_id AND f.platform = r.platform
  WHERE f.date >= s2.cutoff_date AND f.revenue > 0 AND r.rho IS NOT NULL
  GROUP BY f.account_id, f.platform
) m ON s.account_id = m.account_id AND s.platform = m.platform"""
CTE["confidence"] = f"""
SELECT account_id, platform,
       CASE WHEN mape IS NOT NULL THEN {R2('least(greatest(1.0 - mape, 0.0), 1.0)')} END AS confidence,
       CASE WHEN mape IS NULL THEN 'Unknown'
            WHEN least(greatest(1.0 - mape, 0.0), 1.0) >= 0.85 THEN 'High'
            WHEN least(greatest(1.0 - mape, 0.0), 1.0) >= 0.70 THEN 'Medium' ELSE 'Low' END AS confidence_label
FROM quality"""
CTE["channels"] = f"""
SELECT a.account_id, a.platform || ' ' || upper(substr(a.funnel_stage, 1, 1)) || substr(a.funnel_stage, 2) AS channel,
       a.platform, a.funnel_stage,
       {R2('a.S / 7.0')} AS current_spend, {R2('a.R / 7.0')} AS forecast_revenue,
       {R2('CASE WHEN a.S > 0 THEN a.R / a.S END')} AS forecast_roas,
       {R2('CASE WHEN a.S > 0 THEN greatest(0.0, coalesce(e.elasticity, 0.85) * a.R / a.S) END')} AS marginal_roas,
       {R2('coalesce(e.elasticity, 0.85)')} AS elasticity,
       c.confidence, coalesce(c.confidence_label, 'Unknown') AS confidence_label
FROM (SELECT account_id, platform, funnel_stage, {ES('assumed_spend')} AS S, {ES('pred_revenue')} AS R
      FROM band GROUP BY ALL) a
LEFT JOIN elasticity e USING (account_id, platform, funnel_stage)
LEFT JOIN confidence c USING (account_id, platform)"""
GUARD = """
SELECT a.account_id,
       coalesce(s.roas_floor, 4.0) AS roas_floor, coalesce(s.max_change_pct, 0.20) AS max_change_pct,
       coalesce(s.confidence_threshold, 0.60) AS confidence_threshold,
       coalesce(s.min_spend_pct, 0.10) AS min_spend_pct, coalesce(s.max_spend_mult, 3.0) AS max_spend_mult
FROM (SELECT DISTINCT account_id FROM channels) a LEFT JOIN account_settings s USING (account_id)"""
CTE["guard"] = GUARD


def _alloc_ctes(guard: str, keys: str) -> dict:
    """Allocator steps for portfolio ``keys`` over guardrail table ``guard``."""
    k_join = " AND ".join(f"x.{k} = y.{k}" for k in keys.split(", "))
    return {
        "ranked": f"""
SELECT g.*, c.channel, c.platform, c.funnel_stage, c.current_spend, c.forecast_revenue, c.marginal_roas,
       c.forecast_roas AS average_roas, c.confidence, c.confidence_label,
       row_number() OVER (PARTITION BY {", ".join("g." + k for k in keys.split(", "))}
                          ORDER BY c.marginal_roas DESC, c.channel ASC)::INTEGER AS rank,
       c.marginal_roas < g.roas_floor AS eligible_donor,
       (c.marginal_roas > g.roas_floor AND coalesce(c.confidence >= g.confidence_threshold, false))
         AS eligible_recipient
FROM channels c JOIN {guard} g ON c.account_id = g.account_id
WHERE c.marginal_roas IS NOT NULL AND c.current_spend IS NOT NULL""",
        "pair": f"""
SELECT {keys},
       min({{'m': marginal_roas, 'c': channel, 's': current_spend}}) FILTER (WHERE eligible_donor) AS d,
       max({{'m': marginal_roas, 'c': channel, 's': current_spend, 'conf': confidence, 'lab': confidence_label}})
         FILTER (WHERE eligible_recipient) AS r
FROM ranked GROUP BY {keys}""",
        "pair_flat": f"""
SELECT {keys}, d.c AS donor, d.m AS donor_marginal_roas, d.s AS donor_spend,
       r.c AS recipient, r.m AS recipient_marginal_roas, r.s AS recipient_spend,
       r.conf AS recipient_confidence, r.lab AS recipient_confidence_label
FROM pair""",
        "caps": f"""
SELECT x.*, y.max_change_pct * least(x.donor_spend, x.recipient_spend) AS cap_max_change,
       x.donor_spend * (1.0 - y.min_spend_pct) AS cap_donor_min_spend,
       y.max_spend_mult * x.recipient_spend - x.recipient_spend AS cap_recipient_max_spend
FROM pair_flat x JOIN {guard} y ON {k_join}
WHERE x.donor IS NOT NULL AND x.recipient IS NOT NULL AND x.donor <> x.recipient""",
        "bound": f"""
SELECT {keys}, cap_max_change, cap_donor_min_spend, cap_recipient_max_spend,
       CASE WHEN cap_max_change <= cap_donor_min_spend AND cap_max_change <= cap_recipient_max_spend THEN 'max_change'
            WHEN cap_donor_min_spend <= cap_recipient_max_spend THEN 'donor_min_spend'
            ELSE 'recipient_max_spend' END AS binding_constraint,
       greatest(0.0, least(cap_max_change, cap_donor_min_spend, cap_recipient_max_spend)) AS shift
FROM caps""",
        "impact": f"""
SELECT t.*, coalesce(m.gain, 0.0) AS gain,
       CASE WHEN t.total_spend > 0 THEN t.total_revenue / t.total_spend END AS blended_roas_before,
       CASE WHEN t.total_spend > 0 THEN (t.total_revenue + coalesce(m.gain, 0.0)) / t.total_spend END
         AS blended_roas_after
FROM (SELECT {keys}, {ES('current_spend')} AS total_spend, {ES('forecast_revenue')} AS total_revenue
      FROM ranked GROUP BY {keys}) t
LEFT JOIN (SELECT x.{keys.replace(', ', ', x.')},
                  (x.recipient_marginal_roas - x.donor_marginal_roas) * y.shift AS gain
           FROM pair_flat x JOIN bound y ON {k_join}) m USING ({keys})""",
        "rec": f"""
SELECT p.{keys.replace(', ', ', p.')},
       CASE WHEN b.shift IS NOT NULL THEN 'reallocate' ELSE 'no_change' END AS status,
       CASE WHEN b.shift IS NOT NULL THEN 'move' WHEN pf.donor IS NULL THEN 'no_donor'
            WHEN pf.recipient IS NULL THEN 'no_recipient' ELSE 'same_channel' END AS reason_code,
       CASE WHEN b.shift IS NOT NULL THEN pf.donor END AS donor,
       CASE WHEN b.shift IS NOT NULL THEN pf.recipient END AS recipient,
       CASE WHEN b.shift IS NOT NULL THEN pf.donor_marginal_roas END AS donor_marginal_roas,
       CASE WHEN b.shift IS NOT NULL THEN pf.recipient_marginal_roas END AS recipient_marginal_roas,
       CASE WHEN b.shift IS NOT NULL THEN {R2('b.shift')} ELSE 0.0 END AS budget_shift,
       CASE WHEN b.shift IS NOT NULL THEN {R2('i.gain')} ELSE 0.0 END AS expected_revenue_gain,
       {R2('i.blended_roas_before')} AS blended_roas_before,
       CASE WHEN b.shift IS NOT NULL THEN {R2('i.blended_roas_after')} ELSE {R2('i.blended_roas_before')} END
         AS blended_roas_after,
       CASE WHEN b.shift IS NOT NULL THEN pf.recipient_confidence_label END AS confidence,
       CASE WHEN b.shift IS NOT NULL THEN pf.recipient_confidence END AS confidence_score,
       CASE WHEN b.shift IS NOT NULL THEN b.binding_constraint END AS binding_constraint,
       coalesce({R2('i.total_spend')}, 0.0) AS total_spend,
       b.shift AS raw_shift
FROM (SELECT DISTINCT {keys} FROM {guard}) p
LEFT JOIN pair_flat pf USING ({keys}) LEFT JOIN bound b USING ({keys}) LEFT JOIN impact i USING ({keys})""",
    }


CTE.update(_alloc_ctes("guard", "account_id"))
CTE["alloc"] = f"""
SELECT r.account_id, r.channel, r.platform, r.funnel_stage, r.current_spend,
       CASE WHEN e.status = 'reallocate' AND r.channel = e.donor THEN {R2('r.current_spend - e.raw_shift')}
            WHEN e.status = 'reallocate' AND r.channel = e.recipient THEN {R2('r.current_spend + e.raw_shift')}
            ELSE r.current_spend END AS recommended_spend,
       CASE WHEN e.status = 'reallocate' AND r.channel = e.donor THEN {R2('-e.raw_shift')}
            WHEN e.status = 'reallocate' AND r.channel = e.recipient THEN {R2('e.raw_shift')}
            ELSE 0.0 END AS delta,
       r.marginal_roas, r.confidence
FROM ranked r LEFT JOIN rec e USING (account_id)"""
CTE["forecast_tl"] = f"""
SELECT account_id, date, {ES('assumed_spend')} AS spend, {ES('pred_revenue')} AS revenue,
       {ES('pred_low')} AS revenue_low, {ES('pred_high')} AS revenue_high, 'Forecast' AS type
FROM band GROUP BY account_id, date"""
CTE["trailing_rev"] = f"""
SELECT account_id, {ES('revenue')} AS trailing_revenue, count(*)::INTEGER AS days_used
FROM (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY date DESC) AS rn FROM history)
WHERE rn <= 7 GROUP BY account_id"""
CTE["unmatched"] = f"""
SELECT account_id, platform, platform_product_id, count(*) AS rows,
       coalesce({ES('spend')}, 0.0) AS spend, coalesce({ES('revenue')}, 0.0) AS revenue
FROM reconciled WHERE match_status = 'unmatched_no_crosswalk'
GROUP BY account_id, platform, platform_product_id"""
MEASURES = ("spend", "impressions", "clicks", "conversions", "revenue", "new_customers")
CTE["missing"] = f"""
SELECT account_id, column_name, missing_cells, total_imputed_cells, 'missing numeric values filled with 0' AS rule
FROM (
  SELECT account_id, {", ".join(f"count(*) FILTER (WHERE {m} IS NULL) AS {m}" for m in MEASURES)},
         {" + ".join(f"count(*) FILTER (WHERE {m} IS NULL)" for m in MEASURES)} AS total_imputed_cells
  FROM unfilled GROUP BY account_id
) UNPIVOT (missing_cells FOR column_name IN ({", ".join(MEASURES)}))
WHERE missing_cells > 0"""
CTE["coverage"] = """
SELECT account_id, platform, count(*) AS rows, count(DISTINCT date) AS days, min(date) AS first_date,
       max(date) AS last_date
FROM facts GROUP BY GROUPING SETS ((account_id, platform), (account_id))"""
CTE["reviews_j"] = """
SELECT q.*, e.status, e.donor, e.recipient, e.donor_marginal_roas, e.recipient_marginal_roas, e.budget_shift,
       e.blended_roas_before, e.total_spend, e.confidence AS rec_confidence, e.binding_constraint,
       e.account_id IS NOT NULL AS has_rec, coalesce(q.amount, e.budget_shift) AS a,
       CASE WHEN e.account_id IS NULL THEN 'no_recommendation'
            WHEN e.status <> 'reallocate' THEN 'nothing_to_review'
            WHEN coalesce(regexp_replace(q.comment, '^[ \\t\\n\\r\\x0b\\x0c]+|[ \\t\\n\\r\\x0b\\x0c]+$', '', 'g') = '', true)
              THEN 'blank_comment'
            WHEN coalesce(q.amount, e.budget_shift) < 0 OR coalesce(q.amount, e.budget_shift) > e.budget_shift
              THEN 'amount_out_of_range' END AS invalid_reason
FROM review_requests q LEFT JOIN rec e USING (account_id)"""
CTE["log"] = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id, log_seq ORDER BY timestamp) AS rn FROM decision_log
) WHERE rn = 1"""

# Dependencies of each CTE, so a statement includes only what it needs, in order.
_ORDER = [
    "meta_n", "google_n", "unfilled", "facts", "xwalk", "reconciled", "kept", "span", "feats", "history",
    "pairdaily", "split", "spend", "grid", "elasticity", "rho", "raw", "standin", "band", "quality",
    "confidence", "channels", "guard", "ranked", "pair", "pair_flat", "caps", "bound", "impact", "rec",
    "alloc", "forecast_tl", "trailing_rev", "unmatched", "missing", "coverage", "reviews_j", "log",
]


def _with(*needed: str) -> str:
    """WITH clause holding the named CTEs and everything before them in the chain."""
    last = max(_ORDER.index(n) for n in needed)
    parts = [f"{n} AS ({CTE[n]}\n)" for n in _ORDER[: last + 1]]
    return "WITH " + ",\n".join(parts) + "\n"


SEG_COLS = SEG

REFERENCE_SQL: dict[str, str] = {
    "normalize_meta_export": _with("meta_n") + "SELECT * FROM meta_n",
    "normalize_google_export": _with("google_n") + "SELECT * FROM google_n",
    "classify_funnel_stage": f"""
SELECT platform, campaign, {_funnel('campaign')} AS funnel_stage, count(*) AS rows FROM (
  SELECT 'Meta' AS platform, campaign_name AS campaign FROM meta_export
  UNION ALL SELECT 'Google', campaign FROM google_export) GROUP BY platform, campaign""",
    "unify_ad_exports": _with("facts") + "SELECT * FROM facts",
    "missing_value_report": _with("missing") + "SELECT * FROM missing",
    "quarantine_bad_export_rows": f"""
SELECT account_id, 'Meta' AS platform,
       CASE WHEN account_id IS NULL THEN 'null_account' WHEN date IS NULL THEN 'null_date' ELSE 'invalid_date' END
         AS reason, date AS raw_date, product_id, spend, export_ts
FROM meta_export WHERE account_id IS NULL OR {_day('date')} IS NULL
UNION ALL
SELECT account_id, 'Google', CASE WHEN account_id IS NULL THEN 'null_account' WHEN day IS NULL THEN 'null_date'
       ELSE 'invalid_date' END, day, item_id, cost, export_ts
FROM google_export WHERE account_id IS NULL OR {_day('day')} IS NULL""",
    "ingest_ad_exports": f"""
WITH k AS (
  SELECT account_id, {_day('date')} AS date, 'Meta' AS platform, campaign_name AS campaign, adset_name AS adset,
         {_funnel('campaign_name')} AS funnel_stage, product_id AS platform_product_id,
         coalesce(spend, 0.0) AS spend, coalesce(impressions, 0) AS impressions, coalesce(clicks, 0) AS clicks,
         coalesce(purchases, 0.0) AS conversions, coalesce(purchase_value, 0.0) AS revenue,
         coalesce(new_customers, 0) AS new_customers, export_ts
  FROM meta_export WHERE account_id IS NOT NULL AND {_day('date')} IS NOT NULL
  UNION ALL
  SELECT account_id, {_day('day')}, 'Google', campaign, ad_group, {_funnel('campaign')}, item_id,
         coalesce(cost, 0.0), coalesce(impr, 0), coalesce(clicks, 0), coalesce(conversions, 0.0),
         coalesce(conv_value, 0.0), coalesce(new_cust, 0), export_ts
  FROM google_export WHERE account_id IS NOT NULL AND {_day('day')} IS NOT NULL
)
SELECT account_id, date, platform, campaign, funnel_stage, platform_product_id, spend, impressions, clicks,
       conversions, revenue, new_customers, export_ts
FROM (SELECT *, row_number() OVER (
        PARTITION BY account_id, platform, date, campaign, adset, platform_product_id
        ORDER BY export_ts DESC, spend DESC, impressions DESC, clicks DESC, conversions DESC, revenue DESC,
                 new_customers DESC) AS rn FROM k)
WHERE rn = 1""",
    "build_crosswalk": _with("xwalk") + "SELECT * FROM xwalk",
    "reconcile_skus": _with("reconciled") + "SELECT * FROM reconciled",
    "unmatched_product_ids": _with("unmatched") + "SELECT * FROM unmatched",
    "reconciliation_report": _with("reconciled") + f"""
SELECT account_id, count(*) AS total_rows,
       count(*) FILTER (WHERE match_status = 'matched') AS matched_rows,
       count(*) FILTER (WHERE match_status = 'unmatched_no_crosswalk') AS unmatched_rows,
       count(DISTINCT sku) FILTER (WHERE match_status = 'matched') AS matched_skus,
       count(DISTINCT {{'p': platform, 'id': platform_product_id}}) FILTER (WHERE match_status = 'unmatched_no_crosswalk')
         AS unmatched_keys,
       coalesce({ES("CASE WHEN match_status = 'unmatched_no_crosswalk' THEN spend END")}, 0.0) AS unmatched_spend,
       100.0 * count(*) FILTER (WHERE match_status = 'matched') / greatest(count(*), 1) AS match_rate_pct
FROM reconciled GROUP BY account_id""",
    "crosswalk_conflicts": _with("xwalk") + f"""
SELECT x.account_id, x.platform, x.platform_product_id, x.crosswalk_rows, x.distinct_skus, x.skus,
       coalesce(f.fact_rows, 0)::BIGINT AS fact_rows,
       (x.crosswalk_rows - 1) * coalesce(f.fact_spend, 0.0) AS excess_spend
FROM (SELECT account_id, platform, platform_product_id, count(*) AS crosswalk_rows,
             count(DISTINCT sku) AS distinct_skus, list_sort(list_distinct(list(sku))) AS skus
      FROM xwalk GROUP BY ALL HAVING count(*) >= 2) x
LEFT JOIN (SELECT account_id, platform, platform_product_id, count(*) AS fact_rows, {ES('spend')} AS fact_spend
           FROM facts WHERE platform_product_id IS NOT NULL GROUP BY ALL) f
  USING (account_id, platform, platform_product_id)""",
    "matched_skus": _with("reconciled") + """
SELECT DISTINCT account_id, sku FROM reconciled WHERE match_status = 'matched' AND sku IS NOT NULL""",
    "source_coverage": _with("coverage") + "SELECT * FROM coverage",
    "data_quality_issues": _with("coverage") + """
SELECT a.account_id, coalesce(u.has_unmatched, false) AS has_unmatched, coalesce(m.has_imputed, false) AS has_imputed,
       coalesce(d.meta_days, 0) <> coalesce(d.google_days, 0) AS day_mismatch,
       (coalesce(u.has_unmatched, false)::INTEGER + coalesce(m.has_imputed, false)::INTEGER
        + (coalesce(d.meta_days, 0) <> coalesce(d.google_days, 0))::INTEGER) AS issues,
       (coalesce(u.has_unmatched, false)::INTEGER + coalesce(m.has_imputed, false)::INTEGER) AS overview_issues,
       coalesce(d.meta_days, 0)::BIGINT AS meta_days, coalesce(d.google_days, 0)::BIGINT AS google_days
FROM (SELECT DISTINCT account_id FROM facts) a
LEFT JOIN (SELECT DISTINCT account_id, true AS has_unmatched FROM reconciled
           WHERE match_status = 'unmatched_no_crosswalk') u USING (account_id)
LEFT JOIN (SELECT account_id, count(*) FILTER (WHERE spend IS NULL OR impressions IS NULL OR clicks IS NULL
             OR conversions IS NULL OR revenue IS NULL OR new_customers IS NULL) > 0 AS has_imputed
           FROM unfilled GROUP BY account_id) m USING (account_id)
LEFT JOIN (SELECT account_id, max(days) FILTER (WHERE platform = 'Meta') AS meta_days,
                  max(days) FILTER (WHERE platform = 'Google') AS google_days
           FROM coverage WHERE platform IS NOT NULL GROUP BY account_id) d USING (account_id)""",
    "prepare_features": _with("feats") + "SELECT * FROM feats",
    "history_timeline": _with("history") + "SELECT * FROM history",
    "trailing_revenue": _with("trailing_rev") + "SELECT * FROM trailing_rev",
    "holdout_split": _with("split") + "SELECT * FROM split",
    "assumed_spend": _with("spend") + "SELECT * FROM spend",
    "future_grid": _with("grid") + "SELECT * FROM grid",
    "spend_elasticity": _with("elasticity") + "SELECT * FROM elasticity",
    "channel_efficiency_kpis": _with("facts") + f"""
SELECT account_id, platform, funnel_stage, {ES('spend')} AS spend, {ES('revenue')} AS revenue,
       {ES('conversions')} AS conversions, sum(new_customers)::BIGINT AS new_customers,
       CASE WHEN {ES('spend')} > 0 THEN {ES('revenue')} / {ES('spend')} END AS roas,
       CASE WHEN sum(new_customers) > 0 THEN {ES('spend')} / sum(new_customers) END AS nc_cpa,
       CASE WHEN {ES('conversions')} > 0 THEN sum(new_customers) / {ES('conversions')} END AS new_customer_share
FROM facts GROUP BY account_id, platform, funnel_stage""",
    "rolling_channel_roas": _with("feats") + f"""
SELECT account_id, platform, funnel_stage, date, spend_7d, revenue_7d,
       CASE WHEN spend_7d > 0 THEN revenue_7d / spend_7d END AS roas_7d, days_7d
FROM (
  SELECT account_id, platform, funnel_stage, date,
         sum(spend) OVER w AS spend_7d, sum(revenue) OVER w AS revenue_7d, count(*) OVER w::INTEGER AS days_7d
  FROM (SELECT account_id, platform, funnel_stage, date, {ES('spend')} AS spend, {ES('revenue')} AS revenue
        FROM feats GROUP BY ALL)
  WINDOW w AS (PARTITION BY account_id, platform, funnel_stage ORDER BY date
               RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW))""",
    "history_rollup": _with("feats") + f"""
SELECT account_id, platform, sku, count(*) AS rows, {ES('spend')} AS spend, {ES('revenue')} AS revenue,
       CASE WHEN {ES('spend')} > 0 THEN {ES('revenue')} / {ES('spend')} END AS roas
FROM feats GROUP BY GROUPING SETS ((account_id, platform, sku), (account_id, platform), (account_id))""",
    "standin_forecast": _with("standin") + "SELECT * FROM standin",
    "order_forecast_band": _with("band") + "SELECT * FROM band",
    "standin_model_quality": _with("quality") + "SELECT * FROM quality",
    "forecast_confidence": _with("confidence") + "SELECT * FROM confidence",
    "platform_summary": _with("confidence") + f"""
SELECT a.account_id, a.platform, {R2('a.S / 7.0')} AS current_spend, {R2('a.R / 7.0')} AS forecast_revenue,
       {R2('CASE WHEN a.S > 0 THEN a.R / a.S END')} AS forecast_roas,
       c.confidence, coalesce(c.confidence_label, 'Unknown') AS confidence_label,
       {R2('CASE WHEN a.S > 0 THEN (a.B - a.R) / (0.10 * a.S) END')} AS marginal_roas
FROM (SELECT account_id, platform, {ES('assumed_spend')} AS S, {ES('pred_revenue')} AS R,
             {ES('pred_revenue_bump')} AS B FROM band GROUP BY ALL) a
LEFT JOIN confidence c USING (account_id, platform)""",
    "channel_summary": _with("channels") + "SELECT * FROM channels",
    "forecast_accuracy": _with("quality") + """
SELECT account_id, scope, mape, 1.0 - mape AS accuracy,
       CASE WHEN mape IS NULL THEN 'Unknown' WHEN mape < 0.15 THEN 'High' WHEN mape < 0.30 THEN 'Medium'
            ELSE 'Low' END AS accuracy_label
FROM (SELECT account_id, platform AS scope, mape FROM quality
      UNION ALL
      SELECT account_id, 'All', sum(mape * n_train) FILTER (WHERE mape IS NOT NULL)
                                / sum(n_train) FILTER (WHERE mape IS NOT NULL) FROM quality GROUP BY account_id)""",
    "forecast_timeline": _with("forecast_tl") + "SELECT * FROM forecast_tl",
    "combined_timeline": _with("forecast_tl") + """
SELECT u.account_id, u.date, u.revenue, u.type, l.last_history_date
FROM (SELECT account_id, date, revenue, type FROM history
      UNION ALL SELECT account_id, date, revenue, type FROM forecast_tl) u
LEFT JOIN (SELECT account_id, max(date) AS last_history_date FROM history GROUP BY account_id) l USING (account_id)""",
    "forecast_kpis": _with("trailing_rev") + f"""
SELECT f.account_id, f.horizon_revenue, f.horizon_spend,
       CASE WHEN f.horizon_spend > 0 THEN f.horizon_revenue / f.horizon_spend END AS horizon_roas,
       f.horizon_revenue - coalesce(t.trailing_revenue, 0.0) AS revenue_change
FROM (SELECT account_id, {ES('revenue')} AS horizon_revenue, {ES('spend')} AS horizon_spend
      FROM forecast_tl GROUP BY account_id) f
LEFT JOIN trailing_rev t USING (account_id)""",
    "forecast_detail": _with("forecast_tl") + """
SELECT account_id, date, round_even(spend, 0) + 0.0 AS forecast_spend, round_even(revenue, 0) + 0.0 AS forecast_revenue,
       round_even(revenue_low, 0) + 0.0 AS revenue_p10, round_even(revenue_high, 0) + 0.0 AS revenue_p90,
       CASE WHEN spend > 0 THEN round_even(revenue / spend * 100.0, 0) / 100.0 + 0.0 END AS roas
FROM forecast_tl""",
    "sku_forecast_timeline": _with("band") + f"""
SELECT account_id, sku, date, 'History' AS type, {ES('spend')} AS spend, {ES('revenue')} AS revenue,
       NULL::DOUBLE AS revenue_low, NULL::DOUBLE AS revenue_high
FROM feats GROUP BY account_id, sku, date
UNION ALL
SELECT account_id, sku, date, 'Forecast', {ES('assumed_spend')}, {ES('pred_revenue')}, {ES('pred_low')},
       {ES('pred_high')}
FROM band GROUP BY account_id, sku, date""",
    "rank_channels": _with("rec") + """
SELECT r.account_id, r.rank, r.channel, r.current_spend, r.marginal_roas, r.average_roas, r.confidence,
       r.confidence_label, r.eligible_donor, r.eligible_recipient,
       CASE WHEN e.status = 'reallocate' AND r.channel = e.donor THEN 'donor'
            WHEN e.status = 'reallocate' AND r.channel = e.recipient THEN 'recipient' END AS selected
FROM ranked r LEFT JOIN rec e USING (account_id)""",
    "select_transfer_pair": _with("pair_flat") + """
SELECT account_id, donor, donor_marginal_roas, donor_spend, recipient, recipient_marginal_roas, recipient_spend,
       recipient_confidence FROM pair_flat""",
    "bound_transfer": _with("bound") + "SELECT * FROM bound",
    "transfer_impact": _with("impact") + "SELECT * FROM impact",
    "recommend_reallocation": _with("rec") + "SELECT * EXCLUDE (raw_shift) FROM rec",
    "recommended_allocation": _with("alloc") + "SELECT * FROM alloc",
    "marginal_extremes": _with("channels") + """
SELECT account_id, 'highest' AS extreme, arg_min(channel, {'k': -marginal_roas, 'c': channel}) AS channel,
       max(marginal_roas) AS marginal_roas
FROM channels WHERE marginal_roas IS NOT NULL GROUP BY account_id
UNION ALL
SELECT account_id, 'lowest', arg_min(channel, {'k': marginal_roas, 'c': channel}), min(marginal_roas)
FROM channels WHERE marginal_roas IS NOT NULL GROUP BY account_id""",
    "flag_diminishing_returns": _with("guard") + """
SELECT c.account_id, c.channel, c.marginal_roas, g.roas_floor,
       CASE WHEN c.marginal_roas >= g.roas_floor THEN 'Headroom' ELSE 'Approaching Saturation' END AS status,
       c.marginal_roas < g.roas_floor AS saturated
FROM channels c JOIN guard g USING (account_id) WHERE c.marginal_roas IS NOT NULL""",
    "budget_movers": _with("alloc") + """
SELECT account_id, channel, CASE WHEN delta > 0 THEN 'increase' ELSE 'decrease' END AS direction,
       abs(delta) AS amount, current_spend, recommended_spend
FROM alloc WHERE abs(delta) > 0.000001""",
    "roas_comparison": _with("channels") + """
SELECT account_id, channel, 'average' AS kind, forecast_roas AS roas FROM channels
UNION ALL SELECT account_id, channel, 'marginal', marginal_roas FROM channels""",
    "allocation_comparison": _with("alloc") + """
SELECT account_id, channel, 'current' AS kind, current_spend AS spend FROM alloc
UNION ALL SELECT account_id, channel, 'recommended', recommended_spend FROM alloc""",
    "portfolio_kpis": _with("rec") + f"""
SELECT c.account_id, c.total_daily_spend, c.rev * 7.0 AS horizon_revenue,
       CASE WHEN c.total_daily_spend > 0 THEN c.rev / c.total_daily_spend END AS blended_roas,
       coalesce(e.expected_revenue_gain, 0.0) AS expected_gain
FROM (SELECT account_id, {ES('current_spend')} AS total_daily_spend, {ES('forecast_revenue')} AS rev
      FROM channels GROUP BY account_id) c
LEFT JOIN rec e USING (account_id)""",
    "invalid_reviews": _with("reviews_j") + """
SELECT log_seq, account_id, invalid_reason AS reason, amount FROM reviews_j WHERE invalid_reason IS NOT NULL""",
    "apply_reviews": _with("reviews_j") + f"""
SELECT log_seq, account_id,
       CASE WHEN NOT approve THEN 'rejected' WHEN abs(a - budget_shift) > 0.000001 THEN 'modified_approved'
            ELSE 'approved' END AS action,
       {R2('a')} AS approved_shift, abs(a - budget_shift) > 0.000001 AS modified,
       {R2('(recipient_marginal_roas - donor_marginal_roas) * a')} AS expected_revenue_gain,
       {R2('CASE WHEN total_spend <> 0 THEN blended_roas_before + (recipient_marginal_roas - donor_marginal_roas) * a / total_spend ELSE blended_roas_before END')}
         AS blended_roas_after,
       regexp_replace(comment, '^[ \\t\\n\\r\\x0b\\x0c]+|[ \\t\\n\\r\\x0b\\x0c]+$', '', 'g') AS note
FROM reviews_j WHERE invalid_reason IS NULL""",
    "read_decision_log": _with("log") + "SELECT * FROM log",
    "decision_history": _with("log") + """
SELECT account_id, log_seq, timestamp, approver, donor, recipient, optimizer_shift, budget_shift,
       CASE WHEN action = 'rejected' THEN 0.0 ELSE budget_shift END AS effective_shift,
       CASE action WHEN 'approved' THEN '✅ Approved' WHEN 'rejected' THEN '❌ Rejected'
                   WHEN 'modified_approved' THEN '✏️ Modified then Approved' ELSE action END AS decision_label,
       note, count(*) OVER (PARTITION BY account_id) AS decisions
FROM log""",
}

# The scenario allocator: the same steps with (account, scenario) portfolios.
_SCN = dict(CTE)
_SCN["sguard"] = """
SELECT a.account_id, g.scenario_id,
       coalesce(g.roas_floor, s.roas_floor, 4.0) AS roas_floor,
       coalesce(g.max_change_pct, s.max_change_pct, 0.20) AS max_change_pct,
       coalesce(g.confidence_threshold, s.confidence_threshold, 0.60) AS confidence_threshold,
       coalesce(g.min_spend_pct, s.min_spend_pct, 0.10) AS min_spend_pct,
       coalesce(g.max_spend_mult, s.max_spend_mult, 3.0) AS max_spend_mult
FROM (SELECT DISTINCT account_id FROM channels) a LEFT JOIN account_settings s USING (account_id)
CROSS JOIN scenario_grid g"""
_scn_steps = _alloc_ctes("sguard", "account_id, scenario_id")
_scn_order = _ORDER[: _ORDER.index("channels") + 1] + ["sguard", "ranked", "pair", "pair_flat", "caps", "bound", "impact", "rec"]
_scn_defs = {**_SCN, **_scn_steps}
REFERENCE_SQL["constraint_scenarios"] = (
    "WITH " + ",\n".join(f"{n} AS ({_scn_defs[n]}\n)" for n in _scn_order) + """
SELECT account_id, scenario_id, status, reason_code, donor, recipient, budget_shift, expected_revenue_gain,
       blended_roas_before, blended_roas_after, binding_constraint FROM rec"""
)


def _audit_rows(table: str, platform: str, day: str, campaign: str, adset: str, pid: str) -> str:
    return f"""
SELECT account_id, '{platform}' AS platform, {_day(day)} AS date, {campaign} AS campaign, {adset} AS adset,
       {pid} AS pid, export_ts, {table} AS whole_row
FROM {table} WHERE account_id IS NOT NULL AND {_day(day)} IS NOT NULL"""


REFERENCE_SQL["export_duplicate_audit"] = f"""
WITH v AS ({_audit_rows('meta_export', 'Meta', 'date', 'campaign_name', 'adset_name', 'product_id')}
  UNION ALL {_audit_rows('google_export', 'Google', 'day', 'campaign', 'ad_group', 'item_id')}),
k AS (SELECT account_id, platform, date, campaign, adset, pid, count(DISTINCT export_ts) AS pulls
      FROM v GROUP BY ALL)
SELECT a.account_id, a.platform, a.rows, a.repeated_rows, k2.keys, k2.restated_keys, a.late_rows, a.max_lag_days
FROM (SELECT account_id, platform, count(*) AS rows,
             (count(*) - count(DISTINCT whole_row))::BIGINT AS repeated_rows,
             count(*) FILTER (WHERE epoch(export_ts) - epoch(date) > 172800)::BIGINT AS late_rows,
             max(datediff('day', date, CAST(timezone('UTC', export_ts) AS DATE)))::INTEGER AS max_lag_days
      FROM v GROUP BY account_id, platform) a
JOIN (SELECT account_id, platform, count(*) AS keys, count(*) FILTER (WHERE pulls >= 2) AS restated_keys
      FROM k GROUP BY account_id, platform) k2 USING (account_id, platform)"""


def _json_num(key: str) -> str:
    return f"CASE WHEN json_valid(l.constraints) THEN TRY_CAST(json_extract(l.constraints, '$.{key}') AS DOUBLE) END"


REFERENCE_SQL["decision_status"] = _with("rec", "log") + f"""
SELECT r.account_id,
       CASE WHEN r.status = 'no_change' THEN 'nothing_to_review'
            WHEN l.log_seq IS NOT NULL AND coalesce(
                 l.donor = r.donor AND l.recipient = r.recipient AND l.optimizer_shift = r.budget_shift
                 AND {_json_num('roas_floor')} = g.roas_floor AND {_json_num('max_change_pct')} = g.max_change_pct
                 AND {_json_num('confidence_threshold')} = g.confidence_threshold, false)
            THEN 'frozen' ELSE 'open' END AS status,
       l.log_seq AS latest_log_seq
FROM rec r
LEFT JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY log_seq DESC) AS rn FROM log)
           WHERE rn = 1) l USING (account_id)
LEFT JOIN guard g USING (account_id)"""

_CURVE_BASE = """
SELECT account_id, channel, current_spend AS c, forecast_revenue AS R, marginal_roas AS m,
       CASE WHEN forecast_roas > 0 THEN least(greatest(marginal_roas / forecast_roas, 0.35), 0.98) ELSE 0.85 END AS b
FROM channels
WHERE current_spend > 0 AND forecast_revenue IS NOT NULL AND marginal_roas IS NOT NULL"""

REFERENCE_SQL["response_curves"] = (
    "WITH RECURSIVE "
    + _with("channels")[len("WITH "):].rstrip()
    + f""",
base AS ({_CURVE_BASE}
),
bis AS (
  SELECT account_id, channel, b, 0 AS i, 0.0001::DOUBLE AS lo, 60.0::DOUBLE AS hi FROM base WHERE b < 0.97
  UNION ALL
  SELECT account_id, channel, b, i + 1,
         CASE WHEN exp((lo + hi) / 2.0) - 1.0 - ((lo + hi) / 2.0) / b > 0 THEN lo ELSE (lo + hi) / 2.0 END,
         CASE WHEN exp((lo + hi) / 2.0) - 1.0 - ((lo + hi) / 2.0) / b > 0 THEN (lo + hi) / 2.0 ELSE hi END
  FROM bis WHERE i < 80
),
roots AS (SELECT account_id, channel, (lo + hi) / 2.0 AS x FROM bis WHERE i = 80)
SELECT p.account_id, p.channel, k::INTEGER AS point_index,
       0.2 * p.c + k * (1.6 * p.c) / 99.0 AS spend,
       CASE WHEN p.b >= 0.97 THEN greatest(0.0, p.R + p.m * ((0.2 * p.c + k * (1.6 * p.c) / 99.0) - p.c))
            ELSE p.R * (1.0 - exp(-r.x * (0.2 * p.c + k * (1.6 * p.c) / 99.0) / p.c)) / (1.0 - exp(-r.x)) END AS revenue
FROM base p LEFT JOIN roots r USING (account_id, channel), range(0, 100) t(k)"""
)
