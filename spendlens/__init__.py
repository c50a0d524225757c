"""spendlens: ad-spend analytics on Spark.

Unifies ad-platform exports into one fact table, resolves product IDs against
a SKU catalog, reports data-quality problems, forecasts revenue with an
uncertainty band, estimates each channel's return on the next dollar,
recommends budget-neutral reallocations under guardrails, explains them and
keeps an audit trail of review decisions -- for many advertiser accounts in
one job.  Every operator is a lazy DataFrame -> DataFrame function keyed by
``account_id``.
"""

__version__ = "0.1.0"
