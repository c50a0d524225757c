"""Revenue models per (account, platform): fitting, scoring and backtest.

Spark groups the training rows by (account, platform) and hands each group to
one Python task (``applyInPandas``), where :mod:`spendlens.operators.boosting`
fits the point model and the 10% and 90% quantile models.  The fitted trees
come back as a small model table; the future grid is then scored in chunks of
bounded size, each chunk cogrouped with a copy of its group's model rows.

Rows are first merged in Spark into weighted cells of nearly equal spend and
revenue on the same day and funnel.  A cell keeps its revenue to about one
percent, so the spread that the quantile models learn survives.  A group with
more than ``MAX_CELLS`` such cells gets wider ones, just wide enough, so that
what one task fits doesn't grow with the account; every row still counts.
"""

from __future__ import annotations

import io
import math
import os
import uuid
import zipfile

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlens.operators import boosting
from spendlens.operators.features import SEGMENT
from spendlens.sources import fs

PAIR = ("account_id", "platform")
FEATURES = ("spend", "dow", "t_index", "funnel")
QUANTILES = (0.1, 0.9)
SPEND_PROBE = 1.10
# Grid rows scored per task, at most (about).
MAX_SCORE_ROWS = 500_000
# Rows that one task merges or sorts, at most (about).
TASK_ROWS = 500_000
# Relative width of the spend and revenue buckets of a training cell.
BUCKET_WIDTH = 0.01
# Cells that one fit takes, at most (about), and how often their width may double for that.
MAX_CELLS = 100_000
DOUBLINGS = 7

_shipped: set[int] = set()


def ship_package(spark: SparkSession, folder: str) -> None:
    """Make the package importable on every executor's Python workers (once per context).

    The package is zipped in memory and written through Hadoop's FileSystem
    into ``folder`` (shared storage on a cluster), then added with
    ``addPyFile``.  A cluster that already has the package installed gains
    nothing but loses nothing either.
    """
    sc = spark.sparkContext
    if id(sc) in _shipped:
        return
    pkg_dir = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    target = f"{folder.rstrip('/')}/spendlens-{uuid.uuid4().hex[:12]}.zip"
    fsys, path = fs._fs(spark, target)
    out = fsys.create(path)
    out.write(bytearray(buf.getvalue()))
    out.close()
    sc.addPyFile(target)
    _shipped.add(id(sc))


def _bucket(amount: str):
    """Amounts of one sign within ``BUCKET_WIDTH`` of each other share a bucket; zero has its own."""
    size = F.floor(F.ln(F.abs(F.nullif(F.col(amount), F.lit(0.0)))) / F.lit(np.log1p(BUCKET_WIDTH)))
    return F.struct(F.signum(amount).alias("sign"), size.alias("size"))


def _wide_bucket(bucket: str):
    """The bucket that takes in ``widths`` neighbouring ones."""
    return F.struct(f"{bucket}.sign", F.floor(F.col(f"{bucket}.size") / F.col("widths")))


def _mean(amount: str):
    """Mean to a millionth, the same in whatever order the rows come."""
    return F.avg(F.col(amount).cast("decimal(28,6)")).cast("double").alias(amount)


def _measured(features: DataFrame) -> DataFrame:
    """What the models read of each feature row: their four inputs and the revenue."""
    return features.select(*PAIR, *[F.col(c).cast("double").alias(c) for c in (*FEATURES, "revenue")])


def _shares(rows: DataFrame) -> int:
    """In how many parts ``rows`` must be cut so that none has more than about ``TASK_ROWS``."""
    return math.ceil(rows.count() / TASK_ROWS)


def _merged(rows: DataFrame, shares: int, *keys: str) -> GroupedData:
    """Group rows by ``keys`` in at least ``shares`` tasks.

    Nearly every row has keys of its own, so merging rows before they are dealt out
    would save little and hold all that a task reads in memory.
    """
    n = max(rows.sparkSession.sparkContext.defaultParallelism, shares)
    return rows.withColumn("deal", F.xxhash64(*keys)).repartition(n, "deal").groupBy("deal", *keys)


def _wider_cells(rows: DataFrame) -> DataFrame:
    """The groups with more than ``MAX_CELLS`` cells, and how many times wider theirs must be."""
    steps = [2**k for k in range(DOUBLINGS + 1)]
    # A group has no more cells than rows, so only those with many rows are looked at.
    large = rows.groupBy(*PAIR).agg(F.count("*").alias("n")).where(F.col("n") > MAX_CELLS)
    tried = rows.join(F.broadcast(large), list(PAIR), "left_semi").withColumn("widths", F.explode(F.array(*map(F.lit, steps))))
    cell = F.xxhash64("dow", "t_index", "funnel", _wide_bucket("b"), _wide_bucket("r"))
    counts = tried.groupBy(*PAIR, "widths").agg(F.approx_count_distinct(cell).alias("n"))
    fitting = F.coalesce(F.min(F.when(F.col("n") <= MAX_CELLS, F.col("widths"))), F.lit(steps[-1]))
    return counts.groupBy(*PAIR).agg(fitting.alias("widths")).where("widths > 1")


def training_rows(features: DataFrame, shares: int | None = None) -> DataFrame:
    """Weighted cells to train on: rows that differ by about a percent in spend and revenue are one, in large groups by more.

    ``shares`` tells in how many parts the rows are merged; without it they are counted first.
    """
    rows = _measured(features).select("*", _bucket("spend").alias("b"), _bucket("revenue").alias("r"))
    # Few groups are that large, however many there are.
    rows = rows.join(F.broadcast(_wider_cells(rows)), list(PAIR), "left").withColumn("widths", F.coalesce("widths", F.lit(1)))
    rows = rows.withColumns({"b": _wide_bucket("b"), "r": _wide_bucket("r")})
    cells = _merged(rows, shares or _shares(features), *PAIR, "dow", "t_index", "funnel", "b", "r").agg(
        _mean("spend"), _mean("revenue"), F.count(F.lit(1)).cast("double").alias("w")
    )
    return cells.select(*PAIR, *FEATURES, "revenue", "w")


def _sorted(pdf: pd.DataFrame) -> pd.DataFrame:
    return pdf.sort_values([*FEATURES, "revenue", "w"], kind="mergesort").reset_index(drop=True)


RAW_FORECAST_SCHEMA = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("platform", T.StringType()),
        T.StructField("sku", T.StringType()),
        T.StructField("funnel_stage", T.StringType()),
        T.StructField("campaign", T.StringType()),
        T.StructField("platform_product_id", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("assumed_spend", T.DoubleType()),
        T.StructField("raw_point", T.DoubleType()),
        T.StructField("raw_low", T.DoubleType()),
        T.StructField("raw_high", T.DoubleType()),
        T.StructField("raw_bump", T.DoubleType()),
    ]
)


def _ensemble(row) -> boosting.Ensemble:
    trees = list(row["trees"])
    return boosting.Ensemble(
        init=float(row["init"]),
        learning_rate=float(row["learning_rate"]),
        feature=np.array([list(t["feature"]) for t in trees], dtype=np.int64),
        threshold=np.array([list(t["threshold"]) for t in trees], dtype=np.float64),
        value=np.array([list(t["value"]) for t in trees], dtype=np.float64),
        train_loss=np.array([row["first_loss"], row["final_loss"]]),
    )


def _score_chunk(grid: pd.DataFrame, fitted: pd.DataFrame) -> pd.DataFrame:
    cols = [f.name for f in RAW_FORECAST_SCHEMA.fields]
    if grid.empty or fitted.empty:
        return pd.DataFrame({c: pd.Series(dtype="object") for c in cols})
    by_name = {r["model"]: _ensemble(r) for _, r in fitted.iterrows()}
    Xg = grid[list(FEATURES)].to_numpy(float)
    Xb = Xg.copy()
    Xb[:, 0] = Xb[:, 0] * SPEND_PROBE
    out = grid[[*SEGMENT, "date"]].copy()
    out["assumed_spend"] = grid["spend"].astype(float)
    out["raw_point"] = by_name["point"].predict(Xg)
    out["raw_low"] = by_name["p10"].predict(Xg)
    out["raw_high"] = by_name["p90"].predict(Xg)
    out["raw_bump"] = by_name["point"].predict(Xb)
    return out[cols]


def score_grid(grid: DataFrame, fitted: DataFrame, max_chunk_rows: int = MAX_SCORE_ROWS) -> DataFrame:
    """Raw point, P10, P90 and +10% spend predictions for every future-grid row.

    Grid rows of one (account, platform) are cut into chunks of at most
    about ``max_chunk_rows`` by a hash of the segment, and the group's three
    fitted models (a few kilobytes) are copied to each chunk, so scoring
    never puts an unbounded group into one task.
    """
    rows = grid.select(*SEGMENT, "date", *FEATURES)
    return _with_models(rows, SEGMENT, fitted, max_chunk_rows).applyInPandas(_score_chunk, schema=RAW_FORECAST_SCHEMA)


def _with_models(
    rows: DataFrame, spread_by: tuple[str, ...], fitted: DataFrame, max_chunk_rows: int = MAX_SCORE_ROWS, shares: int | None = None
):
    """Group rows with the models of their account and platform, a large group in several chunks."""
    sizes = rows.groupBy(*PAIR).agg(
        F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) / F.lit(max_chunk_rows))).cast("int").alias("chunks")
    )
    chunk = F.pmod(F.xxhash64(*spread_by), F.col("chunks")).cast("int")
    r = _fresh(rows.join(sizes, list(PAIR)).withColumn("chunk", chunk).drop("chunks"))
    copies = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    m = _fresh(fitted.join(sizes, list(PAIR)).withColumn("chunk", copies).drop("chunks"))
    keys, shares = (*PAIR, "chunk"), shares or _shares(rows)
    return _spread_groups(r, shares, *keys).groupBy(*keys).cogroup(_spread_groups(m, shares, *keys).groupBy(*keys))


def raw_forecast(features: DataFrame, grid: DataFrame) -> DataFrame:
    """Fit the three models per (account, platform) once, then score the future grid."""
    return score_grid(grid, fit_models(features))


def _spread_groups(df: DataFrame, shares: int, *keys: str) -> DataFrame:
    """Hash-partition on the group keys into as many partitions as shuffles use, or ``shares`` if that is more.

    Training and scoring rows are few bytes but much CPU per group; left to
    itself, adaptive execution would coalesce them into one or two
    partitions and run every group's fit serially in one Python worker.  An
    explicit repartition keeps the groups spread over all cores, and the
    grouping that follows reuses this partitioning without another shuffle.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n = max(n, df.sparkSession.sparkContext.defaultParallelism, shares)
    return df.repartition(n, *keys)


def _fresh(df: DataFrame) -> DataFrame:
    """Re-alias every column so two sides from one lineage keep distinct attributes."""
    return df.select(*[F.col(c).alias(c) for c in df.columns])


def backtest_mape(features: DataFrame, split: DataFrame) -> DataFrame:
    """Refit the point model on the days before each cutoff and score every held-out row (MAPE)."""
    dated = features.join(split.where(F.col("cutoff_date").isNotNull()).select(*PAIR, "cutoff_date"), list(PAIR))
    fitted = fit_models(dated.where("date < cutoff_date"), names=("point",)).withColumn("version", F.lit(0).cast("long"))
    errors = holdout_errors(dated.where("date >= cutoff_date"), fitted)
    return split.select(*PAIR, "n_train").join(errors, list(PAIR), "left").select(*PAIR, "mape", "n_train")


TREE = T.StructType(
    [
        T.StructField("feature", T.ArrayType(T.IntegerType())),
        T.StructField("threshold", T.ArrayType(T.DoubleType())),
        T.StructField("value", T.ArrayType(T.DoubleType())),
    ]
)

MODEL_SCHEMA = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("platform", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("loss", T.StringType()),
        T.StructField("alpha", T.DoubleType()),
        T.StructField("train_rows", T.LongType()),
        T.StructField("n_trees", T.IntegerType()),
        T.StructField("learning_rate", T.DoubleType()),
        T.StructField("init", T.DoubleType()),
        T.StructField("first_loss", T.DoubleType()),
        T.StructField("final_loss", T.DoubleType()),
        T.StructField("baseline_loss", T.DoubleType()),
        T.StructField("share_below", T.DoubleType()),
        T.StructField("trees", T.ArrayType(TREE)),
    ]
)


#: Loss and quantile of each model.
MODELS = {"point": ("squared_error", None), "p10": ("quantile", 0.1), "p90": ("quantile", 0.9)}


def _model_row(pdf: pd.DataFrame) -> pd.DataFrame:
    acct, plat, name = (pdf[c].iloc[0] for c in (*PAIR, "model"))
    loss, alpha = MODELS[name]
    pdf = _sorted(pdf)
    X, y, w = pdf[list(FEATURES)].to_numpy(float), pdf["revenue"].to_numpy(float), pdf["w"].to_numpy(float)
    m = boosting.fit(X, y, w, loss=loss, alpha=alpha if alpha is not None else 0.5)
    if loss == "quantile":
        r = y - boosting.weighted_quantile(y, w, alpha)
        baseline = float(np.average(np.where(r > 0, alpha * r, (alpha - 1.0) * r), weights=w))
    else:
        baseline = float(np.average((y - np.average(y, weights=w)) ** 2, weights=w))
    row = {
        "account_id": int(acct),
        "platform": plat,
        "model": name,
        "loss": loss,
        "alpha": alpha,
        "train_rows": int(w.sum()),
        "n_trees": int(m.feature.shape[0]),
        "learning_rate": float(m.learning_rate),
        "init": float(m.init),
        "first_loss": float(m.train_loss[0]),
        "final_loss": float(m.train_loss[-1]),
        "baseline_loss": baseline,
        "share_below": float(np.average((y <= m.train_pred).astype(float), weights=w)),
        "trees": [
            {
                "feature": [int(v) for v in m.feature[t]],
                "threshold": [float(v) for v in m.threshold[t]],
                "value": [float(v) for v in m.value[t]],
            }
            for t in range(m.feature.shape[0])
        ],
    }
    return pd.DataFrame([row])


def fit_models(features: DataFrame, names: tuple[str, ...] = tuple(MODELS)) -> DataFrame:
    """One row per (account, platform, model) with its trees and fit statistics; each model is a task of its own."""
    shares = _shares(features)
    rows = training_rows(features, shares).withColumn("model", F.explode(F.array(*map(F.lit, names))))
    keys = (*PAIR, "model")
    return _spread_groups(rows, shares * len(names), *keys).groupBy(*keys).applyInPandas(_model_row, schema=MODEL_SCHEMA)


def _errors(rows: pd.DataFrame, fitted: pd.DataFrame) -> pd.DataFrame:
    """Each model's summed absolute percentage error over the rows, and how many they are."""
    out = fitted[[*PAIR, "version"]].copy()
    if rows.empty or fitted.empty:
        return out.iloc[:0].assign(total=pd.Series(dtype=float), n=pd.Series(dtype=float))
    X, y, w = rows[list(FEATURES)].to_numpy(float), rows["revenue"].to_numpy(float), rows["w"].to_numpy(float)
    out["total"] = [float(np.sum(w * np.abs((y - _ensemble(r).predict(X)) / y))) for _, r in fitted.iterrows()]
    out["n"] = w.sum()
    return out


def holdout_errors(features: DataFrame, fitted: DataFrame) -> DataFrame:
    """Mean absolute percentage error of each fitted model ``version`` on the rows of ``features`` with revenue."""
    inputs, shares = (*PAIR, *FEATURES, "revenue"), _shares(features)
    rows = _measured(features).where("revenue > 0")
    rows = _merged(rows, shares, *inputs).agg(F.count("*").cast("double").alias("w")).drop("deal")
    sums = _with_models(rows, inputs, fitted, shares=shares).applyInPandas(
        _errors, schema="account_id long, platform string, version long, total double, n double"
    )
    return sums.groupBy(*PAIR, "version").agg((F.sum("total") / F.sum("n")).alias("mape"))
