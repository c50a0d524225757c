"""Suggest catalog SKUs for product IDs the crosswalk cannot resolve.

Exact matching misses IDs that differ only in case, padding or separators
(``G-2001`` vs ``g2001``, a trailing blank) and feed IDs that embed the
catalog's product number.  Candidates are generated by joining on blocking
tokens rather than comparing every pair in an account:

* ``normalized_id`` -- the ID lower-cased with everything but letters and
  digits removed, against each catalog ID and the SKU itself;
* ``shared_number`` -- a run of at least four digits that occurs in exactly
  one catalog entry of the account (a run shared by several entries, such as
  a feed prefix, identifies nothing and is not used);
* ``product_name`` -- a word, or two words in a row, of the ID that occurs in the
  product name of exactly one catalog entry of the account.

Each candidate is scored by the Jaccard similarity of the character
trigrams of the two normalized strings (1.0 for a normalized match).  Candidates that
score below ``least`` are not suggested.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions import strip_ws
from spendlens.operators.identity import UNMATCHED

def _norm(c):
    return F.lower(F.regexp_replace(c, r"[^0-9A-Za-z]", ""))


def _trigrams(c):
    return F.array_distinct(
        F.transform(F.sequence(F.lit(1), F.greatest(F.length(c) - 2, F.lit(1))), lambda i: F.substring(c, i, 3))
    )


def _tokens(c):
    return F.array_distinct(F.regexp_extract_all(c, F.lit(r"(\d{4,})"), 1))


def _words(c):
    """Lower-case words of at least two characters, and each two that follow one another."""
    words = F.filter(F.split(F.lower(c), r"[^\p{L}\p{N}]+"), lambda w: F.length(w) > 1)
    pairs = F.zip_with(words, F.slice(words, 2, 1 << 20), lambda a, b: F.concat_ws(" ", a, b))
    # The last word has no successor and comes out alone, as it is among the words already.
    return F.array_distinct(F.concat(words, pairs))


def _named_once(entries: DataFrame) -> DataFrame:
    """Entries by ``tok``, where only one SKU of the account has it."""
    once = entries.groupBy("account_id", "tok").agg(F.countDistinct("sku").alias("n")).where("n = 1")
    return entries.join(once.select("account_id", "tok"), ["account_id", "tok"])


def suggest_crosswalk_matches(
    reconciled: DataFrame, catalog: DataFrame, crosswalk: DataFrame, least: float = 0.3
) -> DataFrame:
    """Ranked candidate SKUs for each product ID that has no exact match in the catalog."""
    unmatched = (
        reconciled.where((F.col("match_status") == UNMATCHED) & F.col("platform_product_id").isNotNull())
        .groupBy("account_id", "platform", "platform_product_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("spend").alias("spend"))
        .select("*", _norm(F.col("platform_product_id")).alias("nid"))
    )
    # Catalog aliases: every crosswalk ID (any platform) and the SKU itself.
    aliases = crosswalk.select("account_id", "sku", "product_name", F.col("platform_product_id").alias("alias")).unionByName(
        catalog.select("account_id", "sku", "product_name", strip_ws(F.col("sku")).alias("alias"))
    ).where(F.col("sku").isNotNull()).select("*", _norm(F.col("alias")).alias("nalias")).where(F.col("nalias") != "")

    exact = unmatched.join(
        aliases.select("account_id", "nalias", "sku", "product_name"),
        (unmatched.account_id == aliases.account_id) & (unmatched.nid == aliases.nalias),
    ).select(
        unmatched.account_id, "platform", "platform_product_id", "rows", "spend", "nid", "sku", "product_name",
        F.col("nalias"), F.lit("normalized_id").alias("match_basis"),
    )

    numbers = aliases.select("account_id", "sku", "product_name", "nalias", F.explode(_tokens(F.col("alias"))).alias("tok"))
    names = catalog.where("sku is not null and product_name is not null").select(
        "account_id", "sku", "product_name", _norm(F.col("product_name")).alias("nalias"),
        F.explode(_words(F.col("product_name"))).alias("tok"),
    )

    def sharing(entries: DataFrame, tokens, basis: str) -> DataFrame:
        wanted = unmatched.select("*", F.explode(tokens(F.col("platform_product_id"))).alias("tok"))
        return wanted.join(_named_once(entries), ["account_id", "tok"]).select(
            "account_id", "platform", "platform_product_id", "rows", "spend", "nid", "sku", "product_name", "nalias",
            F.lit(basis).alias("match_basis"),
        )

    cands = exact.unionByName(sharing(numbers, _tokens, "shared_number")).unionByName(sharing(names, _words, "product_name"))
    a, b = _trigrams(F.col("nid")), _trigrams(F.col("nalias"))
    jac = F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))
    scored = cands.select(
        "*", F.when(F.col("nid") == F.col("nalias"), F.lit(1.0)).otherwise(jac).alias("score")
    )
    best = scored.groupBy("account_id", "platform", "platform_product_id", "sku").agg(
        F.max(F.struct("score", "match_basis", "product_name", "rows", "spend")).alias("b")
    )
    w = Window.partitionBy("account_id", "platform", "platform_product_id").orderBy(
        F.col("b.score").desc(), F.col("sku")
    )
    return best.where(F.col("b.score") >= least).select(
        "account_id", "platform", "platform_product_id",
        F.col("sku").alias("suggested_sku"),
        F.col("b.product_name").alias("product_name"),
        F.col("b.match_basis").alias("match_basis"),
        F.col("b.score").alias("score"),
        F.row_number().over(w).cast("int").alias("rank"),
        F.col("b.rows").alias("unmatched_rows"),
        F.col("b.spend").alias("unmatched_spend"),
    )
