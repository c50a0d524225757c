"""Turn a table of documents into token files for training.

Each stage takes all that the one before it kept: documents of poor quality go,
one document of each group of near copies stays, documents that hold benchmark items
go, sources are mixed to their weights, and the rest is tokenized and stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendlens.llm.decontaminate import find_leaks
from spendlens.llm.mixing import take_mix
from spendlens.llm.ngram_join import jaccard_groups
from spendlens.llm.quality import keep_good, train
from spendlens.llm.queries import GOOD_ENOUGH, table, tokenizer_file
from spendlens.llm.store import new_folder
from spendlens.llm.token_files import read_token_files, write_token_files


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    return keep_good(docs, train(docs, table(spark, sf_dir, "labels")), GOOD_ENOUGH)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with a Jaccard similarity of 0.8 or more on 5-word shingles."""
    groups = jaccard_groups(docs, width=5, percent=80)
    return docs.join(groups.where("component_id = doc_id").select("doc_id"), "doc_id", "left_semi")


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    leaks = find_leaks(docs, table(spark, sf_dir, "benchmark"))
    return docs.join(leaks.select("doc_id"), "doc_id", "left_anti")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sources at weights 1, 2, 3 in turn; documents of small sources may come up to three times."""
    return take_mix(docs, weights=(1, 2, 3), most=3)


def store_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token files' documents: id, position in the whole sequence, length and checksum."""
    return read_token_files(*write_token_files(docs, tokenizer_file()))


STAGES = [
    ("quality", drop_poor),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_leaks),
    ("mixing", mix),
    ("tokens", store_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, storing what each returns."""
    docs = table(spark, sf_dir, "documents")
    folder = new_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
