"""The training-data operators applied to the whole tables of a folder.

Each function takes a session and a folder that holds ``documents.parquet``,
``pages.parquet`` and so on, and returns a lazy result with the columns that reports and
checks need.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.cover_tree import near_vectors
from spendlens.llm.decontaminate import find_leaks
from spendlens.llm.language_id import identify_languages
from spendlens.llm.lexical_search import rank_documents
from spendlens.llm.mixing import mix_sources
from spendlens.llm.ngram_join import jaccard_groups
from spendlens.llm.pair_index import decode_ids, encode_texts
from spendlens.llm.pii import BASE_KINDS, find_personal_data
from spendlens.llm.quality import score_quality, train
from spendlens.llm.substring_dedup import remove_repeats
from spendlens.llm.token_files import read_token_files, write_token_files
from spendlens.llm.warc import read_records, write_archives

#: Documents with a lower quality score are rejected.
GOOD_ENOUGH = 0.3


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words left in each document once windows of 35 words that occur elsewhere are gone."""
    return remove_repeats(table(spark, base_dir, "documents"), width=35).drop("kept_text")


def near_copy_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose sets of 4-word shingles have a Jaccard similarity of 0.85 or more."""
    return jaccard_groups(table(spark, base_dir, "documents"), width=4, percent=85)


def held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept from training: a fixed part of all ids."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of each document, learned from two thirds of those with a known one."""
    docs = table(spark, base_dir, "documents")
    found = identify_languages(docs, docs.where(~held_out(3, 1)))
    return found.select("doc_id", held_out(3, 1).alias("held_out"), "lang_pred", "score", "confident")


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page written to WARC archives and read back."""
    folder, index = write_archives(table(spark, base_dir, "pages"))
    return read_records(folder, index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and places of personal data in each document."""
    found = find_personal_data(table(spark, base_dir, "documents"))
    base = F.filter("spans", lambda s: s["base"])
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = F.transform(base, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(places(base), 256).alias("base_sha256"), places(F.col("spans")).alias("spans"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a mix of all sources with weights 1, 2, 3 in turn takes of each document."""
    mixed = mix_sources(table(spark, base_dir, "documents"), weights=(1, 2, 3), most=3)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold an item of the benchmark, and which item."""
    return find_leaks(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of each document, learned from four fifths of the labels."""
    docs = table(spark, base_dir, "documents")
    model = train(docs, table(spark, base_dir, "labels").where(~held_out(5, 0)))
    score = score_quality(docs, model)
    return score.select(
        "doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= GOOD_ENOUGH).cast("int").alias("predicted")
    )


def embedding_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.98 or more."""
    return near_vectors(table(spark, base_dir, "embeddings"), cosine=0.98)


def tokenizer_file() -> str:
    """The 50k byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def stored_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document tokenized, written to compressed files and read back."""
    folder, index = write_token_files(table(spark, base_dir, "documents"), tokenizer_file(), end_id=0)
    return read_token_files(folder, index)


def best_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 documents that answer each benchmark item best, by shared terms."""
    return rank_documents(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"), top=20)


def encoded_and_decoded(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of each document's token ids and of the text that they decode to."""
    coded = decode_ids(encode_texts(table(spark, base_dir, "documents"), tokenizer_file()), tokenizer_file())
    return coded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256")
    )
