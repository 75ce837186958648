"""From raw documents to token ids: five stages, each written before the next reads it.

Every stage takes the documents that the one before it kept and returns the
columns of ``documents``; the last one returns ids.

The first stage numbers the rows in the order of their ids, those without one
first. Later stages decide by this number, ``row_no``, so that rows without an
id or with a shared one are documents of their own. A given column of that name
is replaced; all others pass through.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tubehouse.llm.byte_pairs import encode_documents, read_ranks
from tubehouse.llm.language_profiles import UNKNOWN, identify_languages, learn_profiles
from tubehouse.llm.latent_leaks import find_leaks
from tubehouse.llm.repeated_bytes import drop_repeats
from tubehouse.llm.shingle_join import shingle_components
from tubehouse.llm.tables import read_table
from tubehouse.session import fresh_dir


def number_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with ``row_no``, which grows with ``doc_id``. It is fixed once the rows are written."""
    given = docs.withColumn("row_no", F.monotonically_increasing_id())  # spreads rows with one id over tasks
    return given.orderBy("doc_id", "row_no").withColumn("row_no", F.monotonically_increasing_id())


def by_row(docs: DataFrame) -> DataFrame:
    """``docs`` as ``(doc_id, text, row)``: the row's number, its text, and all its other columns, whatever their names."""
    return docs.select(F.col("row_no").alias("doc_id"), "text", F.struct(*(c for c in docs.columns if c not in ("row_no", "text"))).alias("row"))


def given_columns(columns: list[str]) -> list[Column]:
    """Undoes ``by_row``: ``columns`` as they were, ``text`` as it is now."""
    now = {"row_no": F.col("doc_id").alias("row_no"), "text": F.col("text")}
    return [now.get(c, F.col("row")[c].alias(c)) for c in columns]


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; ``lang`` becomes the predicted one. Rows get their numbers.

    Where no document has a language, none can be told apart and all stay.
    """
    profiles, numbered = learn_profiles(docs), number_rows(docs)
    columns = [c for c in docs.columns if c != "row_no"] + ["row_no"]
    if not profiles:
        return numbered.select(columns)
    found = identify_languages(by_row(numbered), profiles, carry=True).where(F.col("lang_pred") != UNKNOWN)
    return found.select(*given_columns(columns), "lang_pred").withColumn("lang", F.col("lang_pred")).select(columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies; texts without words stay."""
    copies = shingle_components(by_row(docs)).where("doc_id <> component_id").select(F.col("doc_id").alias("row_no"))
    return docs.join(copies, "row_no", "left_anti").select(docs.columns)


def drop_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the long strings that an earlier one has; those left without text go."""
    whole = F.replace(F.make_valid_utf8(F.col("data").cast("string")), F.lit("\ufffd"), F.lit(""))  # a cut can leave part of a character
    kept = drop_repeats(by_row(docs), carry=True).withColumn("text", whole).where("n_removed = 0 OR trim(text) <> ''")
    return kept.select(given_columns(docs.columns)).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = find_leaks(by_row(docs), read_table(spark, sf_dir, "benchmark")).select(F.col("doc_id").alias("row_no")).distinct()
    return docs.join(leaks, "row_no", "left_anti").select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``(doc_id, n_tokens, ids, text)`` of every document, its text decoded from the ids."""
    return encode_documents(docs, read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))


STAGES = [
    ("language identification", keep_known_languages),
    ("n-gram Jaccard join", keep_one_of_near_copies),
    ("suffix-array deduplication", drop_repeated_strings),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn over the documents of a folder; returns what the last one wrote."""
    docs, target = read_table(spark, sf_dir, "documents"), fresh_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{target}/{k}")
        docs = spark.read.parquet(f"{target}/{k}")
    return docs
