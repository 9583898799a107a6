"""Prepare a document corpus for training, stage by stage.

``run`` applies the stages of ``STAGES`` to the documents of a data folder. Each
stage works on all that the one before it kept, is written as Parquet and read
again. Columns beyond doc_id and text are carried along.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.llm import bpe, decontamination, jaccard_join, jobs, secret_scan, toxicity
from tripflow.plans.context import new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    model = jobs.fitted_toxicity(docs, jobs.read(spark, data_dir, "labels"))
    return docs.where(toxicity.toxicity(docs["text"], model) < jobs.TOXIC_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies, that of the smallest id, and one of each repeated row.

    Rows without an id are kept.
    """
    groups = jaccard_join.similar_documents(docs)
    others = groups.where("doc_id <> component_id").select("doc_id").distinct()
    copies = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy("doc_id")
    return (docs.join(others, "doc_id", "left_anti").select(*docs.columns)
            .withColumn("_copy", F.row_number().over(copies))
            .where("_copy = 1 or doc_id is null").drop("_copy"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a benchmark item."""
    leaks = decontamination.benchmark_matches(docs, jobs.read(spark, data_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with credentials replaced by a mark; n_chars follows the new text."""
    clean = docs.withColumn("text", F.when(docs["text"].isNotNull(), secret_scan.redactor()(docs["text"])))
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, with the text they decode to."""
    coded = bpe.encode_decode(docs["text"], jobs.tokenizer_file("word_bpe_49k.json"))
    return docs.select("doc_id", coded.alias("coded")).select("doc_id", "coded.*")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("bpe", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The result of all stages over the documents of ``data_dir``."""
    folder = new_work_dir(spark, "corpus")
    docs = jobs.read(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
