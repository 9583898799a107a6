"""The text operators applied to whole tables of a data folder.

Each job takes (spark, data_dir). Tokenizer files are read from the folder that
the environment variable ``TOKENIZER_DIR`` names, on the driver and on executors.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import bpe, decontamination, html_text, jaccard_join, language_model, lexical_search, personal_data
from tripflow.llm import secret_scan, token_counts, token_files
from tripflow.llm import toxicity as toxic_text
from tripflow.llm import vector_links
from tripflow.plans.context import new_work_dir

TOXIC_SCORE = 0.7
END_ID = 2


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def count_kind(spans: str, kind: str | int) -> Column:
    """How many spans of an array column are of one kind."""
    return F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long")


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page, with its length in characters."""
    pages = read(spark, data_dir, "pages")
    return (pages.select("page_id", "url", html_text.extract_text(pages["html"]).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def documents_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the fixed patterns' spans, and all spans."""
    found = personal_data.personal_data(read(spark, data_dir, "documents"))
    counts = [count_kind("base", k).alias(f"n_{kind}") for k, kind in enumerate(personal_data.PATTERNS)]
    return found.select("doc_id", *counts, sha256(personal_data.span_text(F.col("base"))).alias("base_sha256"),
                        personal_data.span_text(F.col("spans")).alias("spans"))


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate embeddings of one label: links, component, and which vector of a component to keep."""
    return vector_links.vector_links(read(spark, data_dir, "embeddings"), least=0.98)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles have a Jaccard similarity of 0.85 or more."""
    return jaccard_join.similar_documents(read(spark, data_dir, "documents"), jaccard_join.Similarity(words=4, percent=85))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, quoted or with other numbers, names or units."""
    return decontamination.benchmark_matches(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of unigram tokens of every document."""
    docs = read(spark, data_dir, "documents")
    return docs.select("doc_id", token_counts.count_tokens(docs["text"], tokenizer_file("piece_bpe_32k.model")).alias("n_tokens"))


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and return place, length and checksum of each, read from the files."""
    folder = new_work_dir(spark, "token-files")
    token_files.write_token_files(read(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), folder, END_ID)
    return token_files.read_token_files(spark, folder)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts by kind, a digest of the base rules' spans, and all spans."""
    docs = read(spark, data_dir, "documents")
    found = docs.select("doc_id", secret_scan.secret_spans(docs["text"]).alias("found"))
    kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    base = F.filter("found", lambda x: x["kind"].isin(kinds))
    counts = [count_kind("found", kind).alias(f"n_{kind}") for kind in kinds]

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    return found.select("doc_id", *counts, sha256(joined(base)).alias("base_sha256"), joined(F.col("found")).alias("spans"))


def is_held_out(doc_id: Column) -> Column:
    """True for the third of the documents whose labels are kept for testing."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def fitted_toxicity(docs: DataFrame, labels: DataFrame) -> toxic_text.ToxicityModel:
    """The toxicity model of the labelled documents that are not held out."""
    return toxic_text.fit_toxicity(docs, labels.where(~is_held_out(labels["doc_id"])))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document by a model that has not seen the labels of the held-out ones."""
    docs = read(spark, data_dir, "documents")
    model = fitted_toxicity(docs, read(spark, data_dir, "labels"))
    return (docs.select("doc_id", is_held_out(docs["doc_id"]).alias("held_out"), toxic_text.toxicity(docs["text"], model).alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int")))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded: number of tokens and digests of the ids and the decoded text."""
    docs = read(spark, data_dir, "documents")
    coded = docs.select("doc_id", bpe.encode_decode(docs["text"], tokenizer_file("word_bpe_49k.json")).alias("coded"))
    return coded.select("doc_id", "coded.n_tokens", sha256(F.col("coded.ids")).alias("ids_sha256"),
                        sha256(F.col("coded.decoded")).alias("decoded_sha256"))


def benchmark_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best by its terms."""
    return lexical_search.ranked_documents(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"), k=50)


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every document by a language model that learns from six documents in seven."""
    docs = read(spark, data_dir, "documents")

    def is_held_out(doc_id: str) -> Column:
        return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 7 == 2, F.lit(False))

    scored = language_model.score_texts(docs, language_model.fit_language_model(docs.where(~is_held_out("doc_id"))))
    return scored.select("doc_id", is_held_out("doc_id").alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
