"""The corpus operators applied to a folder of tables; each job is ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from rfmstore.llm.contamination import find_benchmark_items
from rfmstore.llm.lexical_search import search
from rfmstore.llm.licences import find_licences
from rfmstore.llm.mixing import mix_sources
from rfmstore.llm.near_duplicates import near_duplicates
from rfmstore.llm.passages import drop_repeated_passages
from rfmstore.llm.personal_data import KINDS, find_personal_data, train_field
from rfmstore.llm.substrings import drop_repeated_substrings
from rfmstore.llm.token_counts import count_tokens
from rfmstore.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from rfmstore.llm.vectors import nearest_vectors, whole_number_vectors
from rfmstore.llm.warc import base32, page_records, read_warc, write_warc
from rfmstore.session import scratch_path
from rfmstore.sources.tables import read_table


def repeated_substrings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without 50-byte strings of earlier documents."""
    found = drop_repeated_substrings(read_table(spark, tables_dir, "documents"), length=50)
    return found.select(
        "doc_id", "n_bytes", "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without 20-word passages that occur earlier."""
    found = drop_repeated_passages(read_table(spark, tables_dir, "documents"), length=20)
    return found.select(
        "doc_id", "n_words", "n_removed",
        F.sha2(F.encode("kept", "UTF-8"), 256).alias("kept_sha256"),
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five embeddings nearest to every fiftieth one."""
    vectors = whole_number_vectors(read_table(spark, tables_dir, "embeddings"), scale=256)
    return nearest_vectors(vectors, "vec_id % 50 = 0", k=5)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that a document holds."""
    return find_benchmark_items(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents with large sources thinned out and small ones repeated, in random order."""
    return mix_sources(read_table(spark, tables_dir, "documents"), by="source", exponent=0.5)


def is_held_out(doc_id: str = "doc_id"):
    """A third of all documents, whose labels are kept for judging the toxicity scores."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model that has not seen the held-out labels."""
    return train_toxicity(docs, labels.where(~is_held_out()))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity score, and whether it counts as toxic."""
    docs = read_table(spark, tables_dir, "documents")
    scores = score_toxicity(docs, toxicity_model(docs, read_table(spark, tables_dir, "labels")))
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their four-word shingles."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), words=4, percent=80)


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much personal data of each kind every document holds, and where."""
    docs = read_table(spark, tables_dir, "documents")
    found = find_personal_data(docs, train_field(docs))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["base"] & (s["kind"] == kind)))
    joined = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
    return found.select(
        "doc_id", *[count(kind).cast("long").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(F.encode(joined(F.filter("spans", lambda s: s["base"])), "UTF-8"), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as WARC archives into the shared scratch folder and read them back."""
    path = scratch_path(spark, "pages-warc")
    write_warc(page_records(read_table(spark, tables_dir, "pages")), path)
    records = read_warc(spark, path).withColumn("sha1", F.sha1("payload"))
    stored = F.col("record_type") == "response"
    page = lambda column: F.regexp_extract(column, "^<urn:page:(-?[0-9]*)>$", 1).try_cast("long")
    return records.select(
        page("record_id").alias("page_id"),
        F.when(stored, F.octet_length("payload").cast("long")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(stored, base32("sha1")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"))


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence notices of every document."""
    return find_licences(read_table(spark, tables_dir, "documents"))


def token_counts(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 4,096 tokens."""
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counts = count_tokens(read_table(spark, tables_dir, "documents"), model_path)
    return counts.withColumn("over_limit", F.col("n_tokens") > 4096)


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty documents that rank highest for every benchmark item."""
    return search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), k=20)
