"""Prepare a training corpus from the table ``documents``, in stages.

Each stage takes the session, the documents its predecessor kept, and the folder of tables; it
returns documents with the same columns. ``run`` writes every stage's result as Parquet into the
shared scratch folder and reads it again for the next, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from rfmstore.llm.contamination import drop_contaminated
from rfmstore.llm.jobs import toxicity_model
from rfmstore.llm.mixing import mix_sources
from rfmstore.llm.near_duplicates import near_duplicates
from rfmstore.llm.personal_data import redact_personal_data, train_field
from rfmstore.llm.toxicity import drop_toxic
from rfmstore.session import scratch_path
from rfmstore.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below 0.7."""
    return drop_toxic(docs, toxicity_model(docs, read_table(spark, tables_dir, "labels")), 0.7)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    others = near_duplicates(docs).where("not kept").select(F.col("doc_id").alias("other_id")).distinct()
    return docs.join(others, F.col("doc_id") == F.col("other_id"), "left_anti")


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no item of the table ``benchmark``."""
    return drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def without_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind; n_chars follows the text."""
    clean = redact_personal_data(docs, train_field(docs))
    if "n_chars" not in docs.columns:
        return clean
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return clean.withColumn("n_chars", F.when(F.col("n_chars").isNotNull(), length))


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sources mixed in proportion to the square root of their size, in random order."""
    return mix_sources(docs, by="source", exponent=0.5)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark),
    ("personal_data", without_personal_data),
    ("mixing", mixed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the finished corpus."""
    docs = read_table(spark, tables_dir, "documents")
    folder = scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
