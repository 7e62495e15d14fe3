"""Per-customer state kept between runs, merged with new lines instead of rebuilt.

The state is exactly the base aggregate of a full build (``customer_base``),
split into parts that merge without the raw lines:

* algebraic parts (line counts, exact decimal sums and sums of squares,
  minima and maxima), merged by summing / min / max per customer;
* the distinct invoice, product and country keys per customer, as
  (customer, kind, value) rows that are counted when the state is read.

Each batch appends its own parts and keys, so what it writes follows its size and
not the number of customers.  Every ``MERGE_EVERY`` batches both tables are summed
up, which bounds what a read has to merge.
Scores rank the whole customer base, so after a merge every customer is
rescored with ``features_from_base``; the result equals a full rebuild.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rfmstore.functions import exact_money, exact_money_squared, is_weekend
from rfmstore.operators.aggregates import BASE_COLUMNS, latest_purchase, rfm_view
from rfmstore.operators.features import FeatureViews, features_from_base
from rfmstore.session import cut_lineage
from rfmstore.sources.batch_tables import read_merged, write_batch_partition, write_version

MONEY = T.DecimalType(38, 0)

MERGE_EVERY = 20

PART_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("lines", T.LongType()),
        T.StructField("revenue_total", MONEY),
        T.StructField("revenue_sq_total", MONEY),
        T.StructField("revenue_max", T.DoubleType()),
        T.StructField("first_ts", T.TimestampNTZType()),
        T.StructField("last_ts", T.TimestampNTZType()),
        T.StructField("total_items", T.LongType()),
        T.StructField("price_total", MONEY),
        T.StructField("price_lines", T.LongType()),
        T.StructField("weekend_lines", T.LongType()),
    ]
)

PAIR_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

DISTINCT_KINDS = {"invoice": "invoices", "stock_code": "unique_products", "country": "unique_countries"}


def algebraic_parts(clean: DataFrame) -> DataFrame:
    """Per-customer mergeable parts of a batch of clean lines."""
    return clean.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(exact_money("revenue")).cast(MONEY).alias("revenue_total"),
        F.sum(exact_money_squared("revenue")).cast(MONEY).alias("revenue_sq_total"),
        F.max("revenue").alias("revenue_max"),
        F.min("invoice_ts").alias("first_ts"),
        F.max("invoice_ts").alias("last_ts"),
        F.sum("quantity").alias("total_items"),
        F.sum(exact_money("price")).cast(MONEY).alias("price_total"),
        F.count("price").alias("price_lines"),
        F.count_if(is_weekend("invoice_ts")).alias("weekend_lines"),
    )


def merge_algebraic(parts: DataFrame) -> DataFrame:
    return parts.groupBy("customer_id").agg(
        F.sum("lines").alias("lines"),
        F.sum("revenue_total").cast(MONEY).alias("revenue_total"),
        F.sum("revenue_sq_total").cast(MONEY).alias("revenue_sq_total"),
        F.max("revenue_max").alias("revenue_max"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("total_items").alias("total_items"),
        F.sum("price_total").cast(MONEY).alias("price_total"),
        F.sum("price_lines").alias("price_lines"),
        F.sum("weekend_lines").alias("weekend_lines"),
    )


def distinct_pairs(clean: DataFrame) -> DataFrame:
    """The batch's distinct (customer, kind, value) keys behind the distinct counts."""
    entries = F.array(
        *[
            F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("value"))
            for kind in DISTINCT_KINDS
        ]
    )
    return (
        clean.select("customer_id", F.inline(entries))
        .where(F.col("value").isNotNull())
        .distinct()
    )


class CustomerState:
    """Per-customer parts and distinct keys of all batches, under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.parts_path = f"{root.rstrip('/')}/parts"
        self.pairs_path = f"{root.rstrip('/')}/pairs"

    def parts(self, before: int | None = None) -> DataFrame:
        return merge_algebraic(read_merged(self.spark, self.parts_path, PART_SCHEMA, before))

    def pairs(self, before: int | None = None) -> DataFrame:
        return read_merged(self.spark, self.pairs_path, PAIR_SCHEMA, before).distinct()

    def base(self) -> DataFrame:
        """The base aggregate over all batches; no rows before the first one."""
        kinds = [F.count_if(F.col("kind") == kind).alias(name) for kind, name in DISTINCT_KINDS.items()]
        counts = self.pairs().groupBy("customer_id").agg(*kinds)
        joined = self.parts().join(counts, "customer_id", "left")
        return joined.fillna(0, list(DISTINCT_KINDS.values())).select(*BASE_COLUMNS)

    def apply(self, clean: DataFrame, batch_id: int) -> None:
        """Add one batch of clean lines; replaying the same batch id gives the same state."""
        clean = clean.select("customer_id", *DISTINCT_KINDS, "invoice_ts", "quantity", "price", "revenue").persist()
        write_batch_partition(distinct_pairs(clean), self.pairs_path, batch_id)
        write_batch_partition(algebraic_parts(clean), self.parts_path, batch_id)
        clean.unpersist()
        if batch_id % MERGE_EVERY == MERGE_EVERY - 1:
            write_version(self.pairs(batch_id), f"{self.pairs_path}-merged", batch_id)
            write_version(self.parts(batch_id), f"{self.parts_path}-merged", batch_id)

    def features(self) -> FeatureViews:
        """All customers rescored from the current state."""
        return features_from_base(self.base())

    def rfm(self) -> DataFrame:
        """The RFM view of the current state at the latest purchase seen."""
        base = cut_lineage(self.base())
        return rfm_view(base, latest_purchase(base))
