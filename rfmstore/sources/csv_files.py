"""Reading raw export files (CSV text on disk) into raw invoice lines.

The shop's exports are ISO-8859-1 CSV with a header row.  Spark's CSV reader
splits the files across tasks; every field is read as text and typed here, so
that the usual missing-value tokens (``NA``, empty) become null and the time
text is kept for ``clean_transactions`` to parse.  Quoted fields may hold
commas and doubled quotes.  Fields spanning several lines need ``multi_line``,
which reads each file in one task, so it is off by default.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rfmstore.schemas import RAW_LINE_COLUMNS

# Export header names, in the shop's order, and the raw column each one fills.
EXPORT_COLUMNS = (
    ("Invoice", "invoice"),
    ("StockCode", "stock_code"),
    ("Description", "description"),
    ("Quantity", "quantity"),
    ("InvoiceDate", "invoice_date"),
    ("Price", "price"),
    ("Customer ID", "customer_id"),
    ("Country", "country"),
)

# Text read as a missing value in any field.
MISSING_VALUE_TOKENS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null", "None")


def _missing(text: F.Column) -> F.Column:
    return text.isNull() | text.isin(*MISSING_VALUE_TOKENS)


def read_export_csv(
    spark: SparkSession, path: str, multi_line: bool = False, encoding: str = "ISO-8859-1"
) -> DataFrame:
    """Raw invoice lines from export CSV files under ``path`` (a file, folder or glob).

    Header names are matched ignoring case, so a file with a lower-case header
    reads the same; every file must list the columns in the shop's order.  Quantities and prices that are not numbers become null
    (and are then dropped by cleaning); customer numbers likewise.
    """
    schema = T.StructType([T.StructField(name, T.StringType()) for name, _ in EXPORT_COLUMNS])
    raw = (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("encoding", encoding)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
        .option("multiLine", multi_line)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    text = {column: F.col(f"`{name}`") for name, column in EXPORT_COLUMNS}

    def number(column: str, kind: str) -> F.Column:
        return F.when(~_missing(text[column]), F.trim(text[column]).try_cast(kind))

    def plain(column: str) -> F.Column:
        return F.when(~_missing(text[column]), text[column])

    return raw.select(
        plain("invoice").alias("invoice"),
        plain("stock_code").alias("stock_code"),
        plain("description").alias("description"),
        number("quantity", "long").alias("quantity"),
        plain("invoice_date").alias("invoice_date"),
        number("price", "double").alias("price"),
        number("customer_id", "double").alias("customer_id"),
        plain("country").alias("country"),
    ).select(*RAW_LINE_COLUMNS)
