"""Lossless export of the listing history to daily CSV files.

The files follow RFC 4180. Nulls are written as empty fields and empty strings as `""`, as warehouse
loaders expect, so no string is reserved as a null marker.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.sources.schemas import DAILY_HISTORY, to_ddl
from shelfwatch.sources.sinks import TIMESTAMP_FORMAT_OPTIONS, rebalance_by_day

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    # This would otherwise default to NUL, causing NUL characters to be dropped from quoted strings.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    **TIMESTAMP_FORMAT_OPTIONS,
}

# Multiline CSV files are not splittable, so keep each file small enough for a single task.
_ROWS_PER_FILE = 500_000


def export_history(history: DataFrame, folder: str) -> None:
    """Write CSV partitioned by `scrape_date`, with `shop` as JSON. Overwrites affected partitions."""
    serialized = history.withColumn(
        "shop", F.to_json("shop", {"ignoreNullFields": "false"})
    )
    writer = rebalance_by_day(serialized.select(*DAILY_HISTORY)).write.options(
        partitionOverwriteMode="dynamic",
        maxRecordsPerFile=_ROWS_PER_FILE,
        **_CSV_OPTIONS,
    )
    writer.partitionBy("scrape_date").mode("overwrite").csv(folder)


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read an export using the history schema, failing on malformed CSV records."""
    # Spark reads both quoted and unquoted empty fields as null unless `nullValue` is set to a
    # sentinel that never occurs in the data.
    reader = spark.read.schema(to_ddl({**DAILY_HISTORY, "shop": "string"})).options(
        multiLine="true", mode="FAILFAST", nullValue=uuid.uuid4().hex, **_CSV_OPTIONS
    )
    return reader.csv(folder).withColumn(
        "shop", F.from_json("shop", DAILY_HISTORY["shop"])
    )


def compute_control_totals(history: DataFrame) -> DataFrame:
    """Compute daily control totals to detect mishandled nulls or truncated strings in an export."""
    return history.groupBy("scrape_date").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.isnull("price")).alias("null_prices"),
        F.count_if(F.col("price") == "").alias("empty_prices"),
        F.count_if(F.isnull("shop")).alias("null_shops"),
        F.count_distinct("shop.city").alias("cities"),
        F.zeroifnull(F.sum(F.octet_length("listing_name"))).alias("name_bytes"),
    )
