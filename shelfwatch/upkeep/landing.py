"""Ingest the collector's daily JSON Lines folders into a response table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.days import utc_day
from shelfwatch.operators.batches import split_rejects
from shelfwatch.sources import sinks
from shelfwatch.sources.folder_table import FolderTable
from shelfwatch.sources.outputs import Outputs
from shelfwatch.sources.responses import ResponseFormat
from shelfwatch.sources.schemas import INPUT_TABLES, to_ddl
from shelfwatch.sources.storage import checkpoint

BAD_LINES_SCHEMA = {
    "file": "string",
    "line": "string",
    "reason": "string",
    "run_date": "date",
}


def ingest_landed_files(
    landing_path: str, response_format: ResponseFormat, outputs: Outputs
) -> tuple[DataFrame, DataFrame]:
    """Load `<landing_path>/run_date=<day>/*` and return the stored responses and quarantined lines.

    Each line holds one response with `run_at`, its request keys and `body`. The body is not
    validated here. Reloading a day's folder overwrites that partition in both tables. The output
    folder can then be used as the input folder for other jobs.
    """
    table = f"{response_format.table}.parquet"
    quarantine_table = f"{response_format.table}_bad_lines"
    schema = INPUT_TABLES[response_format.table]
    raw_df = checkpoint(
        outputs.spark.read.schema(
            f"{to_ddl(schema)}, damaged_line string, run_date date"
        )
        .options(columnNameOfCorruptRecord="damaged_line", timeZone="UTC")
        .json(landing_path)
        .withColumn("file", F.col("_metadata.file_path"))
    )
    null_checks = {
        f"missing_{name}": F.isnull(name) for name in ("run_at", *response_format.keys)
    }
    is_wrong_partition = ~utc_day("run_at").eqNullSafe(F.col("run_date"))
    valid_df, rejected_df = split_rejects(
        raw_df,
        {
            "unreadable": F.isnotnull("damaged_line"),
            **null_checks,
            "wrong_folder": is_wrong_partition,
        },
    )
    line = F.coalesce(
        "damaged_line", F.to_json(F.struct(*schema), sinks.TIMESTAMP_FORMAT_OPTIONS)
    )
    quarantine_df = rejected_df.withColumn("line", line).select(*BAD_LINES_SCHEMA)
    days = FolderTable(outputs.spark, landing_path).days()
    sinks.replace_days(quarantine_df, outputs.path(quarantine_table), "run_date", days)
    sinks.replace_days(
        valid_df.select(*schema, "run_date"), outputs.path(table), "run_date", days
    )
    return outputs.read(table, {**schema, "run_date": "date"}), outputs.read(
        quarantine_table, BAD_LINES_SCHEMA
    )


def summarize_search_ingestion(responses: DataFrame, bad_lines: DataFrame) -> DataFrame:
    """Return search response ingestion metrics and quarantined line counts per run date."""
    load_metrics = responses.groupBy("run_date").agg(
        F.count("*").alias("responses"),
        F.count_distinct("product_id").alias("products"),
        F.count_if(F.isnull("body")).alias("null_bodies"),
        F.sum(F.octet_length("body")).alias("body_bytes"),
        F.max("run_at").alias("last_run_at"),
    )
    quarantine_counts = bad_lines.groupBy("run_date").agg(
        F.count("*").alias("bad_lines")
    )
    return load_metrics.join(quarantine_counts, "run_date", "full").fillna(0)
