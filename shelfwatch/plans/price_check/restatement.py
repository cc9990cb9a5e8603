"""Backfill the candidate history and restate the days affected by corrections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.days import utc_day
from shelfwatch.operators.batches import (
    SENTINEL_DATE,
    snapshot,
    list_snapshot_days,
    union_batches,
)
from shelfwatch.plans.price_check import flows
from shelfwatch.rules import DEFAULT_RULES, Rules
from shelfwatch.sources import sinks
from shelfwatch.sources.outputs import Outputs
from shelfwatch.sources.schemas import CANDIDATES
from shelfwatch.sources.storage import checkpoint
from shelfwatch.sources.tables import Inputs

TABLE = "candidate_days"
_RESULT_COLUMNS = ("scrape_date", "product_id", "url", "comp_price", "cogs")


def _build_candidates(
    history: DataFrame, costs: DataFrame, inputs: Inputs, rules: Rules
) -> DataFrame:
    savings = flows.compute_daily_savings(history, costs, inputs.catalog, rules)
    return flows.tag_candidates(savings, inputs.priorities, None)


def backfill(
    history: DataFrame,
    costs: DataFrame,
    inputs: Inputs,
    outputs: Outputs,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Rebuild the candidates for all days, overwrite the whole table and return it.

    `inputs` provides the catalog and the priorities.
    """
    candidates = _build_candidates(history, costs, inputs, rules)
    sinks.replace_days(candidates, outputs.table(TABLE), days=outputs.days(TABLE))
    return outputs.read(TABLE, CANDIDATES)


def restate(
    history: DataFrame,
    costs: DataFrame,
    late_listings: DataFrame,
    changed_costs: DataFrame,
    inputs: Inputs,
    outputs: Outputs,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Rebuild partitions affected by late listings or by inserted, updated or deleted cost rows.

    `history` and `costs` are the corrected tables. Only the affected days are read and rewritten.
    Returns each candidate whose stored row count changed, labeled `new`, `withdrawn` or
    `recounted`. The operation is idempotent.
    """
    affected_dates = late_listings.select(utc_day("scraped_at")).union(
        changed_costs.select("date_key")
    )
    days = list_snapshot_days(affected_dates.toDF("scrape_date"))
    outputs.table(TABLE).settle()
    before = checkpoint(
        outputs.read_days(TABLE, CANDIDATES, days).select(*_RESULT_COLUMNS)
    )
    listings = snapshot(history, *days or [SENTINEL_DATE])
    candidates = _build_candidates(
        listings, costs.filter(F.col("date_key").isin(days)), inputs, rules
    )
    sinks.replace_days(candidates, outputs.table(TABLE), days=days)
    after = outputs.read_days(TABLE, CANDIDATES, days)

    rows_before = F.col("rows_before")
    rows_after = F.col("rows_after")
    change_type = F.when(rows_before == 0, "new").when(rows_after == 0, "withdrawn")
    return (
        union_batches(
            before.withColumn("before", F.lit(1)), after.withColumn("after", F.lit(1))
        )
        .groupBy(*_RESULT_COLUMNS)
        .agg(
            F.count("before").alias("rows_before"), F.count("after").alias("rows_after")
        )
        .filter(rows_before != rows_after)
        .withColumn("change_type", change_type.otherwise("recounted"))
    )
