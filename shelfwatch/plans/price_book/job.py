"""The price book job: processes all shops in one Spark job and logs each shop separately."""

from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions.days import is_on_day, is_in_timestamps, utc_day
from shelfwatch.operators.batches import list_snapshot_days, add_run_timestamp
from shelfwatch.operators.skew import skew_join
from shelfwatch.plans.price_book import flows
from shelfwatch.rules import DEFAULT_RULES, Rules
from shelfwatch.sources import sinks
from shelfwatch.sources.audit import audit
from shelfwatch.sources.outputs import Outputs
from shelfwatch.sources.responses import (
    SHOP_PAGE,
    SHOWCASES,
    deduplicate_responses,
    unusable,
)
from shelfwatch.sources.run_log import format_error
from shelfwatch.sources.schemas import PRICE_BOOK, RUN_LOG
from shelfwatch.sources.storage import checkpoint, stage
from shelfwatch.sources.stored_table import load_id_column
from shelfwatch.sources.tables import Inputs, TableLocation

TABLE = "price_book"
# Load ID prefixes: one for all of this job's loads, and one for its single-day loads.
LOAD, _DAY_LOAD = "price-book", "price-book-of-"

# Downstream feed tables, each mapped to the SQL predicate that selects its rows.
FEED_FILTERS = {
    "shop_price_days": "true",
    "shop_promotion_days": "sale_price < normal_price",
}
FEED_SCHEMA = {"shop_id": "string", **PRICE_BOOK, "date_key": "date"}

_SHOP_RUN_KEYS = ["run_at", "shop_id"]


def write_feeds(
    rows: DataFrame,
    outputs: Outputs,
    days: Collection[date],
    feeds: Mapping[str, str] = FEED_FILTERS,
) -> None:
    """Write the price book rows for `days`, with shop and day, to the day-partitioned feed tables.

    Rewriting a day overwrites its partition, even if the day no longer has any rows.
    """
    feed_rows = rows.withColumn("date_key", utc_day("date"))
    for table, condition in feeds.items():
        sinks.replace_days(
            feed_rows.filter(condition), outputs.table(table), "date_key", days
        )


def get_price_book_outputs(
    spark: SparkSession, folder: TableLocation, as_of: date | None = None
) -> Outputs:
    """Return outputs for one day or all runs, with a load ID that is stable across reruns."""
    return Outputs(spark, folder, f"{_DAY_LOAD}{as_of}" if as_of else LOAD)


def _is_stored_on_day(timestamp_col: str, day: date | None) -> Column:
    """Match stored rows on `day`, pruning other days' loads. Match all rows if `day` is None."""
    if day is None:
        return F.lit(True)
    load_id = load_id_column()
    return (
        ~load_id.startswith(_DAY_LOAD) | (load_id == f"{_DAY_LOAD}{day}")
    ) & is_on_day(timestamp_col, day)


def _get_finished_shops(outputs: Outputs, as_of: date | None) -> DataFrame:
    """Return the shop runs finished by earlier attempts, with their latest logged `row_count`."""
    is_in_scope = load_id_column().startswith(LOAD) & _is_stored_on_day("run_at", as_of)
    events = outputs.read("run_log", RUN_LOG, is_in_scope).filter("status = 'finish'")
    counts = events.groupBy(*_SHOP_RUN_KEYS).agg(
        F.max_by("row_count", "logged_at").alias("row_count")
    )
    return checkpoint(counts) if outputs.has("run_log") else counts


def _append_missing(
    rows: DataFrame, pending_events: DataFrame, outputs: Outputs, as_of: date | None
) -> int:
    """Append the `rows` missing from the price book, checking only shops in `pending_events`.

    The price book has no `shop_id`, so shops sharing a source with a pending shop are compared too.
    """
    pending_sources = pending_events.filter("row_count > 0").selectExpr(
        "run_at AS date", "stage AS source"
    )
    sources = checkpoint(pending_sources.distinct())
    run_timestamps = sources.agg(F.collect_set(F.unix_micros("date"))).first()[0]
    if not run_timestamps:
        return 0
    existing = outputs.read(
        TABLE,
        PRICE_BOOK,
        _is_stored_on_day("date", as_of) & is_in_timestamps("date", run_timestamps),
    )
    rows = skew_join(rows, sources, sources.columns, "semi").select(*PRICE_BOOK)
    if not existing.isEmpty():
        existing_for_sources = skew_join(existing, sources, sources.columns, "semi")
        rows = rows.exceptAll(existing_for_sources.select(*PRICE_BOOK))
    return outputs.table(TABLE).append(rows, load_id=outputs.load_name)


def _build_staged_rows(
    inputs: Inputs, showcases: DataFrame, as_of: date | None, rules: Rules
) -> tuple[DataFrame, list[DataFrame]]:
    """Stage the load and return its valid rows (with `shop_id`) and all reject DataFrames."""
    pages = stage(inputs.parsed(SHOP_PAGE, as_of), "pages")
    prices, incomplete_showcases = flows.tracked_prices(pages, showcases, inputs.shops)
    rows, invalid_prices = flows.split_valid_prices(
        stage(flows.validate_prices(prices, rules), "prices")
    )
    invalid_pages = deduplicate_responses(unusable(pages))
    return rows, [
        unusable(showcases),
        invalid_pages,
        incomplete_showcases,
        invalid_prices,
    ]


def _audit_load(
    rows: DataFrame, outputs: Outputs, overwrite_day: date | None, rules: Rules
) -> None:
    """Audit the full load, because a batch or a restart writes only part of it."""
    if conditions := rules.audits.get(TABLE):
        is_replaced = (
            _is_stored_on_day("date", overwrite_day) if overwrite_day else F.lit(False)
        )
        replaced = outputs.read(TABLE, PRICE_BOOK, is_replaced)
        audit(outputs.table(TABLE), conditions, rows.select(*PRICE_BOOK), replaced)


def _assign_shop_batch(tracked_shops: DataFrame, waves: int) -> Column:
    """Return a 0-based batch index that splits the shops into `waves` roughly equal batches."""
    shop_hash = F.hash("shop_id")
    quantiles = [i / waves for i in range(1, waves)]
    boundaries = (
        tracked_shops.agg(F.percentile_approx(shop_hash, quantiles)).first()[0]
        if quantiles
        else None
    )
    return sum(
        ((shop_hash > boundary).cast("int") for boundary in boundaries or ()), F.lit(0)
    )


def load_shops(
    inputs: Inputs,
    outputs: Outputs,
    as_of: date | None = None,
    rules: Rules = DEFAULT_RULES,
    feeds: Mapping[str, str] = FEED_FILTERS,
    waves: int = 1,
    anew: bool = False,
) -> int:
    """Run one attempt of `run_price_book` and return the number of rows written."""
    if anew and (as_of is None or waves > 1):
        raise ValueError("only a single day can be written anew, and only in one wave")
    price_book = outputs.table(TABLE)
    price_book.settle()
    outputs.log.table.settle()
    showcases = checkpoint(deduplicate_responses(inputs.parsed(SHOWCASES, as_of)))
    expected = flows.get_expected_shop_runs(showcases, inputs.shops)
    finished = _get_finished_shops(outputs, as_of).filter(F.lit(not anew))
    unfinished = expected.join(finished, _SHOP_RUN_KEYS, "anti")
    shop_batch = _assign_shop_batch(inputs.shops, waves)
    current_batch = 0

    def log_status(shops: DataFrame, status: str, detail: str) -> None:
        outputs.log.append(
            shops.withColumns({"status": F.lit(status), "detail": F.lit(detail)})
        )

    def write_batch(batch_index: int) -> int:
        batch_rows = rows.filter(shop_batch == batch_index).select(*PRICE_BOOK)
        if anew:
            return price_book.replace_rows(
                batch_rows, _is_stored_on_day("date", as_of), load_id=outputs.load_name
            )
        if not price_book.exists():
            return price_book.append(batch_rows, load_id=outputs.load_name)
        deferred_shops = pending_events.filter(shop_batch > batch_index).selectExpr(
            "run_at AS date", "shop_id"
        )
        eligible_rows = skew_join(rows, deferred_shops, deferred_shops.columns, "anti")
        return _append_missing(
            eligible_rows,
            pending_events.filter(shop_batch == batch_index),
            outputs,
            as_of,
        )

    log_status(unfinished, "start", "")
    try:
        rows, rejects = _build_staged_rows(inputs, showcases, as_of, rules)
        rows_by_run = rows.withColumnRenamed("date", "run_at")
        outcomes = flows.build_shop_outcome_events(expected, showcases, rows_by_run)
        pending_events = outcomes.join(finished, finished.columns, "anti")
        with outputs.rejecting(TABLE, *rejects):
            _audit_load(rows, outputs, as_of if anew else None, rules)
            if feeds:
                days = (
                    [as_of]
                    if as_of
                    else list_snapshot_days(add_run_timestamp(showcases))
                )
                write_feeds(rows, outputs.audited(rules.audits), days, feeds)
            rows_written = write_batch(0)
        outputs.log.append(pending_events.filter(shop_batch == 0))
        for current_batch in range(1, waves):
            rows_written += write_batch(current_batch)
            outputs.log.append(pending_events.filter(shop_batch == current_batch))
    except Exception as error:
        log_status(
            unfinished.filter(shop_batch >= current_batch), "error", format_error(error)
        )
        raise
    return rows_written


def run_price_book(
    spark: SparkSession,
    input_folder: TableLocation,
    output_folder: TableLocation,
    as_of: date | None = None,
    rules: Rules = DEFAULT_RULES,
    feeds: Mapping[str, str] = FEED_FILTERS,
    waves: int = 1,
    anew: bool = False,
) -> DataFrame:
    """Append one day's runs, or all runs, and return the full price book table.

    A shop that did not respond is logged as an error and does not block the others. Shops are
    appended and logged in `waves` batches. A rerun, after an interruption or once more pages have
    landed, appends only the missing rows and logs a new finish event for a shop only if its row
    count has changed. Shops already logged as finished with their current row count are not
    compared again. If `anew` is set, the existing rows for `as_of` are overwritten.
    """
    outputs = get_price_book_outputs(spark, output_folder, as_of)
    load_shops(Inputs(spark, input_folder), outputs, as_of, rules, feeds, waves, anew)
    return outputs.read(TABLE, PRICE_BOOK)
