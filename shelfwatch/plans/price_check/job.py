"""The daily price check job. Each stage is logged, writes one table and can be retried.

Two stages write worklists for the collector. The daily workflow is: run through `search_requests`,
fetch those, run through `detail_requests`, fetch those, and run the remaining stages. Planning and
checking use the same rules, and only responses to the job's own requests are used.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.operators import offers
from shelfwatch.plans.price_check import flows
from shelfwatch.plans.price_check.adoption import sync_history, align_to_table_schema
from shelfwatch.rules import DEFAULT_RULES, Rules
from shelfwatch.sources import schemas, sinks, storage
from shelfwatch.sources.outputs import Outputs
from shelfwatch.sources.responses import DETAIL, SEARCH, deduplicate_responses, unusable
from shelfwatch.sources.tables import Inputs, TableLocation

TABLE_SCHEMAS = {
    "listings": schemas.SEARCH_LISTINGS,
    "candidates": schemas.CANDIDATES,
    "stock_offers": schemas.DAILY_STOCK_OFFERS,
    "report": schemas.PRICE_REPORT,
}
WORKLIST_SCHEMAS = {
    "search_requests": schemas.SEARCH_REQUESTS,
    "detail_requests": schemas.DETAIL_REQUESTS,
}
# Stages in execution order, each named after its output table.
STAGES = (
    "search_requests",
    "listings",
    "candidates",
    "detail_requests",
    "stock_offers",
    "report",
)


def stored(outputs: Outputs, table: str) -> DataFrame:
    """Read an output table listed in `TABLE_SCHEMAS` or `WORKLIST_SCHEMAS`."""
    return outputs.read(table, (TABLE_SCHEMAS | WORKLIST_SCHEMAS)[table])


def _read_latest_partitions(outputs: Outputs, table: str) -> DataFrame:
    return outputs.read_days(
        table, TABLE_SCHEMAS[table], outputs.table(table).latest_days()
    )


def append_listings(
    responses: DataFrame, outputs: Outputs, one_day: bool = False
) -> int:
    """Append listings from parsed, deduplicated search responses to the history."""
    responses = storage.stage(responses, "searches")
    listings = align_to_table_schema(
        flows.build_search_listings(responses), outputs.table("listings")
    )
    with outputs.rejecting("listings", unusable(responses)):
        return outputs.append(
            "listings", listings if one_day else sinks.rebalance_by_day(listings)
        )


def replace_candidates(
    listings: DataFrame,
    inputs: Inputs,
    outputs: Outputs,
    as_of: date,
    rules: Rules = DEFAULT_RULES,
) -> int:
    """Overwrite the candidates with one day's matches, using costs and priorities for `as_of`."""
    below_cost, price_rejects = flows.find_below_cost_listings(
        listings, inputs.costs, as_of, rules
    )
    matched = storage.checkpoint(
        flows.match_products(below_cost, inputs.catalog, rules)
    )
    savings, pack_count_rejects = flows.compute_unit_savings(matched)
    candidates = flows.tag_candidates(savings, inputs.priorities, as_of)
    with outputs.rejecting("candidates", price_rejects, pack_count_rejects):
        return outputs.replace("candidates", candidates)


def replace_detail_requests(
    candidates: DataFrame, outputs: Outputs, rules: Rules = DEFAULT_RULES
) -> int:
    """Overwrite the shortlist's detail page requests and record invalid URLs as rejects."""
    requests, rejects = offers.build_detail_requests(
        flows.build_shortlist(candidates, rules)
    )
    with outputs.rejecting("detail_requests", rejects):
        return outputs.replace("detail_requests", requests)


def append_stock_offers(
    candidates: DataFrame,
    inputs: Inputs,
    outputs: Outputs,
    day: date,
    rules: Rules = DEFAULT_RULES,
) -> int:
    """Append the shortlist's offers. The day's other detail responses are only validated."""
    requests = flows.build_shortlist(candidates, rules).select("url")
    details = deduplicate_responses(inputs.parsed(DETAIL, day, requests))
    shortlist_offers = storage.checkpoint(
        flows.get_shortlist_offers(candidates, details, rules).good
    )
    stock_offers, price_rejects = flows.stock_offers(shortlist_offers)
    response_rejects = deduplicate_responses(
        unusable(inputs.parsed(DETAIL.shallow(), day))
    )
    with outputs.rejecting("stock_offers", response_rejects, price_rejects):
        return outputs.append("stock_offers", stock_offers)


def replace_report(
    latest_offers: DataFrame,
    catalog: DataFrame,
    outputs: Outputs,
    rules: Rules = DEFAULT_RULES,
) -> int:
    """Overwrite the price report using one day's offers."""
    return outputs.replace(
        "report", flows.build_price_report(latest_offers, catalog, rules)
    )


def _load_id(day: date) -> str:
    return f"price-check-{day}"


def _require_no_later_day(outputs: Outputs, as_of: date) -> None:
    """Raise if a later day is loaded: matching reads the latest partition and would mix days."""
    listings = outputs.table("listings")
    for day in listings.latest_days():
        if day > as_of and listings.files([day], _load_id(day)):
            raise ValueError(
                f"{day} is already loaded; check {as_of} in another output folder"
            )


def get_daily_outputs(
    spark: SparkSession, folder: TableLocation, as_of: date, run_id: str | None = None
) -> Outputs:
    """Return the outputs for one day's price check. All runs for that day share one load ID."""
    load_id = _load_id(as_of)
    return Outputs(spark, folder, load_id, run_id and f"{load_id}-{run_id}", [as_of])


def run_stages(
    inputs: Inputs,
    outputs: Outputs,
    as_of: date,
    rules: Rules = DEFAULT_RULES,
    until: str = STAGES[-1],
    history_is_current: bool = False,
) -> None:
    """Run the stages not marked as finished in the run log, stopping at the first failure.

    A stage also fails if its rows do not pass the table's audits in `rules`.
    """
    outputs = outputs.audited(rules.audits)
    stage_fns = {
        "search_requests": lambda: outputs.replace(
            "search_requests", flows.plan_searches(inputs, as_of, rules).distinct()
        ),
        "listings": lambda: append_listings(
            inputs.responses(SEARCH, as_of, stored(outputs, "search_requests")),
            outputs,
            one_day=True,
        ),
        "candidates": lambda: replace_candidates(
            _read_latest_partitions(outputs, "listings"), inputs, outputs, as_of, rules
        ),
        "detail_requests": lambda: replace_detail_requests(
            stored(outputs, "candidates"), outputs, rules
        ),
        "stock_offers": lambda: append_stock_offers(
            stored(outputs, "candidates"), inputs, outputs, as_of, rules
        ),
        "report": lambda: replace_report(
            _read_latest_partitions(outputs, "stock_offers"),
            inputs.catalog,
            outputs,
            rules,
        ),
    }
    finished = outputs.log.finished(list(STAGES))
    pending = [
        stage for stage in STAGES[: STAGES.index(until) + 1] if stage not in finished
    ]
    if pending:
        _require_no_later_day(outputs, as_of)
    if pending and not history_is_current:
        sync_history(inputs, outputs.folder)
    for stage in pending:
        outputs.log.run_stage(stage, stage_fns[stage])


def run_price_check(
    spark: SparkSession,
    input_folder: TableLocation,
    output_folder: TableLocation,
    as_of: date,
    rules: Rules = DEFAULT_RULES,
    run_id: str | None = None,
    until: str = STAGES[-1],
) -> DataFrame:
    """Run or resume one day's price check and return the `until` table (the report by default).

    Reruns are idempotent: an interrupted run resumes where it stopped and a finished run is a
    no-op. To ingest late-arriving responses or corrections, pass a new `run_id`; the day's
    existing rows are then overwritten, even if the new result is empty.
    """
    outputs = get_daily_outputs(spark, output_folder, as_of, run_id)
    run_stages(Inputs(spark, input_folder), outputs, as_of, rules, until)
    return stored(outputs, until)


def catch_up(
    spark: SparkSession,
    inputs: TableLocation,
    outputs: TableLocation,
    days: Iterable[date],
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Run the price check for each day in chronological order, skipping finished days."""
    input_tables = Inputs(spark, inputs)
    sync_history(input_tables, outputs)
    for day in sorted(days):
        run_stages(
            input_tables,
            get_daily_outputs(spark, outputs, day),
            day,
            rules,
            history_is_current=True,
        )
