"""Run the competitor price jobs, streams and queries on a directory of input tables."""

import inspect
import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, time
from functools import partial
from pathlib import Path

from pyspark.sql import SparkSession

from shelfwatch.operators.batches import snapshot
from shelfwatch.plans.assortment.job import run_assortment
from shelfwatch.plans.price_book.job import run_price_book
from shelfwatch.plans.price_check.adoption import get_pending_corrections
from shelfwatch.plans.price_check.job import STAGES, run_price_check
from shelfwatch.plans.price_check.runs import load_search_runs
from shelfwatch.plans.publishing.job import publish_day
from shelfwatch.queries import QUERIES, QUERIES_BY_TOPIC
from shelfwatch.rules import DEFAULT_RULES, Rules
from shelfwatch.session import build_session
from shelfwatch.sources.named_table import NamedTable, NamedTables
from shelfwatch.sources.outputs import Outputs
from shelfwatch.sources.responses import FORMATS, SEARCH
from shelfwatch.sources.schemas import RUN_LOG
from shelfwatch.sources.tables import Inputs, TableLocation, Table
from shelfwatch.streaming import feeds, page_chains, prices, searches
from shelfwatch.upkeep import compaction, history, landing, retention, run_status

_FORMATS = {response_format.table: response_format for response_format in FORMATS}

# Maps each stream name to its job and source tables.
_STREAMS = {
    "listings": (searches.ingest_searches, ["search_responses"]),
    "sighting-details": (
        searches.join_details,
        ["search_responses", "detail_responses"],
    ),
    "alerts": (prices.below_cost_alerts, ["listing_history"]),
    "price-windows": (prices.price_windows, ["listing_history"]),
    "price-moves": (prices.price_moves, ["listing_history"]),
    "released-chains": (page_chains.release_chains, ["shop_page_responses"]),
}


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _read_rules(path: str) -> Rules:
    overrides = json.loads(Path(path).read_text(encoding="utf-8"))
    return Rules(
        **{
            name: tuple(v) if isinstance(v, list) else v
            for name, v in overrides.items()
        }
    )


def _get_rules(args: Namespace) -> Rules:
    return args.rules or DEFAULT_RULES


def _parse_location(text: str) -> TableLocation:
    """Parse a directory path or a catalog table prefix such as `tables:prices.`."""
    return (
        NamedTables(text.removeprefix("tables:"))
        if text.startswith("tables:")
        else text
    )


def _table(spark: SparkSession, text: str) -> str | Table:
    """Parse a path or a catalog table reference such as `table:prices.history`."""
    return (
        NamedTable(spark, text.removeprefix("table:"))
        if text.startswith("table:")
        else text
    )


def _bind_supported_kwargs(function: Callable, **kwargs: object) -> Callable:
    """Bind the keyword arguments that `function` accepts and ignore the rest."""
    params = inspect.signature(function).parameters
    return partial(
        function, **{name: value for name, value in kwargs.items() if name in params}
    )


def _bind_option(function: Callable, args: Namespace, option: str) -> Callable:
    """Bind a CLI option if it is set, exiting with an error if `function` does not accept it."""
    value = getattr(args, option)
    if value is None:
        return function
    if option not in inspect.signature(function).parameters:
        raise SystemExit(f"{args.name} does not take --{option.replace('_', '-')}")
    return partial(function, **{option: value})


def _run_price_check(spark: SparkSession, args: Namespace) -> None:
    """Run or resume one day's price check."""
    run_price_check(
        spark,
        args.input,
        args.output,
        args.as_of,
        _get_rules(args),
        args.run_id,
        args.until,
    )


def _load_assortment(spark: SparkSession, args: Namespace) -> None:
    """Load the category assortment."""
    run_assortment(spark, args.input, args.output, args.as_of, _get_rules(args))


def _load_price_book(spark: SparkSession, args: Namespace) -> None:
    """Load the tracked shops' price book and its downstream tables."""
    run_price_book(
        spark, args.input, args.output, args.as_of, _get_rules(args), anew=args.anew
    )


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Run all three jobs for one day, overwriting that day's output."""
    cutoff = args.cutoff and datetime.combine(args.as_of, args.cutoff, UTC)
    publish_day(spark, args.input, args.output, args.as_of, _get_rules(args), cutoff)


def _load_runs(spark: SparkSession, args: Namespace) -> None:
    """Load search runs for one day or all days into a history table, preserving its layout."""
    responses = Inputs(spark, args.input).responses(SEARCH, args.as_of)
    outputs = Outputs(spark, args.output, f"search-runs-{args.as_of or 'all'}")
    load_search_runs(responses, _table(spark, args.history), outputs)


def _expire(spark: SparkSession, args: Namespace) -> None:
    """Move expired days from a history table into the weekly price archive."""
    tables = _table(spark, args.history), _table(spark, args.archive)
    for day in retention.expire_days(spark, *tables, args.keep_days):
        print(f"archived {day}")


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files in a table or in one of its day partitions."""
    days = args.as_of and [args.as_of]
    groups = compaction.compact_files(spark, _table(spark, args.table), days)
    print(
        f"merged {sum(len(group.files) for group in groups)} files in {len(groups)} groups"
    )


def _write_corrections(spark: SparkSession, args: Namespace) -> None:
    """Write the rows that differ between the input history and the price check's copy."""
    changes = get_pending_corrections(Inputs(spark, args.input), args.output)
    print(
        f"{Outputs(spark, args.output).replace('history_corrections', changes)} rows differ"
    )


def _show_status(spark: SparkSession, args: Namespace) -> None:
    """Show the number of finished, failed and open steps for the latest runs."""
    runs = run_status.get_run_states(
        Outputs(spark, args.output).read("run_log", RUN_LOG)
    )
    runs.orderBy("updated_at", ascending=False).show(truncate=60)


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest daily directories of JSON Lines files into a response table."""
    landing.ingest_landed_files(
        args.input, _FORMATS[args.table], Outputs(spark, args.output)
    )


def _merge_prices(spark: SparkSession, args: Namespace) -> None:
    """Upsert the listing history, or one day of it, into the current prices table."""
    listings = Inputs(spark, args.input).history
    table = history.current_prices(
        spark, Outputs(spark, args.output).path("current_prices")
    )
    history.upsert_prices(
        table, snapshot(listings, args.as_of) if args.as_of else listings
    )


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Process the files that have landed in the input tables since the stream last ran."""
    inputs, (job, tables) = Inputs(spark, args.input), _STREAMS[args.name]
    job = _bind_supported_kwargs(job, inputs=inputs, rules=_get_rules(args))
    streams = (feeds.read_feed(spark, inputs.path(table), table) for table in tables)
    writer = job(*streams, outputs=Outputs(spark, args.output))
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    writer.trigger(**trigger).start().awaitTermination()


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Show a query's first rows, or write the full result to a table named after the query."""
    query = _bind_option(_bind_option(QUERIES[args.name], args, "as_of"), args, "rules")
    result = _bind_supported_kwargs(query, target=args.output)(spark, args.input)
    if args.output:
        Outputs(spark, args.output).replace(args.name, result)
    else:
        result.show()


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="shelfwatch", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the queries.")
    options = {
        "--input": {
            "type": _parse_location,
            "help": "folder to read from, or tables:PREFIX",
        },
        "--output": {
            "type": _parse_location,
            "help": "folder to write to, or tables:PREFIX",
        },
        "--as-of": {"type": date.fromisoformat, "help": "business day as yyyy-mm-dd"},
        "--rules": {"type": _read_rules, "help": "JSON file of changes"},
        "--run-id": {"help": "a new name, to redo a day that has finished"},
        "--until": {
            "choices": STAGES,
            "default": STAGES[-1],
            "help": "the last stage to run",
        },
        "--anew": {
            "action": "store_true",
            "help": "replace the day's rows instead of adding",
        },
        "--cutoff": {
            "type": time.fromisoformat,
            "help": "take only runs before this UTC time",
        },
        "--history": {"help": "folder of a day-partitioned history, or table:NAME"},
        "--archive": {"help": "folder of the weekly archive, or table:NAME"},
        "--table": {"help": "folder of a table, or table:NAME"},
        "--keep-days": {
            "type": int,
            "help": "calendar days to keep, the latest included",
        },
        "--every": {"help": "keep running at this interval, such as '1 minute'"},
    }

    def add_command(
        name: str,
        handler: Callable,
        required: Sequence[str],
        optional: Sequence[str] = (),
    ):
        subparser = commands.add_parser(
            name,
            help=_docstring_summary(handler),
            description=_docstring_summary(handler),
        )
        subparser.set_defaults(run=handler)
        for option in (*required, *optional):
            subparser.add_argument(
                option, required=option not in optional, **options[option]
            )
        return subparser

    io_options = ["--input", "--output"]
    add_command(
        "price-check",
        _run_price_check,
        [*io_options, "--as-of"],
        ["--rules", "--run-id", "--until"],
    )
    add_command("assortment", _load_assortment, io_options, ["--as-of", "--rules"])
    add_command(
        "price-book", _load_price_book, io_options, ["--as-of", "--rules", "--anew"]
    )
    add_command("publish", _publish, [*io_options, "--as-of"], ["--rules", "--cutoff"])
    add_command("load-runs", _load_runs, [*io_options, "--history"], ["--as-of"])
    add_command("expire", _expire, ["--history", "--archive", "--keep-days"])
    add_command("compact", _compact, ["--table"], ["--as-of"])
    add_command("corrections", _write_corrections, io_options)
    add_command("status", _show_status, ["--output"])
    add_command("merge-prices", _merge_prices, io_options, ["--as-of"])
    add_command("ingest", _ingest, io_options).add_argument("table", choices=_FORMATS)
    stream_parser = add_command(
        "stream", _run_stream, io_options, ["--rules", "--every"]
    )
    stream_parser.add_argument("name", choices=_STREAMS)
    query_parser = add_command(
        "query", _run_query, ["--input"], ["--output", "--as-of", "--rules"]
    )
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the command 'list'"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    if args.command != "list":
        args.run(build_session(), args)
        return
    for topic, queries in QUERIES_BY_TOPIC.items():
        print(topic)
        for name, query in queries.items():
            print(f"  {name:<26} {_docstring_summary(query)}")
