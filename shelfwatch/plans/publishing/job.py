"""Single entry point for the price check, assortment and price book jobs."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date, datetime, timedelta
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions.days import start_of_day
from shelfwatch.plans.assortment import job as assortment
from shelfwatch.plans.price_book import job as price_book
from shelfwatch.plans.price_check import job as price_check
from shelfwatch.rules import DEFAULT_RULES, Rules
from shelfwatch.sources.outputs import Outputs
from shelfwatch.sources.schemas import RUN_LOG
from shelfwatch.sources.sinks import new_load_id
from shelfwatch.sources.stored_table import load_id_column
from shelfwatch.sources.tables import Inputs, TableLocation

_RUN_ID_PREFIX = "publish-"


def _get_backlog(
    inputs: Inputs, place: TableLocation, job_name: str, as_of: date
) -> Inputs | None:
    """Return inputs for the days between the last published day and `as_of`, or None if no gap."""
    events = Outputs(inputs.spark, place).read(
        "run_log", RUN_LOG, load_id_column().startswith(_RUN_ID_PREFIX)
    )
    finish_events = events.filter(
        (F.col("stage") == job_name) & (F.col("status") == "finish")
    )
    last_run = finish_events.agg(F.max("run_id")).first()[0]
    since = last_run and start_of_day(
        date.fromisoformat(last_run.removeprefix(_RUN_ID_PREFIX)) + timedelta(1)
    )
    if since and since >= start_of_day(as_of):
        return None
    return replace(inputs, since=since, before=start_of_day(as_of))


def _publish_price_check(
    inputs: Inputs, place: TableLocation, as_of: date, rules: Rules
) -> int:
    outputs = price_check.get_daily_outputs(inputs.spark, place, as_of, new_load_id())
    price_check.run_stages(inputs, outputs, as_of, rules)
    return price_check.stored(outputs, "report").count()


def _publish_assortment(
    inputs: Inputs, place: TableLocation, as_of: date, rules: Rules
) -> int:
    backlog_count = 0
    if backlog := _get_backlog(inputs, place, "assortment", as_of):
        outputs = Outputs(
            inputs.spark, place, f"assortment-before-{as_of}", load_days=()
        )
        backlog_count = assortment.load_assortment(backlog, outputs, None, rules)
    outputs = assortment.get_assortment_outputs(inputs.spark, place, as_of)
    return backlog_count + assortment.load_assortment(inputs, outputs, as_of, rules)


def _publish_price_book(
    inputs: Inputs, place: TableLocation, as_of: date, rules: Rules
) -> int:
    backlog_count = 0
    if backlog := _get_backlog(inputs, place, "price_book", as_of):
        outputs = Outputs(inputs.spark, place, f"{price_book.LOAD}-before-{as_of}")
        backlog_count = price_book.load_shops(backlog, outputs, None, rules)
    outputs = price_book.get_price_book_outputs(inputs.spark, place, as_of)
    return backlog_count + price_book.load_shops(
        inputs, outputs, as_of, rules, anew=True
    )


JOBS: dict[str, Callable[[Inputs, TableLocation, date, Rules], int]] = {
    "price_check": _publish_price_check,
    "assortment": _publish_assortment,
    "price_book": _publish_price_book,
}


def publish_day(
    spark: SparkSession,
    input_folder: TableLocation,
    output_folder: TableLocation,
    as_of: date,
    rules: Rules = DEFAULT_RULES,
    cutoff: datetime | None = None,
) -> dict[str, int]:
    """Run all `JOBS`, overwriting `as_of` from the runs before `cutoff` (all runs by default).

    Other days are unchanged, except that assortment and price book first backfill their
    unpublished days. Each job's row count is logged and returned; for the price check, this is the
    report's row count. A failed job does not stop the others; failures are raised together in an
    `ExceptionGroup` at the end.

    The jobs run concurrently to use cores that would otherwise be idle during small stages.
    They share only the run log and the rejects table, where writes are serialized.
    """
    end_of_day = start_of_day(as_of + timedelta(1))
    if cutoff and not start_of_day(as_of) <= cutoff <= end_of_day:
        raise ValueError(f"the cutoff {cutoff} does not lie on {as_of}")
    inputs = Inputs(spark, input_folder, before=cutoff or end_of_day)
    log = Outputs(spark, output_folder, f"{_RUN_ID_PREFIX}{as_of}").log
    futures, counts, failures = {}, {}, []
    with ThreadPoolExecutor(max_workers=len(JOBS)) as pool:
        for name, job in JOBS.items():
            job_fn = partial(job, inputs, output_folder, as_of, rules)
            futures[name] = pool.submit(
                inheritable_thread_target(spark)(log.run_stage), name, job_fn
            )
    for name, future in futures.items():
        try:
            counts[name] = future.result()
        except Exception as error:
            failures.append(error)
    if failures:
        failed_jobs = ", ".join(name for name in JOBS if name not in counts)
        raise ExceptionGroup(f"not published for {as_of}: {failed_jobs}", failures)
    return counts
