"""Fault injection helpers for testing job recovery."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager, suppress

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators.batches import enforce_schema
from shelfwatch.sources.outputs import Outputs
from shelfwatch.sources.run_log import RunLog
from shelfwatch.sources.tables import Table

WRITE_FAILURE_MESSAGE = "rehearsal: the write breaks off"


class _SimulatedCrash(BaseException):
    """Simulates a killed process: bypasses `except Exception`, so nothing more is logged."""


class _CrashingRunLog(RunLog):
    def __init__(self, log: RunLog, crash_condition: Column):
        super().__init__(log.table, log.run_id)
        self.fatal = crash_condition

    def append(self, events: DataFrame) -> None:
        if not events.filter(self.fatal).isEmpty():
            raise _SimulatedCrash
        super().append(events)

    def _write_event(self, event: dict) -> None:
        self._append_event(event)


@contextmanager
def stopped_before_logging(outputs: Outputs, event: Column) -> Iterator[Outputs]:
    """Simulate a crash just before `outputs` logs an event matching the `event` condition."""
    outputs.log = _CrashingRunLog(outputs.log, event)
    with suppress(_SimulatedCrash):
        yield outputs


def inject_task_failure(df: DataFrame) -> DataFrame:
    """Add a partition to `df` whose task fails on its second row while the other tasks write."""
    extra_partition = df.sparkSession.range(2, numPartitions=1)
    failing_df = extra_partition.filter(
        F.assert_true(F.col("id") == 0, WRITE_FAILURE_MESSAGE).isNull()
    ).drop("id")
    return df.union(enforce_schema(failing_df, dict(df.dtypes)))


def with_failing_writes(table: Table) -> Table:
    """Return a handle to the same table that applies `inject_task_failure` to every write."""

    class FailingTable(type(table)):
        def _admit(self, df: DataFrame, partitions: Sequence[str]) -> DataFrame:
            return inject_task_failure(super()._admit(df, partitions))

    return FailingTable(table.spark, str(table), table.day_column, table.audits)


@contextmanager
def until_broken() -> Iterator[None]:
    """Expect and suppress an injected write failure in the block. Other errors are re-raised."""
    try:
        yield
    except Exception as error:
        if WRITE_FAILURE_MESSAGE not in str(error):
            raise
    else:
        raise RuntimeError("the write that was to break off was never made")


@contextmanager
def failing_to_write(outputs: Outputs, table: str) -> Iterator[Outputs]:
    """Patch `outputs` so that writes to `table` fail, and expect that failure in the block."""
    get_table = outputs.table
    outputs.table = lambda name: (
        with_failing_writes(get_table(name)) if name == table else get_table(name)
    )
    with until_broken():
        yield outputs
