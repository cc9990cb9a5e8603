"""The run log: a date-partitioned table of start, finish and error events.

All events of a run share one load ID, so resuming a run does not open other runs' files.
"""

import re
import uuid
from collections.abc import Callable
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfwatch.functions.days import utc_day
from shelfwatch.operators.batches import enforce_schema
from shelfwatch.sources import storage
from shelfwatch.sources.folder_table import FolderTable
from shelfwatch.sources.schemas import RUN_LOG, to_ddl
from shelfwatch.sources.stored_table import file_prefix, load_id_column
from shelfwatch.sources.tables import Table


class RunLog:
    """Logs events for one attempt of the run `run_id`. Each restart is a new attempt."""

    def __init__(self, table: Table, run_id: str):
        self.table = table
        self.run_id = run_id
        self.attempt = uuid.uuid4().hex
        self._load_id = "-".join(re.findall("[A-Za-z0-9]+", run_id))[:100] or "run"

    def append(self, events_df: DataFrame) -> None:
        """Append events to the log. The `stage`, `status` and `detail` columns are required."""
        enriched_df = events_df.withColumns(
            {
                "run_id": F.lit(self.run_id),
                "attempt": F.lit(self.attempt),
                "logged_at": F.current_timestamp(),
                "log_date": utc_day(F.current_timestamp()),
            }
        )
        self.table.append(
            enforce_schema(enriched_df, RUN_LOG), ["log_date"], self._load_id
        )

    def record_run(
        self, stage: str, status: str, detail: str = "", row_count: int | None = None
    ) -> None:
        """Log a single event."""
        event = {
            "stage": stage,
            "status": status,
            "detail": detail,
            "row_count": row_count,
        }
        if isinstance(self.table, FolderTable):
            self._write_event(event)
        else:
            self._append_event(event)

    def run_stage(self, stage: str, stage_fn: Callable[[], int]) -> int:
        """Run `stage_fn`, logging its start and then either its finish and row count or an error."""
        self.record_run(stage, "start")
        try:
            row_count = stage_fn()
        except Exception as error:
            self.record_run(stage, "error", format_error(error))
            raise
        self.record_run(stage, "finish", str(row_count), row_count)
        return row_count

    def events(self) -> DataFrame:
        """Return the events from all attempts of this run."""
        is_current_run = (load_id_column() == self._load_id) & (
            F.col("run_id") == self.run_id
        )
        return self.table.read(RUN_LOG).filter(is_current_run)

    def finished(self, stages: list[str]) -> set[str]:
        """Return the subset of `stages` that finished in any attempt of this run."""
        if not self.table.exists():
            return set()
        finished_df = self.events().filter(
            (F.col("status") == "finish") & F.col("stage").isin(stages)
        )
        return set(finished_df.agg(F.collect_set("stage")).first()[0])

    def _append_event(self, event: dict) -> None:
        one_row_df = self.table.spark.range(1, numPartitions=1)
        self.append(
            one_row_df.select(
                *(F.lit(value).alias(name) for name, value in event.items())
            )
        )

    def _write_event(self, event: dict) -> None:
        """Write a one-row Parquet file from the driver, which works even if executors are down."""
        now = datetime.now(UTC)
        buffer = pa.BufferOutputStream()
        row = event | {"run_id": self.run_id, "attempt": self.attempt, "logged_at": now}
        data_columns = {
            name: dtype for name, dtype in RUN_LOG.items() if name != "log_date"
        }
        schema = to_arrow_schema(StructType.fromDDL(to_ddl(data_columns)))
        pq.write_table(pa.Table.from_pylist([row], schema), buffer)
        name = f"{file_prefix(self._load_id, RUN_LOG)}-{uuid.uuid4().hex}.parquet"
        path = f"{self.table.path}/log_date={now.date()}/{name}"
        with self.table.turn():
            storage.write_bytes(self.table.spark, path, buffer.getvalue().to_pybytes())


def format_error(error: Exception) -> str:
    """Format an exception as the `detail` of an error event. The result is never empty."""
    return f"{type(error).__name__}: {error}"
