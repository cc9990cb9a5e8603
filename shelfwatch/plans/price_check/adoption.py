"""Schema alignment of search results and input history sync for the `listings` table."""

import hashlib
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame

from shelfwatch.operators.batches import enforce_schema, list_snapshot_days
from shelfwatch.operators.differences import find_changed_groups, find_changed_rows
from shelfwatch.sources import sinks
from shelfwatch.sources.outputs import Outputs
from shelfwatch.sources.schemas import DAILY_HISTORY, SEARCH_LISTINGS
from shelfwatch.sources.tables import Inputs, TableLocation, Table

_LOAD_ID = "earlier_history"
_STAMPS = "history_stamps"
_STAMP_LAYOUT = {"scrape_date": "date", "stamp": "string"}


def align_to_table_schema(listings: DataFrame, table: Table) -> DataFrame:
    """Enforce the full listings schema, then drop optional columns that an existing table lacks."""
    conformed = enforce_schema(listings, SEARCH_LISTINGS)
    return conformed.drop(*table.lacks(conformed).difference(DAILY_HISTORY))


def _find_days_with_changed_files(
    fingerprints: dict[date, str], outputs: Outputs
) -> list[date]:
    """Return the days whose files were added, changed or removed since the last sync."""
    if not outputs.has(_STAMPS):
        return sorted({*fingerprints, *outputs.days("listings")})
    synced_fingerprints = zip(
        *outputs.read(_STAMPS, _STAMP_LAYOUT).toArrow().to_pydict().values()
    )
    return sorted({day for day, _ in fingerprints.items() ^ set(synced_fingerprints)})


def _read_history_versions(
    inputs: Inputs, output_location: TableLocation
) -> tuple[DataFrame, DataFrame]:
    """Return the last synced copy of the history and the current input history."""
    return (
        Outputs(inputs.spark, output_location, _LOAD_ID).read_load(
            "listings", DAILY_HISTORY
        ),
        inputs.history,
    )


def _find_days_with_changed_rows(
    inputs: Inputs, output_location: TableLocation
) -> list[date]:
    return list_snapshot_days(
        find_changed_groups(
            *_read_history_versions(inputs, output_location), ["scrape_date"]
        )
    )


def get_pending_corrections(
    inputs: Inputs, output_location: TableLocation
) -> DataFrame:
    """Return the input history's row changes since the last sync, which the next run will apply."""
    return find_changed_rows(*_read_history_versions(inputs, output_location))


def sync_history(inputs: Inputs, output_location: TableLocation) -> None:
    """Incrementally sync the input history to the output table, including late-arriving rows.

    Changes are detected from file listings, whether the table is addressed by path or by name. If
    the history is partitioned by day, only the changed partitions are read. If it is not, or is a
    view, each day's content is compared with the synced copy, unless no files have changed. In
    both cases, in-place corrections are detected and only the days that differ are rewritten.
    """
    fingerprints = inputs.stored("listing_history").stamps()
    version = hashlib.sha256(
        repr(sorted(fingerprints.items()) or sinks.new_load_id()).encode()
    )
    outputs = Outputs(
        inputs.spark,
        output_location,
        _LOAD_ID,
        f"{_LOAD_ID}-{version.hexdigest()[:32]}",
    )
    listings = outputs.table("listings")
    is_partitioned = any(fingerprints)

    def copy_days(rows: DataFrame, days: list[date]) -> int:
        return listings.append_load(
            align_to_table_schema(sinks.rebalance_by_day(rows), listings),
            _LOAD_ID,
            days,
        )

    def copy_changes() -> int:
        listings.settle()
        if listings.exists():
            days = (
                _find_days_with_changed_files(fingerprints, outputs)
                if is_partitioned
                else _find_days_with_changed_rows(inputs, output_location)
            )
            rows_copied = copy_days(inputs.snapshot(*days), days) if days else 0
        else:
            rows_copied = copy_days(inputs.history, [])
        if is_partitioned:
            fingerprint_table = pa.table(
                [list(fingerprints), list(fingerprints.values())], list(_STAMP_LAYOUT)
            )
            outputs.replace(_STAMPS, inputs.spark.createDataFrame(fingerprint_table))
        return rows_copied

    if not outputs.log.finished([_LOAD_ID]):
        outputs.log.run_stage(_LOAD_ID, copy_changes)
