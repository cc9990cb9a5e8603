"""All-or-nothing commits to a table directory: stage new files, then rename them into place.

New files are written to `_staging/<table>` next to the table directory. Superseded files move to
`_retired/<table>`, which the table's owner is responsible for archiving or purging. The table
directory therefore holds only current data, and no stored row is ever deleted. The renames are
logged in a commit plan before any runs, so the next writer can roll an interrupted commit forward.
"""

import json
import threading
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime
from posixpath import dirname, join, split

from pyspark.sql import SparkSession

from shelfwatch.sources import storage

_swap_lock = threading.Lock()


@dataclass
class StagedChange:
    """A pending commit whose new files are staged under `incoming`.

    `outgoing` holds the files and directories to retire, and `partitions` the partitions that gain
    or lose files. Both use paths relative to the table directory.
    """

    incoming: str
    outgoing: set[str] = field(default_factory=set)
    partitions: set[str] = field(default_factory=set)


@dataclass(frozen=True)
class TableCommitter:
    """Single-writer committer for `folder` that passes changed partitions to `announce`."""

    spark: SparkSession
    folder: str
    announce: Callable[[Collection[str]], None]

    @property
    def retired(self) -> str:
        """The directory of superseded files, with one subdirectory per commit."""
        return self._beside("_retired")

    @contextmanager
    def change(self) -> Iterator[StagedChange]:
        """Stage a change and commit it on exit. If the block raises, the table is unchanged."""
        commit_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
        with storage.WorkFolder(self.spark, self._beside("_staging")) as work_dir:
            change = StagedChange(f"{work_dir.path}/rows")
            yield change
            moves = self._moves(change, f"{self.retired}/{commit_id}")
            plan = {"moves": moves, "partitions": sorted(change.partitions)}
            with _swap_lock:
                storage.write_bytes(
                    self.spark, f"{work_dir.path}/plan", json.dumps(plan).encode()
                )
                work_dir.is_needed = True
                try:
                    self._carry_out(**plan)
                except Exception:
                    self._carry_out(
                        [move[::-1] for move in moves[::-1]], plan["partitions"]
                    )
                    work_dir.is_needed = False
                    raise
                self._close(work_dir.path)
                work_dir.is_needed = False

    def settle(self) -> None:
        """Roll forward any commit left incomplete by an interrupted writer."""
        staging_dir = self._beside("_staging")
        with _swap_lock:
            for name in storage.list_child_names(self.spark, staging_dir):
                if storage.exists(
                    self.spark, plan_path := f"{staging_dir}/{name}/plan"
                ):
                    self._carry_out(
                        **json.loads(storage.read_bytes(self.spark, plan_path))
                    )
                    self._close(f"{staging_dir}/{name}")

    def _beside(self, sibling_name: str) -> str:
        parent, table = split(storage.to_absolute_path(self.spark, self.folder))
        return join(parent, sibling_name, table)

    def _moves(self, change: StagedChange, retired_dir: str) -> list[tuple[str, str]]:
        """Plan the fewest renames, moving a whole directory when none of its files are retained.

        Only paths that exist now are retired; otherwise a replay would retire newly added files.
        """
        table_dir = storage.to_absolute_path(self.spark, self.folder)
        existing = {
            path
            for path in change.outgoing
            if storage.exists(self.spark, join(table_dir, path))
        }
        outgoing = self._widened(existing)

        def walk_incoming(path: str) -> Iterator[str]:
            if path in outgoing or not storage.exists(
                self.spark, join(table_dir, path)
            ):
                yield path
            else:
                for name in storage.list_data_names(
                    self.spark, join(change.incoming, path)
                ):
                    yield from walk_incoming(join(path, name))

        retire_moves = [
            (join(table_dir, path), join(retired_dir, path))
            for path in sorted(outgoing)
        ]
        return retire_moves + [
            (join(change.incoming, path), join(table_dir, path))
            for path in walk_incoming("")
        ]

    def _widened(self, paths: set[str]) -> set[str]:
        """Recursively collapse paths into their parent partition if they cover all its contents."""
        collapsed = set(paths)
        for parent in filter(None, set(map(dirname, paths))):
            names = storage.list_data_names(self.spark, join(self.folder, parent))
            if (children := {join(parent, name) for name in names}) <= paths:
                collapsed = collapsed - children | {parent}
        return paths if collapsed == paths else self._widened(collapsed)

    def _carry_out(
        self, moves: Iterable[Iterable[str]], partitions: Collection[str]
    ) -> None:
        """Apply the moves idempotently, skipping any that have already completed."""
        for source, target in moves:
            if storage.exists(self.spark, source) and not storage.exists(
                self.spark, target
            ):
                storage.move(self.spark, source, target)
        self.announce(partitions)

    def _close(self, work_dir: str) -> None:
        storage.move(self.spark, f"{work_dir}/plan", f"{work_dir}/done")
