"""A merge-on-read table with one row per key. Upsert cost scales with batch size, not table size.

Each batch is appended as a `layer` partition, and reads merge each key's rows across all layers.
A layer is compacted with the newer layers once they outgrow it. This keeps both the layer count
and write amplification logarithmic in the size of the table.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators.batches import empty_dataframe, select_output_columns
from shelfwatch.sources import storage
from shelfwatch.sources.folder_table import FolderTable
from shelfwatch.sources.schemas import Schema


@dataclass(frozen=True)
class KeyedTable:
    """A layered table that uses `combine` to reduce each key's rows to one.

    `combine` must be commutative and associative. A layer is compacted when the newer layers
    total at least `fold_ratio` times its size in bytes.
    """

    folder: FolderTable
    layout: Schema
    combine: Callable[[DataFrame], DataFrame]
    fold_ratio: float = 2.0

    def layers(self) -> list[int]:
        """Return the layer IDs, oldest first. A layer's ID is the version of its last batch."""
        names = storage.list_child_names(self.folder.spark, self.folder.path, "layer=*")
        return sorted(int(name.removeprefix("layer=")) for name in names)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._combined(self.layers())

    def merge(self, batch_df: DataFrame, version: int | None = None) -> None:
        """Upsert a batch that has one row per key. A failed write leaves the table unchanged.

        Streaming callers pass their batch ID as `version`, so replaying a batch is a no-op.
        """
        self.folder.settle()
        next_version = max(self.layers(), default=-1) + 1
        if version is not None and version < next_version:
            return
        self._store(
            select_output_columns(batch_df, self.layout),
            next_version if version is None else version,
        )
        layers, table = self.layers(), self.folder
        layer_sizes = [
            storage.file_bytes(table.spark, f"{table.path}/layer={layer}")
            for layer in layers
        ]
        for i, size in enumerate(layer_sizes):
            if sum(layer_sizes[i + 1 :]) >= self.fold_ratio * size:
                self._fold(layers[i:])
                return

    def compact(self) -> None:
        """Compact all layers into one, so external readers also see one row per key."""
        self.folder.settle()
        self._fold(self.layers())

    def _combined(self, layers: Sequence[int]) -> DataFrame:
        if not layers:
            return empty_dataframe(self.folder.spark, self.layout)
        stored_df = self.folder.read_files(
            (f"layer={layer}" for layer in layers), self.layout
        )
        df = stored_df.select(*self.layout)
        return (
            df
            if len(layers) == 1
            else select_output_columns(self.combine(df), self.layout)
        )

    def _fold(self, layers: Sequence[int]) -> None:
        if len(layers) > 1:
            self._store(self._combined(layers), layers[-1], layers)

    def _store(
        self, df: DataFrame, target_layer: int, replaced_layers: Sequence[int] = ()
    ) -> None:
        replaced_partitions = [f"layer={layer}" for layer in replaced_layers]
        self.folder.replace_partitions(
            df.withColumn("layer", F.lit(target_layer)), ["layer"], replaced_partitions
        )
