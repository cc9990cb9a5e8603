"""Pack documents into training sequences using bounded-space best-fit bin packing.

Based on Csirik and Johnson, "Bounded Space On-Line Bin Packing: Best is Better than First" (2001).
Each partition streams its documents through a fixed number of open windows (bins), which bounds
memory use. Only the windows still open at the end of a partition are shuffled and merged.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import count
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelfwatch.llm.frames import text_of
from shelfwatch.llm.tokenization import ID_TYPE, Vocabulary
from shelfwatch.sources.storage import materialize_to_parquet

_INT_COLUMNS = ("sequence_id", "offset", "doc_id", "doc_tokens", "start", "length")
_PIECES_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _INT_COLUMNS), ("ids", pa.binary())]
)
# Sequence id layout, from high to low bits: task id, 1-bit merged-leftovers flag, 32-bit counter.
_MERGED, _TASK_SHIFT = 2**32, 33


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings: up to `capacity` tokens per sequence and `open_windows` bins per partition.

    A document is split only if it exceeds the capacity, or to fill a sequence that would otherwise
    need more than `max_padding` padding tokens. Each merge task combines the leftovers of
    `merge_partitions` partitions.
    """

    capacity: int = 2048
    open_windows: int = 128
    max_padding: int = 16
    merge_partitions: int = 16

    def __post_init__(self):
        if not 0 <= self.max_padding < self.capacity:
            raise ValueError(
                "max_padding must be at least 0 and less than the capacity"
            )
        if min(self.open_windows, self.merge_partitions) < 1:
            raise ValueError("open_windows and merge_partitions must be positive")


class _Piece(NamedTuple):
    doc_id: int | None
    doc_tokens: int
    start: int
    length: int
    ids: bytes

    def part(self, start: int, length: int) -> "_Piece":
        ids = self.ids[start * ID_TYPE.itemsize : (start + length) * ID_TYPE.itemsize]
        return self._replace(
            start=self.start + start, length=len(ids) // ID_TYPE.itemsize, ids=ids
        )


@dataclass
class _Window:
    room: int
    pieces: list[_Piece] = field(default_factory=list)

    def add(self, piece: _Piece) -> None:
        self.pieces.append(piece)
        self.room -= piece.length

    def fill_from(self, piece: _Piece) -> _Piece:
        """Add as much of `piece` as fits and return the remainder."""
        remainder = piece.part(self.room, piece.length)
        self.add(piece.part(0, self.room))
        return remainder


class _Packer:
    """Tracks open windows, sorted fullest first, and closed windows that are yet to be emitted."""

    def __init__(self, config: PackingConfig):
        self.packing = config
        self.open: list[_Window] = []
        self.closed: list[_Window] = []

    def best_fit(self, piece: _Piece) -> bool:
        """Add `piece` to the fullest open window that fits it, and return whether one was found."""
        index = bisect_left(self.open, piece.length, key=attrgetter("room"))
        if fits := index < len(self.open):
            self.put(piece, self.open.pop(index))
        return fits

    def put(self, piece: _Piece, window: _Window | None = None) -> None:
        """Add `piece` to `window`, or to a new window if none is given."""
        window = window or _Window(self.packing.capacity)
        window.add(piece)
        if window.room:
            insort(self.open, window, key=attrgetter("room"))
        else:
            self.closed.append(window)

    def stream(self, piece: _Piece) -> None:
        """Pack one incoming piece, evicting the fullest window if needed to open a new one."""
        if self.best_fit(piece):
            return
        if (
            len(self.open) == self.packing.open_windows
            and piece.length < self.packing.capacity
        ):
            fullest = self.open.pop(0)
            self.closed.append(fullest)
            if fullest.room > self.packing.max_padding:
                self.stream(fullest.fill_from(piece))
                return
        self.put(piece)

    def merge(self, pieces: list[_Piece]) -> None:
        """Pack `pieces`, given longest first, into as few windows as the padding limit allows."""
        usable_capacity = self.packing.capacity - self.packing.max_padding
        num_windows = math.ceil(sum(piece.length for piece in pieces) / usable_capacity)
        for piece in pieces:
            while not self.best_fit(piece):
                if len(self.open) + len(self.closed) < num_windows:
                    self.open.append(_Window(self.packing.capacity))
                else:
                    self.closed.append(self.open.pop())
                    piece = self.closed[-1].fill_from(piece)


def _to_record_batch(
    windows: Iterable[_Window], sequence_ids: Iterator[int]
) -> pa.RecordBatch:
    rows = []
    for window, sequence_id in zip(windows, sequence_ids):
        offset = 0
        for piece in window.pieces:
            rows.append((sequence_id, offset, *piece))
            offset += piece.length
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_PIECES_SCHEMA)))


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenise and pack all documents, and return one row per piece.

    A piece is a slice of `length` tokens from position `start` of document `doc_id`, which has
    `doc_tokens` tokens in total. It is stored at `offset` in sequence `sequence_id`, and `ids` holds
    its token ids as little-endian unsigned 32-bit integers. Sequence ids are unique but not
    consecutive, and depend on how `docs` is partitioned.

    A null or empty text encodes to just the end-of-text token, and a long text spans several
    sequences. Duplicate rows are packed separately and null ids are preserved. Ties between equally
    full windows go to the one that reached that fill level first. Other columns are ignored, and
    empty input gives empty output.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_id = TaskContext.get().partitionId() << _TASK_SHIFT
        packer = _Packer(config)
        sequence_ids = count(first_id)
        for batch in batches:
            token_ids, bounds = vocabulary.encode(batch["text"])
            offsets = bounds.tolist()
            for doc_id, doc_start, doc_end in zip(
                batch["doc_id"].to_pylist(), offsets, offsets[1:]
            ):
                for chunk_start in range(doc_start, doc_end, config.capacity):
                    chunk = token_ids[
                        chunk_start : min(chunk_start + config.capacity, doc_end)
                    ]
                    packer.stream(
                        _Piece(
                            doc_id,
                            doc_end - doc_start,
                            chunk_start - doc_start,
                            len(chunk),
                            chunk.tobytes(),
                        )
                    )
            yield _to_record_batch(packer.closed, sequence_ids)
            packer.closed.clear()
        yield _to_record_batch(packer.open, count(first_id + _MERGED))

    def merge_leftovers(key: tuple, leftovers: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            ("sequence_id", "ascending"),
            ("offset", "ascending"),
        ]
        rows = leftovers.sort_by(sort_keys).select(_Piece._fields).to_pylist()
        packer = _Packer(config)
        packer.merge([_Piece(**row) for row in rows])
        sequence_ids = count((key[0].as_py() << _TASK_SHIFT) + _MERGED)
        return pa.Table.from_batches(
            [_to_record_batch(packer.closed + packer.open, sequence_ids)]
        )

    schema = from_arrow_schema(_PIECES_SCHEMA)
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_of().alias("text")
    )
    pieces = materialize_to_parquet(texts.mapInArrow(pack_partition, schema), "pieces")
    is_leftover = F.col("sequence_id").bitwiseAND(_MERGED) != 0
    merge_task_id = F.floor(
        F.shiftright("sequence_id", _TASK_SHIFT) / config.merge_partitions
    )
    leftovers = (
        pieces.filter(is_leftover).withColumn("task", merge_task_id).groupBy("task")
    )
    return pieces.filter(~is_leftover).union(
        leftovers.applyInArrow(merge_leftovers, schema)
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its `length`, `doc_ids`, `offsets` and concatenated `ids`.

    Token ids are padded to `capacity` unless the sequence length is a power of two.
    """
    sorted_parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    length = F.col("length")
    padded_bytes = (
        F.when(F.bit_count(length) == 1, length).otherwise(capacity) * ID_TYPE.itemsize
    )
    token_ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padding = F.lit(pad_id.to_bytes(ID_TYPE.itemsize, "little"))
    return (
        pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_parts)
        .select(
            "sequence_id",
            "length",
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
            F.rpad(token_ids, padded_bytes.cast("int"), padding).alias("ids"),
        )
    )
