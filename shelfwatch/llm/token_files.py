"""Read and write a corpus as flat token id files that can be memory-mapped.

A folder holds one part per range of document ids. Part files are little-endian and have no header:

- `<part>.tokens`: the concatenated token ids of the part's documents, as uint16 if every id in the
  vocabulary fits and uint32 otherwise.
- `<part>.offsets`: each document's start offset in that file, plus the final end offset, measured
  in tokens, as uint64.
- `<part>.doc_ids`: each document's id, as int64.

The JSON table `manifest` is written last and lists each part with the total token and document
counts of all preceding parts. Each task attempt writes under a unique name and only successful
attempts are listed, so orphaned files from failed or duplicate attempts are never read.
"""

import math
import re
import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.frames import sort_by_doc_id, text_of
from shelfwatch.llm.tokenization import ID_TYPE, Vocabulary
from shelfwatch.llm.words import lengths_to_bounds
from shelfwatch.llm.workers import prepare_workers
from shelfwatch.sources import storage

# `unnamed` counts documents with a null `doc_id`, which sort first in their part.
_PART_SCHEMA = "part string, id_bytes long, documents long, unnamed long, tokens long"
_MANIFEST_SCHEMA = f"{_PART_SCHEMA}, documents_before long, tokens_before long"
_TOKENS_PER_BATCH = 2**20
_TEXT_BYTES_PER_PART = 256 * 2**20


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _open(uri: str) -> pa.NativeFile:
    """Memory-map a local file, or open a remote file for range reads."""
    file_system, path = _resolve_filesystem(uri)
    if isinstance(file_system, fs.LocalFileSystem):
        return pa.memory_map(path)
    return file_system.open_input_file(path)


def _read_array(file: pa.NativeFile, dtype: str, start: int, stop: int) -> np.ndarray:
    """Read elements `[start, stop)` of a flat file. Zero-copy if the file is memory-mapped."""
    itemsize = np.dtype(dtype).itemsize
    file.seek(start * itemsize)
    return np.frombuffer(
        file.read_buffer((stop - start) * itemsize), dtype, stop - start
    )


def _write_part(
    batches: Iterator[pa.RecordBatch], folder: str, vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    name = f"part-{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}"
    id_bytes = 2 if vocabulary.largest_id < 2**16 else 4
    part = {
        "part": name,
        "id_bytes": id_bytes,
        "documents": 0,
        "unnamed": 0,
        "tokens": 0,
    }
    file_system, path = _resolve_filesystem(folder)
    file_system.create_dir(path)
    with ExitStack() as stack:
        tokens_file, offsets_file, doc_ids_file = (
            stack.enter_context(
                file_system.open_output_stream(f"{path}/{name}.{extension}")
            )
            for extension in ("tokens", "offsets", "doc_ids")
        )
        offsets_file.write(bytes(8))
        for batch in chain([first_batch], batches):
            ids, bounds = vocabulary.encode(batch["text"])
            tokens_file.write(ids.astype(f"<u{id_bytes}"))
            offsets_file.write((part["tokens"] + bounds[1:]).astype("<u8"))
            doc_ids_file.write(batch["doc_id"].fill_null(0).to_numpy().astype("<i8"))
            part["documents"] += len(batch)
            part["unnamed"] += batch["doc_id"].null_count
            part["tokens"] += len(ids)
    yield pa.RecordBatch.from_pylist([part])


def _estimate_num_parts(texts: DataFrame) -> int:
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    min_parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(min_parts, math.ceil(total_bytes / _TEXT_BYTES_PER_PART))


def write_token_files(
    docs: DataFrame, folder: str, vocabulary: Vocabulary, parts: int | None = None
) -> None:
    """Tokenize all documents and write them to a new folder in ascending `doc_id` order.

    If `parts` is omitted, an extra scan sizes the output at one part per 256 MiB of text, with at
    least one part per shuffle partition. The folder must be accessible through Arrow from every
    executor: a shared mount, HDFS, S3 or GCS.

    A null or empty text is written as just the end-of-document token, and long texts are not
    truncated. Null ids sort first, and rows with duplicate ids are all written, with ties broken by
    text content. Other columns are ignored. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    if storage.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token files")
    uri = storage.to_qualified_uri(spark, folder)
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_of().alias("text")
    )
    sorted_texts = sort_by_doc_id(
        texts, F.col("text"), parts or _estimate_num_parts(texts)
    )
    written_parts = sorted_texts.mapInArrow(
        lambda batches: _write_part(iter(batches), uri, vocabulary), _PART_SCHEMA
    )
    manifest = written_parts.toArrow().sort_by("part")
    for count_col in ("documents", "tokens"):
        offsets = lengths_to_bounds(manifest[count_col].to_numpy())[:-1]
        manifest = manifest.append_column(f"{count_col}_before", pa.array(offsets))
    spark.createDataFrame(manifest).coalesce(1).write.json(f"{folder}/manifest")


def _read_part(part: dict, folder: str) -> Iterator[pa.RecordBatch]:
    with ExitStack() as stack:
        tokens_file, offsets_file, doc_ids_file = (
            stack.enter_context(_open(f"{folder}/{part['part']}.{extension}"))
            for extension in ("tokens", "offsets", "doc_ids")
        )
        bounds = _read_array(offsets_file, "<i8", 0, part["documents"] + 1)
        start = 0
        while start < part["documents"]:
            stop = int(np.searchsorted(bounds[:-1], bounds[start] + _TOKENS_PER_BATCH))
            batch_bounds = bounds[start : stop + 1]
            ids = _read_array(
                tokens_file, f"<u{part['id_bytes']}", batch_bounds[0], batch_bounds[-1]
            ).astype(ID_TYPE)
            null_mask = np.arange(start, stop) < part["unnamed"]
            columns = {
                "doc_id": pa.array(
                    _read_array(doc_ids_file, "<i8", start, stop).copy(), mask=null_mask
                ),
                "start": part["tokens_before"] + batch_bounds[:-1],
                "n_tokens": np.diff(batch_bounds),
                "ids": pa.array(
                    map(bytes, np.split(ids, batch_bounds[1:-1] - batch_bounds[0])),
                    pa.binary(),
                ),
            }
            yield pa.record_batch(columns)
            start = stop


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    Token ids are returned as packed little-endian uint32 values, regardless of their width on disk.
    """
    prepare_workers(spark)
    uri = storage.to_qualified_uri(spark, folder)

    def read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                yield from _read_part(part, uri)

    manifest = spark.read.schema(_MANIFEST_SCHEMA).json(f"{folder}/manifest")
    parts = manifest.repartition(max(manifest.count(), 1))
    return parts.mapInArrow(
        read_parts, "doc_id long, start long, n_tokens long, ids binary"
    )
