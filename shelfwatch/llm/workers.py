"""Helpers for running this package's Arrow UDFs in the executors' Python workers."""

import ctypes
import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterator
from contextlib import suppress
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from shelfwatch.sources import storage

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE_DIR = Path(__file__).parents[1]
_shipped_to = weakref.WeakSet()
_ship_lock = threading.Lock()


def _build_package_archive() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to all current and future executors and limit the Arrow batch size.

    A worker needs tens of bytes of memory per byte of input text, so batches are capped at 2 MiB
    unless the session already configures a limit.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, 2 * 2**20)
    with _ship_lock:
        if spark.sparkContext not in _shipped_to:
            path = f"{storage.create_temp_folder(spark, 'code')}/{_PACKAGE_DIR.name}-workers.zip"
            storage.write_bytes(spark, path, _build_package_archive())
            spark.sparkContext.addPyFile(path)
            _shipped_to.add(spark.sparkContext)


def release_memory() -> None:
    """Return freed memory to the OS. The Arrow and glibc allocators would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    with suppress(OSError):
        ctypes.CDLL("libc.so.6").malloc_trim(0)


def batch_udf(
    spark: SparkSession, func: Callable, return_type: str, per_task: bool = False
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` to each batch of a single column.

    With `per_task`, `func` is called once per task with an iterator of tuples of column arrays.
    Workers are reused across tasks, so each task ends by calling `release_memory`.
    """

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        yield from func(batches) if per_task else map(func, batches)
        release_memory()

    prepare_workers(spark)
    return F.arrow_udf(process_batches, return_type)
