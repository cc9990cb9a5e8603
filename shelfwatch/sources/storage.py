"""Shared cluster storage utilities: temporary folders, checkpoints and file listings."""

import math
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# Below this size, an extra table scan costs more than it can save.
SMALL_TABLE_BYTES = 8 * 2**20
# Matches data files and partition folders; readers ignore all other names.
DATA_FILE_GLOB = "[!_.]*"


def _get_hadoop_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for a path with any URI scheme."""
    hadoop_path = _get_hadoop_class(spark, "Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def file_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def estimate_input_bytes(df: DataFrame) -> float:
    """Sum the input file sizes of `df`; return infinity for no files or at least one per core."""
    spark, files = df.sparkSession, df.inputFiles()
    if not 0 < len(files) < spark.sparkContext.defaultParallelism:
        return math.inf
    return sum(file_bytes(spark, unquote(file)) for file in files)


def is_small(df: DataFrame) -> bool:
    """Return whether `df` is known to read only a few small files."""
    return estimate_input_bytes(df) <= SMALL_TABLE_BYTES


def get_path_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a metadata-only fingerprint that changes if files under `path` are added or resized."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return "missing"
    summary = fs.getContentSummary(hadoop_path)
    status = fs.getFileStatus(hadoop_path)
    return (
        f"{status.getModificationTime()}-{summary.getFileCount()}-{summary.getLength()}"
    )


def _children(spark: SparkSession, folder: str, pattern: str) -> Iterator[str]:
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if fs.exists(hadoop_path):
        for status in fs.listStatus(
            hadoop_path, _get_hadoop_class(spark, "GlobFilter")(pattern)
        ):
            yield status.getPath().getName()


def list_child_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """List the entry names in a folder that match a glob pattern; empty if the folder is missing."""
    return list(_children(spark, folder, pattern))


def get_first_child_name(spark: SparkSession, folder: str, pattern: str) -> str:
    """Return an arbitrary name from `list_child_names`, or an empty string if none match."""
    return next(_children(spark, folder, pattern), "")


def list_data_names(spark: SparkSession, folder: str) -> list[str]:
    """List the names of the data files and partitions in a folder."""
    return list_child_names(spark, folder, DATA_FILE_GLOB)


def get_data_file_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Map a folder's data file names to their sizes in bytes, using one non-recursive listing."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return {}
    statuses = fs.listStatus(
        hadoop_path, _get_hadoop_class(spark, "GlobFilter")(DATA_FILE_GLOB)
    )
    return {
        status.getPath().getName(): status.getLen()
        for status in statuses
        if status.isFile()
    }


def to_absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its scheme, in the form that Spark readers accept."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder within its file system. `target` must not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, target)
    parent = hadoop_path.getParent()
    if not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(_get_hadoop_class(spark, "Path")(source), hadoop_path):
        raise OSError(f"could not move {source} to {target}")


def to_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return a fully qualified URI that resolves the same way on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small new file atomically."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = _get_hadoop_class(spark, "Path")(
        hadoop_path.getParent(), f".{uuid.uuid4().hex}.draft"
    )
    write_path = temp_path if content else hadoop_path
    with closing(fs.create(write_path, False)) as stream:
        stream.write(content)
    if content and not fs.rename(write_path, hadoop_path):
        raise OSError(f"could not write {path}")


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


class WorkFolder:
    """Context manager for a temporary folder under `parent`, deleted on exit unless `is_needed`."""

    def __init__(self, spark: SparkSession, parent: str, purpose: str = "work"):
        self.path = f"{parent}/{purpose}-{uuid.uuid4().hex}"
        self.is_needed = False
        self._file_system, self._location = _get_fs_and_path(spark, self.path)

    def __enter__(self) -> "WorkFolder":
        self._file_system.mkdirs(self._location)
        return self

    def __exit__(self, *_) -> None:
        if not self.is_needed:
            self._file_system.delete(self._location, True)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder below `spark.checkpoint.dir`, which all executors can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder is None and sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(folder or tempfile.mkdtemp(prefix="shelfwatch-"))
    return sc.getCheckpointDir()


def create_temp_folder(spark: SparkSession, purpose: str) -> str:
    """Create a temporary folder on shared storage that is deleted on application exit."""
    folder = f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint `df` for reuse without recomputation. The checkpoint survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def observe_row_count(df: DataFrame) -> tuple[DataFrame, Observation]:
    """Return `df` and an observation whose `rows` metric holds the row count after a write."""
    observation = Observation()
    return df.observe(observation, F.count("*").alias("rows")), observation


def checkpoint_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint `df` and count its rows in a single pass."""
    observed_df, observation = observe_row_count(df)
    return checkpoint(observed_df), observation.get["rows"]


def materialize_to_parquet(
    df: DataFrame, purpose: str, read_session: SparkSession | None = None
) -> DataFrame:
    """Materialize `df` as Parquet, so downstream plans get pruning and accurate size statistics.

    The result is bound to `read_session`, which defaults to the session of `df`.
    """
    path = f"{create_temp_folder(df.sparkSession, purpose)}/rows"
    df.write.parquet(path)
    return (read_session or df.sparkSession).read.schema(df.schema).parquet(path)


@contextmanager
def temporary_table(df: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like `materialize_to_parquet`, but delete the temporary folder when the block exits."""
    spark = df.sparkSession
    with WorkFolder(spark, get_shared_folder(spark), purpose) as work_folder:
        df.write.parquet(f"{work_folder.path}/rows")
        yield spark.read.schema(df.schema).parquet(f"{work_folder.path}/rows")


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize `df` as Parquet, or checkpoint it if it is too small to benefit from pruning."""
    return checkpoint(df) if is_small(df) else materialize_to_parquet(df, purpose)
