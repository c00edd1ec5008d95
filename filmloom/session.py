"""Spark session helpers and the shared scratch storage that jobs use to truncate lineage."""

import io
import logging
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, closing, contextmanager
from pathlib import Path
from threading import Lock
from typing import Any
from weakref import WeakSet

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

logger = logging.getLogger(__name__)

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# A row's index within its source file. It distinguishes duplicate rows and is stable across retries.
ROW_INDEX_COL = "_metadata.row_index"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every Column triples the time to build wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_PACKAGE_DIR = Path(__file__).parent
_shipped_to = WeakSet()
_ship_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Query results do not depend on the default settings."""
    builder = SparkSession.builder.appName("filmloom")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def run_in_parallel(spark: SparkSession, *tasks: Callable[[], Any]) -> list:
    """Run independent tasks concurrently in driver threads to keep the cluster utilized.

    Returns their results in order. If one fails, the others finish before its error is raised.
    """
    with ThreadPoolExecutor(len(tasks)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
    return [future.result() for future in futures]


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_storage_partitions(spark: SparkSession) -> int:
    """Return the partition count for buckets and caches, which Spark never coalesces.

    On a single machine it is capped at the core count, since more would only add overhead.
    """
    sc = spark.sparkContext
    num_partitions = get_shuffle_partitions(spark)
    return (
        min(num_partitions, sc.defaultParallelism)
        if sc.master.startswith("local")
        else num_partitions
    )


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, so that every process resolves it the same way."""
    file_system, path = get_fs_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def has_data(spark: SparkSession, location: str) -> bool:
    """Return whether a path contains anything besides hidden files, which failed writes leave."""
    return next(list_visible_names(spark, location), None) is not None


def list_visible_names(spark: SparkSession, location: str) -> Iterator[str]:
    """Lazily yield the non-hidden entry names in a directory, or nothing if it does not exist."""
    file_system, path = get_fs_and_path(spark, location)
    if file_system.exists(path):
        statuses = file_system.listStatusIterator(path)
        while statuses.hasNext():
            if not (name := statuses.next().getPath().getName()).startswith(("_", ".")):
                yield name


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a directory accessible to all executors. It is deleted when the application exits."""
    folder = f"{_get_scratch_root(spark)}/filmloom-{prefix}-{uuid.uuid4().hex}"
    file_system, path = get_fs_and_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


def write_scratch_file(spark: SparkSession, name: str, content: bytes) -> str:
    """Write a small file to shared scratch storage and return its path."""
    file_system, path = get_fs_and_path(
        spark, f"{create_scratch_dir(spark, 'file')}/{name}"
    )
    with closing(file_system.create(path)) as stream:
        stream.write(content)
    return path.toString()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, so they need not install it.

    Does nothing if the package was submitted as an archive, since the executors already have it.
    """
    with _ship_lock:
        if spark.sparkContext in _shipped_to or not _PACKAGE_DIR.is_dir():
            return
        with zipfile.ZipFile(buffer := io.BytesIO(), "w") as archive:
            for source_file in _PACKAGE_DIR.rglob("*.py"):
                archive.write(source_file, source_file.relative_to(_PACKAGE_DIR.parent))
        spark.sparkContext.addPyFile(
            write_scratch_file(spark, "filmloom.zip", buffer.getvalue())
        )
        _shipped_to.add(spark.sparkContext)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a scratch table and return a DataFrame that reads from it.

    The table survives executor loss. Unlike a checkpoint, it also lets downstream plans prune
    columns and choose join strategies based on its actual size.
    """
    return _write_and_read_back(df, create_scratch_dir(df.sparkSession, "stage"))


@contextmanager
def temporary_tables() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a variant of `materialize` whose scratch tables are deleted when the block exits.

    Use this for recurring work, such as streaming micro-batches, so that tables do not accumulate.
    """
    with ExitStack() as cleanup_stack:

        def materialize_temp(df: DataFrame) -> DataFrame:
            folder = create_scratch_dir(df.sparkSession, "held")
            file_system, path = get_fs_and_path(df.sparkSession, folder)
            cleanup_stack.callback(file_system.cancelDeleteOnExit, path)
            cleanup_stack.callback(file_system.delete, path, True)
            return _write_and_read_back(df, folder)

        yield materialize_temp


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few metadata rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def _write_and_read_back(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder, mode="append")
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _get_scratch_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="filmloom-"))
        root = spark.sparkContext.getCheckpointDir()
        logger.info(
            "%s is not set; this local session uses %s", CHECKPOINT_DIR_KEY, root
        )
    return qualify_path(spark, root)


def get_fs_and_path(spark: SparkSession, location: str) -> tuple:
    """Return the Hadoop `FileSystem` and `Path` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
