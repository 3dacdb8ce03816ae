"""Session settings, shared scratch space and concurrent Spark actions."""

from __future__ import annotations

import sys
import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import TypeVar
from uuid import uuid4

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Exceptions that a Spark action raises when its job fails.
JOB_ERRORS = (Py4JJavaError, PySparkException)

# Recommended when creating a session for the loader; they cannot be set on a running session.
STARTUP_SETTINGS = {
    # A run generates several hundred classes, and each streaming micro-batch reuses the same ones.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every Column costs more than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Delete checkpoints once no DataFrame references them, so they do not accumulate in a long-running stream.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # An unattended job does not need the Spark UI.
    "spark.ui.enabled": "false",
}

# Required for correct results: dates are in UTC, and a duplicate JSON key keeps its last value.
_REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}
# These apply unless the session already has a value.
_TUNING_DEFAULTS = {
    # Split skewed join partitions even if a later stage then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this type has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A load writes a single day, so its rows need no sorting by partition.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Streams never drop late rows, so their state grows; keep it on disk and checkpoint only the changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_MAX_CONCURRENT_ACTIONS = 8
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_SCRATCH_PROPERTY = "wharfline.scratch"

Result = TypeVar("Result")


def configure_session(spark: SparkSession) -> SparkSession:
    """Configure a session for the loader, preserving any tuning settings that are already set."""
    # Spark would otherwise start one listing task per input path of a scan.
    defaults = _TUNING_DEFAULTS | {
        _LISTING_PARALLELISM_KEY: str(get_parallelism(spark))
    }
    missing_settings = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in (missing_settings | _REQUIRED_SETTINGS).items():
        spark.conf.set(key, value)
    register_helpers_by_value()
    # The loader maps headers to columns itself, so Spark would log a header/schema mismatch for every file.
    log4j = spark.sparkContext._jvm.org.apache.logging.log4j
    log4j.core.config.Configurator.setLevel(
        "org.apache.spark.sql.catalyst.csv.CSVHeaderChecker", log4j.Level.ERROR
    )
    return spark


def register_helpers_by_value() -> None:
    """Register this package for pickling by value, so that executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks that the cluster runs concurrently."""
    return spark.sparkContext.defaultParallelism


def get_default_file_system(spark: SparkSession) -> str:
    """Return the URI of the file system that Spark uses for paths without a scheme."""
    return spark.conf.get(
        "fs.defaultFS", None
    ) or spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS")


def _get_checkpoint_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (folder := sc.getCheckpointDir()) is not None:
        return folder
    shared_folder = spark.conf.get("spark.checkpoint.dir", None)
    if shared_folder is None and not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(shared_folder or tempfile.mkdtemp(prefix="wharfline-"))
    return sc.getCheckpointDir()


def new_scratch_folder_uri(spark: SparkSession, prefix: str) -> str:
    """The URI of an unused folder below `spark.checkpoint.dir`."""
    parent = spark.sparkContext.getLocalProperty(
        _SCRATCH_PROPERTY
    ) or _get_checkpoint_folder(spark)
    return f"{parent}/{prefix}-{uuid4().hex[:12]}"


@contextmanager
def passing_scratch(spark: SparkSession) -> Iterator[None]:
    """Put the scratch folders of a block and its parallel actions under a temporary folder, deleted on exit.

    Only materialized DataFrames can be used after the block.
    """
    sc = spark.sparkContext
    folder = new_scratch_folder_uri(spark, "run")
    previous_folder = sc.getLocalProperty(_SCRATCH_PROPERTY)
    sc.setLocalProperty(_SCRATCH_PROPERTY, folder)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCRATCH_PROPERTY, previous_folder)
        hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(folder)
        hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared checkpoint folder, so that it survives executor loss."""
    _get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def observe_metrics(
    rows: DataFrame, /, **metrics: str
) -> tuple[DataFrame, Observation]:
    """Return the DataFrame and an Observation of the named SQL aggregates, computed during its first action."""
    observation = Observation()
    return (
        rows.observe(
            observation, *[expr(f"{sql} AS {name}") for name, sql in metrics.items()]
        ),
        observation,
    )


def materialize_and_count(rows: DataFrame, condition: str) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and count the rows that match a SQL condition in the same pass."""
    rows, observation = observe_metrics(rows, found=f"count_if({condition})")
    return materialize(rows), observation.get["found"]


def materialize_with_size_stats(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet, so that Spark has accurate size statistics when planning a join.

    A small result can then be broadcast without shuffling the large side first.
    """
    folder = new_scratch_folder_uri(rows.sparkSession, "measured")
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def run_in_parallel(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def summarize_error(error: Exception) -> str:
    """Return the messages of an error's causes, or its own message if it has none, without stack frames."""
    causes = str(error).split("\nCaused by: ", 1)[-1]
    return "\n".join(
        dict.fromkeys(
            line
            for line in causes.splitlines()
            if line.strip() and not line.startswith("\t")
        )
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a small list of tuples via Arrow, so that Spark can read it without a Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
