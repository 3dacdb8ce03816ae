"""Helpers for creating a local Spark test session and inspecting its query plans and jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import chdir, contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from wharfline.runtime import STARTUP_SETTINGS, configure_session


def get_local_session(scratch_dir: Path) -> SparkSession:
    """Return the active session, or create one that stores its files in `scratch_dir` and retries failed tasks once."""
    spark_conf = STARTUP_SETTINGS | {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(scratch_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
    }
    builder = SparkSession.builder.master("local[*,2]").config(map=spark_conf)
    # Start in the scratch directory so that workers cannot import the library, as on a real cluster.
    with chdir(scratch_dir):
        spark = SparkSession.getActiveSession() or builder.getOrCreate()
    spark.sparkContext.setLogLevel("OFF")
    return configure_session(spark)


@contextmanager
def settings(spark: SparkSession, spark_conf: Mapping[str, str]) -> Iterator[None]:
    """Temporarily set Spark configs that are not already set. On exit they are unset, not restored."""
    for key, value in spark_conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in spark_conf:
            spark.conf.unset(key)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the executed plan once an action has run on the DataFrame."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def count_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run the action and return the number of Spark jobs it triggers."""
    sc, job_group_id = spark.sparkContext, uuid4().hex
    sc.setJobGroup(job_group_id, "counted")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group_id))
