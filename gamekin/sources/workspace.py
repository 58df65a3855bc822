"""Intermediate tables and scratch space in the shared folder named by `spark.checkpoint.dir`."""

import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, partial, wraps
from tempfile import TemporaryDirectory

from pyspark.sql import DataFrame, SparkSession

from gamekin.session import STEP_SETTINGS, is_local, settings_applied, run_concurrently

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_local_dir_lock = threading.Lock()
# The tables written so far in the innermost `temporary_tables` block.
_temporary_tables: ContextVar[list[tuple[SparkSession, str]]] = ContextVar(
    "temporary_tables"
)


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's directory on storage shared by all executors.

    Only a local session, which runs on a single machine, falls back to a temporary directory.
    """
    base_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        with _local_dir_lock:
            base_dir = _get_local_temp_dir().name
    return f"{base_dir.rstrip('/')}/gamekin-{spark.sparkContext.applicationId}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def create_scratch_database(spark: SparkSession) -> str:
    """Create an empty database in the shared directory and return its name."""
    name = f"gamekin_{uuid.uuid4().hex}"
    location = new_scratch_path(spark, "database").replace("'", "\\'")
    spark.sql(f"CREATE DATABASE {name} LOCATION '{location}'")
    return name


def new_scratch_table_name(spark: SparkSession, name: str) -> str:
    """Return the qualified name for table `name` in a new scratch database."""
    return f"{create_scratch_database(spark)}.{name}"


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write `rows` to Parquet and read them back, so the result survives executor loss.

    Unlike `DataFrame.checkpoint`, this allows column pruning and gives the optimizer the actual
    size for broadcast decisions, rather than an estimate whose error compounds across iterations.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "rows")
    _temporary_tables.get([]).append((spark, path))
    with settings_applied(spark, STEP_SETTINGS):
        rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )


@contextmanager
def temporary_tables() -> Iterator[list[tuple[SparkSession, str]]]:
    """Delete the tables materialized inside a `with` block on exit, even after an exception."""
    temp_tables: list[tuple[SparkSession, str]] = []
    token = _temporary_tables.set(temp_tables)
    try:
        yield temp_tables
    finally:
        _temporary_tables.reset(token)
        for spark, path in temp_tables:
            hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
            hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
                hadoop_path, True
            )


def stored(compute: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to materialize its result and delete its intermediate tables."""

    @wraps(compute)
    def wrapper(*args, **kwargs) -> DataFrame:
        with temporary_tables() as temp_tables:
            result = materialize(compute(*args, **kwargs))
            result_table = temp_tables.pop()
        _temporary_tables.get([]).append(result_table)
        return result

    return wrapper


@cache
def _get_local_temp_dir() -> TemporaryDirectory:
    """Return a temporary directory that lasts until the process exits."""
    return TemporaryDirectory(prefix="gamekin-", ignore_cleanup_errors=True)
