"""Intermediate tables in the cluster's shared checkpoint folder.

A written table cuts lineage, survives the loss of any executor and has a known size, which later
steps use to choose between broadcasting and shuffling.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, wraps

from pyspark.sql import DataFrame, SparkSession

from dialyield.sources import files
from dialyield.sources.session import PARQUET_DEFAULTS, session_defaults

# Once a table is written, the shuffles that led to it are dead weight on the executors' disks.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scoped_folder: ContextVar[str | None] = ContextVar("scoped_folder", default=None)


@cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="dialyield-", ignore_cleanup_errors=True)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset. It then gets a temporary folder that lasts as long as
    the process.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if not context.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _get_local_temp_folder().name


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A path in the shared folder that nothing has used yet."""
    return files.join(
        _scoped_folder.get() or get_shared_folder(spark), f"{label}-{uuid.uuid4().hex}"
    )


def write_and_reload(frame: DataFrame, path: str, **options: str) -> DataFrame:
    """Write ``frame`` as a new Parquet table and return it as stored."""
    spark = frame.sparkSession
    with session_defaults(spark, PARQUET_DEFAULTS | _SHUFFLE_CLEANUP_CONF):
        frame.write.options(**options).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def materialize(frame: DataFrame, label: str, **options: str) -> DataFrame:
    """Compute ``frame`` once, for steps that read it several times."""
    return write_and_reload(
        frame, new_scratch_path(frame.sparkSession, label), **options
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Keep the block's intermediate tables in a new folder, and remove that folder afterwards.

    DataFrames built in the block must be stored elsewhere or consumed before it ends.
    """
    folder = files.OwnedFolder(spark, new_scratch_path(spark, "scratch"))
    token = _scoped_folder.set(folder.path)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()


def frees_scratch(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make a step store its result and remove the intermediate tables that led to it.

    The step's first argument is the session or a DataFrame.
    """

    @wraps(step)
    def run(first: SparkSession | DataFrame, *args, **kwargs) -> DataFrame:
        spark = first.sparkSession if isinstance(first, DataFrame) else first
        path = new_scratch_path(spark, step.__name__.strip("_"))
        with scratch_scope(spark):
            return write_and_reload(step(first, *args, **kwargs), path)

    return run
