"""Hadoop file system helpers for operations that the DataFrame API does not provide."""

from pyspark.sql import DataFrame, SparkSession


def join(base_path: str, *parts: str) -> str:
    """Append path components to a local path or a URI."""
    return "/".join([str(base_path).rstrip("/"), *parts])


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the files under ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def has_partitions(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains partition directories.

    A partitioned write of an empty DataFrame produces no data files, so no schema is stored.
    """
    return any("=" in name for name in list_folder(spark, path))


def get_file_stats(spark: SparkSession, path: str) -> dict[str, tuple[int, int]]:
    """Return the size and modification time of each directory entry, using a single listing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return {
        status.getPath().getName(): (status.getLen(), status.getModificationTime())
        for status in fs.listStatus(hadoop_path)
    }


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total input size of ``df`` from plan statistics, without running a Spark job.

    The estimate is very large if the size of any input is unknown.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).computeStats().sizeInBytes()))
        for i in range(leaves.size())
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


class OwnedFolder:
    """A directory that this process created and can therefore safely delete."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._system, self._location = _resolve_hadoop_path(spark, path)
        if self._system.exists(self._location):
            raise FileExistsError(path)
        self._system.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._system.delete(self._location, True)
