"""Reading and writing warehouse layer tables (Bronze, Silver, Gold).

Tables are Parquet folders.  A folder written by one Spark job carries a
``_SUCCESS`` marker once the job has committed, which is how restartable jobs
tell a finished stage from one that stopped half-way.  Plain Parquet has no
transaction log: a reader that lists a folder while a job rewrites it may see
a mix, so jobs write each new state to a new folder and readers pick the last
committed one.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

COMPRESSION = "zstd"  # stores the hexadecimal digits of hash keys in half their length


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a table folder was fully written by a committed job."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def file_state(spark: SparkSession, path: str) -> tuple:
    """Names, sizes and modification times of the files of a table (one listing, nothing read)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return ()
    files = fs.listStatus(p) if fs.getFileStatus(p).isDirectory() else [fs.getFileStatus(p)]
    return tuple(sorted((f.getPath().toString(), f.getLen(), f.getModificationTime()) for f in files))


def child_folders(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names of the sub-folders of ``path`` starting with ``prefix``."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p)
                  if s.isDirectory() and s.getPath().getName().startswith(prefix))


def committed_children(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names of committed sub-folders of ``path`` starting with ``prefix``."""
    return [name for name in child_folders(spark, path, prefix)
            if is_committed(spark, f"{path.rstrip('/')}/{name}")]


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: Sequence[str] = (), fmt: str = "parquet",
                dynamic_partitions: bool = True) -> None:
    """Write a layer table.

    With ``partition_by``, overwrite replaces only the partitions present in
    ``df`` and keeps the others, unless ``dynamic_partitions`` is false, in
    which case the whole table is replaced (and marked committed as a whole).
    """
    writer = df.write.format(fmt).mode(mode)
    if fmt == "parquet":
        writer = writer.option("compression", COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
        writer = writer.option("partitionOverwriteMode",
                               "dynamic" if dynamic_partitions else "static")
    writer.save(path)


def write_uncommitted(df: DataFrame, path: str) -> None:
    """Write a layer table that counts as unfinished until :func:`commit`, so it can be checked first."""
    df.write.mode("overwrite").option("compression", COMPRESSION).option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(path)


def commit(spark: SparkSession, path: str) -> None:
    """Mark a table folder as fully written."""
    fs, marker = _fs_path(spark, f"{path.rstrip('/')}/_SUCCESS")
    fs.create(marker, True).close()


def write_counted(df: DataFrame, path: str, **options) -> int:
    """Write a layer table and return the rows written, counted during the write."""
    from pyspark.sql import Observation
    from pyspark.sql import functions as F
    observed = Observation(f"rows_{uuid.uuid4().hex}")
    write_table(df.observe(observed, F.count(F.lit(1)).alias("n")), path, **options)
    return int(observed.get["n"])


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(path)
