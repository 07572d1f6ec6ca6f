"""Session helpers: building a session and locating the shared work folder."""

from __future__ import annotations

import functools
import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Settings the warehouse jobs are tuned for.  Adaptive execution re-plans
# joins and coalesces shuffle partitions at run time, aiming at the advisory
# size rather than at keeping every core busy on tiny partitions, and splits
# skewed join partitions as a second line of defence behind the explicit
# hot-key handling.  Scans are split into 256 MB pieces.  On a large cluster
# set ``spark.sql.shuffle.partitions`` to a few times the total core count
# (adaptive execution then merges what is too small).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "strata",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the warehouse's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder shared by all executors, as named by ``spark.checkpoint.dir``.

    Lineage is cut and intermediate tables are written here.  On a local
    master with no folder configured, a private folder is created and
    registered as the checkpoint folder; on a cluster the setting is required,
    since a machine-local folder would not be visible to the executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="strata-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


@functools.lru_cache(maxsize=1)
def _code_fingerprint() -> str:
    """Digest of this package's source, so tables built by other code are not reused."""
    digest = hashlib.sha1()
    package = os.path.dirname(os.path.abspath(__file__))
    for folder, subfolders, files in os.walk(package):
        subfolders.sort()
        for name in sorted(files):
            if name.endswith((".py", ".sql")):
                with open(os.path.join(folder, name), "rb") as fh:
                    digest.update(name.encode())
                    digest.update(fh.read())
    return digest.hexdigest()[:8]


def _source_signature(spark: SparkSession, source_root: str) -> str:
    """Names, sizes and modification times of the entries under ``source_root``.

    Metadata only: one listing of the folder, no data read.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(source_root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return ""
    entries = sorted(f"{st.getPath().getName()}:{st.getLen()}:{st.getModificationTime()}"
                     for st in fs.listStatus(path))
    return "|".join(entries)


def lake_root(spark: SparkSession, source_root: str) -> str:
    """Default folder for the layers built from the sources under ``source_root``.

    The setting ``spark.strata.lake`` names a lasting place: there the layers stay
    over deliveries and releases, and jobs add what has arrived since.

    Without it the lake lies in the shared folder.  Each set of sources (their location and the
    state of their files) and each version of the code gets its own lake, so
    runs over different or changed inputs, or by different code, never share
    tables, while a rerun of the same job finds the tables its earlier attempt
    committed.
    """
    located = source_root if "://" in source_root else os.path.abspath(source_root)
    lasting = spark.conf.get("spark.strata.lake", None)
    if lasting:
        shared_dir(spark)
        return f"{lasting.rstrip('/')}/{hashlib.sha1(located.encode()).hexdigest()[:12]}"
    key = f"{located}#{_source_signature(spark, source_root)}"
    digest = hashlib.sha1(key.encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/lake-{digest}-{_code_fingerprint()}"
