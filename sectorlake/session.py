"""Spark session settings and shared storage locations.

Jobs that persist tables (the warehouse, staging, stream checkpoints) write under
the folder the cluster names in ``spark.checkpoint.dir``.  That folder must be
on shared storage (HDFS, S3, ...) on a real cluster; the library never falls back
to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job of the package assumes.  AQE re-plans joins from measured
# sizes (broadcasting only sides proven small at run time), coalesces small
# shuffle partitions and splits skewed ones.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "sectorlake",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the package defaults, plus ``conf`` overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared scratch folder (``spark.checkpoint.dir``).

    Raises when the session names none, so that no job silently writes to a
    folder only one machine can see.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example hdfs:///tmp/checkpoints) before running jobs that "
            "write tables")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def new_run_dir(spark: SparkSession, prefix: str) -> str:
    """A fresh folder name under the shared folder, unique to this run."""
    return f"{shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def written(rows: DataFrame, prefix: str) -> DataFrame:
    """Write rows to a new shared folder and return what reads them.

    Plans built on it know the true size of the rows.
    """
    spark = rows.sparkSession
    target = new_run_dir(spark, prefix)
    rows.write.parquet(target)
    return spark.read.schema(rows.schema).parquet(target)


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    fs, hadoop_path = _fs_and_path(spark, path)
    return bool(fs.exists(hadoop_path))


def delete_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created (callers pass only such folders)."""
    fs, hadoop_path = _fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        fs.delete(hadoop_path, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker file (overwriting), e.g. a progress record."""
    fs, hadoop_path = _fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the files directly inside ``folder`` (empty when it does not exist)."""
    fs, hadoop_path = _fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().toString() for status in fs.listStatus(hadoop_path)
            if status.isFile()]


def list_dirs(spark: SparkSession, folder: str) -> list[str]:
    """Names of the folders directly inside ``folder`` (empty when it does not exist)."""
    fs, hadoop_path = _fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)
            if status.isDirectory()]


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small marker file, or None when it does not exist."""
    fs, hadoop_path = _fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(hadoop_path)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
