"""Session settings, the shared checkpoint folder and per-run scratch folders."""

from __future__ import annotations

import uuid
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for. Adaptive execution re-plans at run time:
# it coalesces small shuffle partitions, splits skewed join partitions (a hot
# placeholder ID can hold a large share of all rows) and switches to broadcast
# joins once a side is known to be small.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A session with the recommended settings, for local runs and tests."""
    builder = SparkSession.builder.master(master).appName("rosterkit")
    settings = dict(RECOMMENDED_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings["spark.ui.enabled"] = "false"
    settings["spark.ui.showConsoleProgress"] = "false"
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def hadoop_path(spark: SparkSession, path: str):
    """The file system that holds ``path``, and ``path`` as it names it."""
    named = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = named.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(named)


def _one_machine(master: str) -> bool:
    return master == "local" or master.startswith("local[")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    Taken from the SparkContext or from ``spark.checkpoint.dir``. Without
    either it lies in Hadoop's own temporary folder on the default file system.
    If that is a disk of this machine while executors run elsewhere, the
    setting is missing and the call fails.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        _, folder = hadoop_path(spark, sc._jsc.hadoopConfiguration().get("hadoop.tmp.dir") + "/rosterkit")
        configured = folder.toString()
        if configured.startswith("file:") and not _one_machine(sc.master):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: jobs that stage data need a "
                "shared folder reachable from every executor"
            )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder name under the checkpoint root for one run's data."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{label}-{uuid.uuid4().hex}"


def output_root(spark: SparkSession, source: str = "") -> str:
    """Where entry-point jobs publish their tables: ``rosterkit.output.dir``, or a folder
    under the session's checkpoint root if it is not set. Tables made from different
    ``source`` folders lie apart; a later run over the same one replaces them."""
    root = spark.conf.get("rosterkit.output.dir", None) or checkpoint_root(spark) + "/output"
    return f"{root.rstrip('/')}/{source_name(source)}" if source else root.rstrip("/")


def source_name(source: str) -> str:
    """A folder name for what belongs to one source path: its last part and a digest."""
    parts = [p for p in source.rstrip("/").split("/") if p]
    last = "".join(c if c.isalnum() or c in ".-" else "-" for c in parts[-1]) if parts else "root"
    return f"{last}-{sha256(source.rstrip('/').encode()).hexdigest()[:12]}"


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint root and read it back.

    Later steps read that copy instead of computing ``df`` again, also after
    executors are lost. The folder is deleted when the session's JVM ends, or
    earlier by :func:`remove_staged`.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    fs, folder = hadoop_path(spark, path)
    fs.deleteOnExit(folder)
    staged = spark.read.schema(df.schema).parquet(path)
    staged._staged_path = path
    return staged


def remove_staged(*tables: DataFrame) -> None:
    """Delete the folders of tables that :func:`stage` returned."""
    for table in tables:
        remove_path(table.sparkSession, table._staged_path)


def remove_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created earlier in the same run."""
    fs, folder = hadoop_path(spark, path)
    fs.delete(folder, True)


def input_version(spark: SparkSession, path: str) -> str:
    """A text that changes whenever files under ``path`` do: their names, sizes
    and times of change."""
    fs, folder = hadoop_path(spark, path)
    files, found = fs.listFiles(folder, True), []
    while files.hasNext():
        status = files.next()
        found.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    return sha256("\n".join(sorted(found)).encode()).hexdigest()
