"""Spark session settings and the shared working folder.

Jobs that publish tables or keep streaming state write under the folder named by
``spark.checkpoint.dir``. On a cluster that folder must be on shared storage
(HDFS, S3, ABFS, ...), so every executor and a restarted driver see the same files.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
LOCAL_KEY = "sitrep.localWorkDir"


def build_session(
    master: str | None = None, shuffle_partitions: int | None = None, app_name: str = "sitrep"
) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and coalesces shuffle partitions from the sizes
    it measures at run time, which is how dimension joins become broadcasts only when
    the dimension turns out to be small. The session time zone is pinned so that
    date and timestamp text parses the same way everywhere. The master and the number of
    shuffle partitions stay as ``spark-submit`` or the cluster set them unless given here.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return (
        builder
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables, stream checkpoints and lineage cuts.

    Read from ``spark.checkpoint.dir``. Only a local-mode session without one gets
    a fresh private folder, kept for the life of the session; a cluster session
    without one is an error, since a machine-local folder would not survive the loss
    of the machine.
    """
    sc = spark.sparkContext
    path = sc.getConf().get(CHECKPOINT_KEY, None) or spark.conf.get(LOCAL_KEY, None)
    if path:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(path)
        return path.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder on shared storage")
    path = tempfile.mkdtemp(prefix="sitrep-")
    spark.conf.set(LOCAL_KEY, path)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back (a reliable checkpoint).

    Used where a result is read more than once or where a write replaces the files
    the plan reads. Makes sure the session has its checkpoint folder first.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def staged(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet to a new folder of the shared folder and read back.

    Like ``cut_lineage``, but readers can skip columns and row groups. For tables that several
    later steps read in part; the folder stays until someone deletes it.
    """
    path = f"{shared_dir(df.sparkSession)}/staged/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
