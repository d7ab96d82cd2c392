"""Session settings and the shared work folder.

Jobs that must write intermediate or final folders (exports, reports,
streaming checkpoints and keyed tables) place them under the folder that
the cluster names in ``spark.checkpoint.dir``.  That folder is shared by
all executors, so a lost executor never takes written state with it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings this library expects; callers building their own session can
# apply them with ``configure``.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs rely on (UTC session time zone, AQE)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of this session, making sure it is set.

    Reads ``spark.checkpoint.dir`` from the session configuration, or the
    folder set on the SparkContext.  When neither is set and the session
    runs in local mode (one machine, so a local folder is shared by all its
    executor threads), a fresh temporary folder is created and set.  On a
    cluster an unset folder is an error: state written to one machine's
    disk would be lost with that machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    jsc = spark.sparkContext._jsc.sc()
    if not root and jsc.getCheckpointDir().isDefined():
        root = jsc.getCheckpointDir().get()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(for example an HDFS or object-store path) before running jobs "
                "that write state"
            )
        import tempfile

        root = tempfile.mkdtemp(prefix="stratus-checkpoints-")
    if not jsc.getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_dir(df_or_spark) -> None:
    """Make sure ``DataFrame.checkpoint`` has a folder to write to (see ``checkpoint_root``)."""
    spark = getattr(df_or_spark, "sparkSession", df_or_spark)
    checkpoint_root(spark)


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/stratus/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df, purpose: str):
    """Write ``df`` once as Parquet under the shared work folder and return it read back.

    Used for small derived tables whose size must be known before a join
    (``broadcast_if_small``) and for iterative jobs: the table is computed
    once, later reads are cheap, and lineage is cut, so a lost executor
    never forces recomputation from the raw readings.  (``checkpoint()``
    would compute an unpersisted input twice: once for its action and once
    for the write.)
    """
    path = work_folder(df.sparkSession, purpose)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
