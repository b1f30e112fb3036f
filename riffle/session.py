"""Session helpers: a configured SparkSession and reliable materialisation.

Intermediate tables are cut from their lineage with ``DataFrame.checkpoint``
into the folder the cluster names in ``spark.checkpoint.dir`` (shared,
reliable storage), so a lost executor costs a re-read, not a recomputation
from the raw feed.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "riffle", **conf: str) -> SparkSession:
    """A session with the settings the library's plans assume.

    UTC session time zone (timestamps in the data are UTC), adaptive query
    execution with skew handling, and no web UI.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    Uses ``spark.checkpoint.dir`` when the cluster names one.  Only a local
    session (``local[...]`` master, as in tests) without that setting gets a
    fresh temporary folder; on a cluster a machine-local folder would not be
    shared by the executors, so the setting is required there.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = sc.getConf().get(CHECKPOINT_CONF, None)
    if configured is None and not sc.master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder on shared storage")
    folder = configured or tempfile.mkdtemp(prefix="riffle-checkpoint-")
    sc.setCheckpointDir(folder)
    return sc._jsc.sc().getCheckpointDir().get()


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into reliable checkpoint storage and cut its lineage.

    Later plans read the checkpoint files instead of recomputing ``df``; a
    lost executor costs a re-read of those files.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


#: Rows that a join may copy to every executor; with a few short columns, some tens of megabytes.
BROADCAST_ROWS = 500_000


def counted_small(df: DataFrame) -> DataFrame:
    """``df``, computed once, marked for a broadcast join if it has at most ``BROADCAST_ROWS`` rows.

    The planner does not know the size of checkpointed rows and would shuffle
    the other side too.  With more rows, the other side is shuffled but not
    sorted.  Use it for few and short columns.
    """
    df = materialize(df)
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df.hint("shuffle_hash")
