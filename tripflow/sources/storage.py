"""Where jobs put their working files.

On a cluster the shared folder is the one named by ``spark.checkpoint.dir``; it is also
where lineage is cut with ``DataFrame.checkpoint``. Only a local session without that
setting gets a fresh folder of its own, which is then registered as its checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def scratch_root(spark: SparkSession) -> str:
    """The session's shared working folder (``spark.checkpoint.dir``)."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder on shared storage; tripflow keeps its "
            "working tables and streaming checkpoints there"
        )
    root = tempfile.mkdtemp(prefix="tripflow-")
    sc.setCheckpointDir(root)
    return (sc.getCheckpointDir() or root).rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the scratch root, one per call."""
    return f"{scratch_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def reliable_checkpoint(df):
    """Materialise ``df`` in the session's checkpoint folder and cut its lineage.

    Used for small intermediate tables that several later steps read, so that they are
    computed once and survive the loss of the executors that computed them.
    """
    scratch_root(df.sparkSession)
    return df.checkpoint(eager=True)
