"""Where jobs write intermediate and output tables when no target is given.

On a cluster this must be storage every executor and the Spark driver share,
never a machine-local folder. The cluster names that folder in
``spark.checkpoint.dir``; jobs read it from the session.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


# Folders of the intermediate tables written by this process.
_INTERMEDIATE: list[str] = []


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    A session running in local mode without one gets a fresh temporary
    folder (every task runs on this machine then); on a cluster a missing
    setting is an error, since a machine-local folder is not shared.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="starledger-"))
        base = sc.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: configure a folder on storage shared by all "
            "executors, or pass an explicit output path"
        )
    return base.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/starledger/{job}-{uuid.uuid4().hex}"


def lasting_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """The folder under the shared folder where ``job`` goes on each time it runs on ``data_dir``."""
    return f"{shared_dir(spark)}/starledger/{job}-{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:16]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and return it read back.

    Used for intermediate tables that several later steps read (a dimension
    that is counted, joined and checked): they are computed once, and the
    lineage of everything after them is cut, so a lost executor only
    recomputes from this table.
    """
    folder = new_work_dir(df.sparkSession, name)
    _INTERMEDIATE.append(folder)
    df.write.parquet(f"{folder}/{name}.parquet")
    return df.sparkSession.read.parquet(f"{folder}/{name}.parquet")


def remove_intermediate_tables(spark: SparkSession) -> None:
    """Delete the tables that :func:`materialize` wrote in this process; call it once their results are stored."""
    jvm = spark.sparkContext._jvm
    while _INTERMEDIATE:
        path = jvm.org.apache.hadoop.fs.Path(_INTERMEDIATE.pop())
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
