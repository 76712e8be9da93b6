"""Where the library keeps what it writes, and committed snapshots.

Everything the library writes on its own behalf (bucketed tables, snapshots,
exports made by the query helpers) goes under the folder the cluster names in
``spark.checkpoint.dir``, which must be shared storage on a cluster.

A *snapshot* is a Parquet copy of a table written under ``folder/version`` as a
fresh attempt folder, followed by a commit record.  Readers trust only attempts
that have a commit record, so a stage that stopped half way is simply computed
again; nothing is ever deleted to make room.
"""

from __future__ import annotations

import datetime as _dt
import re
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Folders written by this process; only these may be replaced by a later write.
_MADE_HERE: set[str] = set()

_VERSION_RE = re.compile(r"^[A-Za-z0-9._-]+$")

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("version", T.StringType()),
        T.StructField("attempt", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("committed_at", T.StringType()),
    ]
)


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint folder).

    Also makes sure the SparkContext checkpoints into it, so that
    ``DataFrame.checkpoint()`` writes to the same reliable storage.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a folder on shared storage"
        )
    root = root.rstrip("/")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{root}/rdd")
    return root


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the work root (not created yet)."""
    path = f"{work_root(spark)}/bucketwise/{label}-{uuid.uuid4().hex[:12]}"
    _MADE_HERE.add(path)
    return path


def claim(path: str) -> None:
    """Record that this process wrote ``path`` and may replace it later."""
    _MADE_HERE.add(path.rstrip("/"))


def replace_mode(path: str) -> str:
    """Save mode for a sink that replaces its target.

    A folder this process wrote earlier is replaced; any other existing folder
    is left alone and the write fails instead of deleting someone else's data.
    """
    return "overwrite" if path.rstrip("/") in _MADE_HERE else "errorifexists"


def unique_table_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def _check_version(version: str) -> str:
    if not _VERSION_RE.match(version):
        raise ValueError(f"snapshot version must match {_VERSION_RE.pattern}: {version!r}")
    return version


def save_snapshot(df: DataFrame, folder: str, version: str) -> str:
    """Write ``df`` as a new attempt under ``folder/version`` and commit it.

    Returns the data path. The commit record is written only after the data
    job has succeeded, so a reader never sees a half-written attempt.
    """
    _check_version(version)
    spark = df.sparkSession
    attempt = uuid.uuid4().hex[:12]
    data_path = f"{folder.rstrip('/')}/{version}/data-{attempt}"
    df.write.mode("errorifexists").parquet(data_path)
    # Counting written Parquet reads only file footers. (An Observation would
    # save this job, but it leaves the session unserializable for Spark ML
    # models that keep their training summary.)
    rows = spark.read.parquet(data_path).count()
    stamp = _dt.datetime.now(_dt.timezone.utc).isoformat()
    record = spark.createDataFrame([(version, attempt, data_path, rows, stamp)], COMMIT_SCHEMA)
    record.coalesce(1).write.mode("append").json(_commit_path(folder, version))
    claim(data_path)
    return data_path


def _commit_path(folder: str, version: str) -> str:
    return f"{folder.rstrip('/')}/{version}/commits"


def committed_snapshot(spark: SparkSession, folder: str, version: str) -> str | None:
    """Data path of the committed snapshot for ``version``, or None."""
    _check_version(version)
    try:
        records = spark.read.schema(COMMIT_SCHEMA).json(_commit_path(folder, version))
        first = (
            records.where(F.col("version") == version)
            .orderBy("committed_at", "attempt")
            .select("path")
            .limit(1)
            .collect()
        )
    except AnalysisException:
        return None
    return first[0]["path"] if first else None


def restore_or_build(
    spark: SparkSession,
    folder: str,
    version: str,
    build: Callable[[], DataFrame],
) -> DataFrame:
    """Read the committed snapshot for ``version``; build and save it first if absent.

    ``build`` runs only when no committed attempt exists, so a restarted job
    never recomputes a stage that already finished.
    """
    path = committed_snapshot(spark, folder, version)
    if path is None:
        path = save_snapshot(build(), folder, version)
    return spark.read.parquet(path)
