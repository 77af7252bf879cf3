"""Where written tables, reports and streaming checkpoints go.

Everything the library writes lands under one shared folder that every
executor can reach: the session setting ``spark.sirenstat.output.dir`` if
present, else a ``sirenstat`` folder inside the cluster's
``spark.checkpoint.dir``. On a cluster one of them must be set; only a
local-mode session with neither gets a private scratch folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.sirenstat.output.dir"


def checkpoint_root(spark: SparkSession) -> str | None:
    """The session's reliable checkpoint folder, if one is configured."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder, registered with the SparkContext.

    Taken from the session's ``spark.checkpoint.dir``; when it is unset and
    Spark runs in local mode (one machine, so a local folder is shared by
    all tasks), a fresh scratch folder is created and recorded in the
    session. A cluster session without the setting is an error."""
    sc = spark.sparkContext
    ckpt = checkpoint_root(spark)
    if not ckpt:
        if not sc.master.startswith("local"):
            raise ValueError("no shared folder: set spark.checkpoint.dir on the cluster session")
        ckpt = tempfile.mkdtemp(prefix="sirenstat-")
        spark.conf.set("spark.checkpoint.dir", ckpt)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(ckpt)
    return ckpt


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and saved to the reliable checkpoint folder,
    with its lineage cut (survives executor loss, unlike a local checkpoint)."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def work_root(spark: SparkSession) -> str:
    """Shared folder for everything the library writes."""
    explicit = spark.conf.get(OUTPUT_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    return ensure_checkpoint_dir(spark).rstrip("/") + "/sirenstat"


def output_path(spark: SparkSession, *parts: str) -> str:
    """``work_root`` joined with ``parts``."""
    return "/".join([work_root(spark), *parts])


def source_tag(root: str) -> str:
    """Folder name for outputs made from the tables under ``root``, so that
    one source's outputs never replace another's."""
    return hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:16]


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in any store that Spark can read."""
    fs, p = _fs_and_path(spark, path)
    return fs.exists(p)


def subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Names of the folders in ``folder``, ascending; none if it is missing."""
    fs, p = _fs_and_path(spark, folder)
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()) if fs.exists(p) else []


def table_versions(spark: SparkSession, folder: str) -> list[int]:
    """Version numbers of the finished ``v=<n>`` sub-folders of ``folder``,
    ascending."""
    return finished_folders(spark, folder, "v=")


def finished_folders(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Numbers of the ``<prefix><n>`` sub-folders whose write finished, which
    Spark marks with a ``_SUCCESS`` file. What an interrupted write left is
    not among them."""
    fs, p = _fs_and_path(spark, folder)
    if not fs.exists(p):
        return []
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    paths = [status.getPath() for status in fs.listStatus(p) if status.isDirectory()]
    return sorted(int(q.getName()[len(prefix):]) for q in paths
                  if q.getName().startswith(prefix) and q.getName()[len(prefix):].isdigit() and fs.exists(done(q, "_SUCCESS")))
