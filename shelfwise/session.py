"""Spark session and shared-storage helpers.

Every job that materialises data (a checkpoint to cut lineage, a written stage
table, a model) writes under one shared root: the folder the cluster names in
``spark.checkpoint.dir``. On a cluster that setting must point at shared
storage (HDFS, S3, ...). Only a local-mode session without the setting gets a
fresh temporary folder, so that tests and laptops work out of the box.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_ROOTS: dict[str, str] = {}


def build_session(master: str = "local[*]", app_name: str = "shelfwise", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and coalesces partitions at run time, and
    its skew-join split protects sort-merge joins on hot keys (one item can hold
    a large share of all reviews). The web UI stays off.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    The cluster's ``spark.checkpoint.dir`` setting names it; failing that, a
    checkpoint folder already set on the context. Only a local-mode session
    with neither gets a fresh temporary folder. The answer is fixed for the
    life of the application, and the context's checkpoint folder is set under
    it when unset; any other master without the setting is refused, because a
    machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _ROOTS:
        return _ROOTS[key]
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        root = configured.rstrip("/")
    elif sc.getCheckpointDir():
        root = sc.getCheckpointDir().rstrip("/")
    elif (sc.master or "").startswith("local"):
        root = tempfile.mkdtemp(prefix="shelfwise-")
    else:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running shelfwise jobs")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{root}/checkpoints")
    _ROOTS[key] = root
    return root


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the files under ``paths``: names, sizes and modification times."""
    sc = spark.sparkContext
    jvm = sc._jvm
    conf = sc._jsc.hadoopConfiguration()
    parts = []
    for path in sorted(paths):
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(conf)
        if not fs.exists(hpath):
            parts.append(f"{path}:missing")
            continue
        files = fs.listFiles(hpath, True)
        while files.hasNext():
            status = files.next()
            parts.append(f"{status.getPath().toString()}:{status.getLen()}:{status.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(parts)).encode("utf-8")).hexdigest()[:12]


def job_dir(spark: SparkSession, job: str, data_dir: str, inputs: list[str] | None = None) -> str:
    """A stable output folder for ``job`` over the tables in ``data_dir``.

    Stable, so that rerunning the job over the same inputs finds its earlier
    output (snapshots, applied feed positions, stream checkpoints, stage
    tables) and resumes instead of starting over. With ``inputs`` (table file
    paths), the folder also depends on those files' sizes and modification
    times, so derived tables are rebuilt when their inputs change.
    """
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(data_dir)
    key = str(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(hpath).toString())
    if inputs:
        key += "|" + input_fingerprint(spark, inputs)
    digest = hashlib.sha1(key.encode("utf-8")).hexdigest()[:12]
    return f"{shared_root(spark)}/jobs/{job}/{digest}"


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, empty output folder for one run of ``job``."""
    return f"{shared_root(spark)}/runs/{job}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any file system that Spark reads."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and drop its lineage.

    A reliable checkpoint survives the loss of any executor, unlike a local
    checkpoint, and keeps iterative plans (k-core rounds, training epochs) from
    growing without bound.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
