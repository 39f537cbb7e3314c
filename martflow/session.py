"""Session construction and shared-folder helpers.

Jobs never create their own session: callers pass one.  ``local_session`` is a
convenience for command-line runs and tests on one machine; on a cluster the
session comes from ``spark-submit`` and its settings.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job in the package is written for: adaptive execution with
# skew-join splitting (hot accounts and drop-off zones), UTC as the session
# zone so that displayed timestamps match the UTC calendar the jobs use.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def local_session(
    app_name: str = "martflow",
    cores: int | str = "*",
    shuffle_partitions: int = 8,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """A local-mode session with the recommended settings."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Iterative jobs cut lineage there and streaming jobs keep their progress
    there.  Raises when the session names none: a machine-local fallback would
    not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for checkpoints"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/martflow/{purpose}/{uuid.uuid4().hex}"


def output_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint root for a job's default output.

    Each call names a new folder, so a default run never replaces files it did
    not write itself; pass an explicit path to a job to overwrite a table in
    place.
    """
    return f"{checkpoint_root(spark)}/martflow/output/{name}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (Hadoop) file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def ddl_names(ddl: str) -> list[str]:
    """Column names of a flat DDL schema string such as ``"a bigint, b date"``."""
    return [part.strip().split()[0] for part in ddl.split(",") if part.strip() and not part.strip()[0].isdigit()]
