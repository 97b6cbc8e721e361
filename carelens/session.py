"""Session helpers: a tuned local session for tests and tools, and shared paths.

Cluster jobs receive their session from the caller; these helpers only read
settings from it. ``scratch_root`` reads ``spark.checkpoint.dir`` (the shared
folder the cluster names for checkpoints) and never invents a machine-local
folder.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

LOCAL_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def preset(key: str) -> bool:
    """Whether the Spark configuration files or launcher already set ``key``.

    Core settings such as ``spark.checkpoint.dir`` cannot change once a
    session runs, so a fallback value has to go to the builder, and only
    when nothing set it before.
    """
    from pyspark import SparkConf, SparkContext

    SparkContext._ensure_initialized()
    return SparkConf().contains(key)


def local_session(
    app: str = "carelens", cores: int | str = "*", checkpoint_fallback: str | None = None, **conf: str
) -> SparkSession:
    """A local session with the settings the jobs are tuned for.

    ``checkpoint_fallback`` becomes ``spark.checkpoint.dir`` only when the
    configuration does not name one already.
    """
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    settings = {**LOCAL_CONF, **conf}
    if checkpoint_fallback and "spark.checkpoint.dir" not in settings and not preset("spark.checkpoint.dir"):
        settings["spark.checkpoint.dir"] = checkpoint_fallback
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def scratch_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints and versioned tables live below it. Raises when the
    setting is missing, because a machine-local fallback would lose state when
    an executor or the driver host goes away.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; streaming and publishing jobs need a shared folder")
    return root.rstrip("/")


def source_tag(path: str) -> str:
    """A short stable tag for a source path, used to keep per-source state apart."""
    return hashlib.sha1(path.encode("utf-8")).hexdigest()[:12]
