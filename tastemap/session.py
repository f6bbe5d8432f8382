"""Session helpers: building a session and locating the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "tastemap",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    Adaptive execution stays on so joins and aggregations re-plan from
    runtime sizes, and skewed join partitions (the placeholder artist, the
    automated account) are split.  The session time zone is pinned to UTC;
    the jobs compute calendar days and weeks from epoch values anyway.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        # Lets per-group top-k filters (ranking windows with a literal bound,
        # such as the distinct-count sketch) run per task before the shuffle.
        "spark.sql.optimizer.windowGroupLimitThreshold": "8192",
        # Python tasks run one per core; keep numpy's BLAS single-threaded.
        "spark.executorEnv.OPENBLAS_NUM_THREADS": "1",
        "spark.executorEnv.OMP_NUM_THREADS": "1",
        "spark.executorEnv.MKL_NUM_THREADS": "1",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    It is read from ``spark.checkpoint.dir``.  On a cluster the setting must
    name a shared file system; only a local-mode session without the setting
    gets a fresh temporary folder, which is then recorded in the session.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_KEY, None) or sc.getConf().get(CHECKPOINT_KEY, None)
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_KEY} is not set; point it at a folder on the shared "
                "file system so checkpoints and job tables survive executor loss")
        root = tempfile.mkdtemp(prefix="tastemap-")
        spark.conf.set(CHECKPOINT_KEY, root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def job_dir(spark: SparkSession, name: str, fresh: bool = True) -> str:
    """A folder for one job's outputs under the work root.

    ``fresh=True`` gives a new folder per call; otherwise the same path is
    returned each time so a rerun can find what an earlier run committed.
    """
    root = work_root(spark)
    if fresh:
        return os.path.join(root, "jobs", f"{name}-{uuid.uuid4().hex[:12]}")
    return os.path.join(root, "jobs", name)
