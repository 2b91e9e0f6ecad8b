"""Session construction and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


INITIAL_PARTITIONS = 8192    # of a shuffle on a cluster at least; adaptive execution merges small ones
SHUFFLED_BYTES = 256 * 1024 * 1024     # of input for each of them


def build_session(master: str | None = None, app: str = "tickwise",
                  shuffle_partitions: int | None = None, input_bytes: int = 0, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings these jobs assume.

    AQE stays on so that shuffle partitions coalesce at runtime and skewed
    join partitions are split; the session clock is UTC so that instants in
    ``received_at`` render the same everywhere; the web UI is off.  On a
    cluster, shuffles start with more partitions the larger ``input_bytes`` is.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if not shuffle_partitions and not spark.sparkContext.master.startswith("local"):
        spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum",
                       str(max(INITIAL_PARTITIONS, -(-input_bytes // SHUFFLED_BYTES))))
    return spark


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    This is the cluster's ``spark.checkpoint.dir``.  Only a local-mode session
    without that setting gets a fresh temporary folder (as in tests); on a
    cluster the setting is required, because a machine-local folder would not
    survive the loss of an executor.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running these jobs")
    local = tempfile.mkdtemp(prefix="tickwise-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the work root for one run of a job."""
    root = work_root(spark)
    path = f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and cut its lineage.

    Used where an expensive result (trained forests) feeds several outputs,
    so that it is computed once and survives the loss of an executor.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers that run its functions.

    Grouped pandas functions are pickled by reference, so workers must import
    ``tickwise``.  When the session was not started with the package on its
    Python path (``--py-files``), a zip of it is added once per application.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    listed = spark.conf.get("spark.submit.pyFiles", "") or ""
    if "tickwise" not in listed:
        import shutil

        package_dir = os.path.dirname(os.path.abspath(__file__))
        target = tempfile.mkdtemp(prefix="tickwise-code-")
        archive = shutil.make_archive(os.path.join(target, "tickwise"), "zip",
                                      root_dir=os.path.dirname(package_dir), base_dir="tickwise")
        sc.addPyFile(archive)
    _SHIPPED.add(app)
