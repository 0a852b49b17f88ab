"""Session helpers: a configured local session, and the shared working folder.

Jobs that cut lineage or write intermediate tables use the folder named by the
cluster's ``spark.checkpoint.dir``. Only a local session without that setting
gets a private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_DIRS: dict[str, str] = {}


def local_session(cores: int = 8, app: str = "ledgerspark", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with adaptive execution on, used by the command line and tests."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]").appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "256k")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir``; a local session without it gets a
    fresh folder of its own. A cluster session without it is an error,
    because executors cannot share a machine-local folder.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
    app = sc.applicationId
    if app not in _LOCAL_DIRS:
        _LOCAL_DIRS[app] = tempfile.mkdtemp(prefix="ledgerspark-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(_LOCAL_DIRS[app] + "/checkpoints")
    return _LOCAL_DIRS[app]


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    shared_dir(spark)


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/ledgerspark/{name}-{uuid.uuid4().hex[:12]}"
