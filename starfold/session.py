"""Session helpers: a tuned local session, UTC time and a shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app: str = "starfold",
                  shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    On a cluster pass ``master=None`` and size ``shuffle_partitions`` to the
    data (roughly input bytes / 128 MB for the largest shuffle); AQE then
    coalesces small partitions and splits skewed ones at run time.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC: day boundaries are UTC days."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent in a local run or a test, one temporary folder
    per application is created and registered as its checkpoint folder; on a
    cluster that is an error.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        try:
            root = spark.conf.get(CHECKPOINT_CONF, None)
        except Exception:
            root = None
    if not root:
        app = sc.applicationId
        root = _LOCAL_ROOTS.get(app)
        if root is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
            root = tempfile.mkdtemp(prefix="starfold-")
            _LOCAL_ROOTS[app] = root
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unused location under the checkpoint root for one run's output."""
    return f"{checkpoint_root(spark)}/{name}/{uuid.uuid4().hex}"


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """A setting of the session for the queries run inside; afterwards it is as before."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def shuffles_freed(spark: SparkSession) -> AbstractContextManager[None]:
    """Free the shuffle files of each query run inside as soon as it ends.

    Otherwise they stay on disk until the driver collects the query as garbage, so a job
    of many steps would hold the shuffles of all of them at once.
    """
    return _setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def small_batches(spark: SparkSession, size: int = 1 << 22) -> AbstractContextManager[None]:
    """Send rows to the Python functions of queries run inside in batches of about ``size`` bytes.

    A batch is held several times, on both sides, by every running task. Spark's own limit of
    10000 rows is no bound for rows that hold whole texts or arrays.
    """
    return _setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(size))


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application).

    Stages that run Python on executors (stateful streaming functions, the
    paged fetch) pickle references to this package; a zip of it is added to
    the context's Python files so workers can import it wherever they run.
    """
    import pathlib
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    pkg = pathlib.Path(__file__).resolve().parent
    target = pathlib.Path(tempfile.mkdtemp(prefix="starfold-pkg-")) / "starfold.zip"
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for path in pkg.rglob("*.py"):
            zf.write(path, path.relative_to(pkg.parent))
    sc.addPyFile(str(target))
    _SHIPPED.add(sc.applicationId)
