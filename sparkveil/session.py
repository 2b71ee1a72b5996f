"""Session settings and the shared work folder used by jobs that write.

Jobs never pick a machine-local folder on a cluster: they write below the folder the
cluster names in ``spark.checkpoint.dir``.  Only when that setting is absent (a laptop,
a unit test) is a fresh local folder created and registered as the checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

#: Settings a job relies on; applied by :func:`build_session` and by tests.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


#: Bytes of rows that a Python worker gets at a time inside :func:`small_batches`.
BATCH_BYTES = 4_000_000
_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "sparkveil") -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir`` (or the SparkContext checkpoint folder).  When
    neither is set, a new local folder is created and registered, which is only
    appropriate for local runs.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        path = jdir.get() if jdir.isDefined() else None
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        # spark.checkpoint.dir is fixed at startup; register the folder with the context.
        path = tempfile.mkdtemp(prefix="sparkveil-")
        spark.sparkContext.setCheckpointDir(path)
    return path


def job_dir(spark: SparkSession, job: str) -> str:
    """A new, unique output folder for one run of ``job`` under the shared folder."""
    return os.path.join(shared_dir(spark), "jobs", job, uuid.uuid4().hex)


def release_dir(spark: SparkSession, job: str) -> str:
    """The one folder that holds every version of what ``job`` releases."""
    return os.path.join(shared_dir(spark), "releases", job)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Hand rows to Python workers in small batches, for the actions that run inside the block.

    A worker holds two batches while it reads, and keeps that memory for later tasks.  Photos fill Spark's usual batches
    as tables grow, which adds up over all workers.
    """
    before = spark.conf.get(_BATCH_LIMIT)
    spark.conf.set(_BATCH_LIMIT, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.set(_BATCH_LIMIT, before)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application).

    Jobs run Python inside tasks (Arrow batches, pandas functions); workers started by a
    cluster do not see the driver's source folder, so the package is zipped and added
    with ``addPyFile``.
    """
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    base = shared_dir(spark)
    folder = base if "://" not in base or base.startswith("file:") else tempfile.mkdtemp(prefix="sparkveil-code-")
    folder = folder.replace("file://", "").replace("file:", "")
    os.makedirs(os.path.join(folder, "code"), exist_ok=True)
    target = os.path.join(folder, "code", f"sparkveil-{uuid.uuid4().hex[:8]}.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, _, names in os.walk(package):
            for name in names:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(dirpath, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package)))
    sc.addPyFile(target)
    _SHIPPED.add(app)
