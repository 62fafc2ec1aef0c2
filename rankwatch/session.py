"""Session settings and the shared work folder.

Jobs that write (archives, warehouse tables, stream checkpoints) put their output
under the folder the cluster names in ``spark.checkpoint.dir``. A session without
that setting gets a private folder only when it runs in local mode.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: strict casts (overflow fails a load), UTC session
# time so dates never shift, and adaptive execution for skewed joins and
# partition coalescing.
REQUIRED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "rankwatch", **conf: str) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        # Checkpoints that no later step needs are removed with their tables.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Streaming state (page groups, open snapshots, per-video statistics) can
        # outgrow executor memory; RocksDB keeps it on local disk per partition.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    for key, value in {**REQUIRED_CONF, **defaults, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_conf(spark)
    if spark.sparkContext.master.startswith("local"):
        shared_dir(spark)
    return spark


def apply_conf(spark: SparkSession) -> None:
    """Apply the runtime settings the jobs need to an existing session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job output.

    Read from ``spark.checkpoint.dir``. When it is unset and the session runs in
    local mode, a private folder is created and registered; on a cluster an unset
    folder is an error, because a machine-local path would not survive the loss of
    an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a shared folder before running rankwatch jobs")
    folder = tempfile.mkdtemp(prefix="rankwatch-")
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder, unique to this run of a job."""
    base = shared_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings that hold only inside a ``with`` statement."""
    before = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


# For writes of whole tables. Exchanged rows are removed from disk when their write ends;
# otherwise they stay until the driver happens to collect its garbage.
TIDY = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

# For rows that lie by date already: a task keeps one file open for each of its dates and
# writes rows as they come, instead of sorting them by date first.
AS_READ = {"spark.sql.maxConcurrentOutputFileWriters": "1000"}


_SHIPPED: set[str] = set()


def ensure_worker_imports(spark: SparkSession) -> None:
    """Make this package importable by Python workers that run pandas UDFs.

    An installed package is already importable everywhere, and on a cluster the
    package is expected to be installed on the executors or passed with
    ``--py-files``. A source checkout used in local mode is put on the workers'
    path.
    """
    import os

    import rankwatch

    sc = spark.sparkContext
    package_dir = os.path.dirname(os.path.abspath(rankwatch.__file__))
    parent = os.path.dirname(package_dir)
    if "site-packages" in package_dir or not sc.master.startswith("local") or sc.applicationId in _SHIPPED:
        return
    paths = [p for p in sc.environment.get("PYTHONPATH", "").split(os.pathsep) if p]
    if parent not in paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join([parent, *paths])
    _SHIPPED.add(sc.applicationId)
