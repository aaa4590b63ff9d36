"""A Spark session with settings tuned for these jobs.

Using it is optional: every job takes the caller's session, preserves its settings and never stops it.
"""

import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording a Python call site for every column expression makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # An application has one user, so its sessions can share generated code instead of recompiling it.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The streaming queries keep state for every key seen, which is too large for the heap.
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_STATE_STORE,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Spark renders the plan for its listeners after every AQE update, and the default mode is the most expensive.
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_setting_lock = threading.RLock()


def create_session(
    app_name: str = "taplake",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Create a session, or return the active one. If `master` is omitted, it comes from spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def changed_setting(spark: SparkSession, key: str, value: str | int) -> Iterator[None]:
    """Temporarily override one SQL setting. A lock serializes threads, so the original value is always restored."""
    with _setting_lock:
        original = spark.conf.get(key)
        spark.conf.set(key, value)
        try:
            yield
        finally:
            spark.conf.set(key, original)


def read_with_settings(
    spark: SparkSession,
    settings: Mapping[str, str | int],
    read: Callable[[SparkSession], DataFrame],
) -> DataFrame:
    """Read a source with SQL setting overrides that apply for its whole lifetime.

    A source uses the settings of the session that created it, so `read` is given a clone of `spark`. The
    result is exposed to `spark` through a global temp view, so that its listeners see the queries on it.
    """
    cloned_session = spark.newSession()
    view_name = f"taplake_{uuid.uuid4().hex}"
    for key, value in {**spark.conf.getAll, **settings}.items():
        # Keys without the `spark.` prefix configure the file systems.
        if cloned_session.conf.isModifiable(key) or not key.startswith("spark."):
            cloned_session.conf.set(key, value)
    read(cloned_session).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
