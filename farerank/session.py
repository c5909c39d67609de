"""Helpers to create a Spark session, ship this package to executors, and run jobs concurrently."""

import io
import zipfile
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from farerank.sources import storage

# The JVM does not JIT-compile larger methods. Without this limit, wide projections run interpreted at half the speed.
RUNTIME_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

RECOMMENDED_SETTINGS = {
    **RUNTIME_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    # Capturing a Python call site for each of thousands of expressions slows down query planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A run generates several hundred classes, and any evicted from the cache must be recompiled and warmed up again.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Artifact isolation makes executors perform remote class lookups whenever they compile a generated class.
    "spark.sql.artifact.isolation.enabled": "false",
    # Training writes a checkpoint every few trees, and these would otherwise accumulate.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# Training makes many short round trips to Python workers, and TCP sockets would add latency to each.
LOCAL_SETTINGS = {"spark.python.unix.domain.socket.enabled": "true"}

_applications_with_package: set[str] = set()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. If ``master`` is omitted, ``spark-submit`` sets it."""
    builder = SparkSession.builder.appName("farerank").config(map=RECOMMENDED_SETTINGS)
    if master:
        builder = builder.master(master).config(
            map=LOCAL_SETTINGS if master.startswith("local") else {}
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


def apply_runtime_settings(spark: SparkSession) -> None:
    """Apply ``RUNTIME_SETTINGS`` to an externally created session, without overriding values that are already set."""
    for key, value in RUNTIME_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors, once per application, so that they can run its Arrow functions."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    # A package imported from an archive was already submitted with the application.
    if sc.applicationId in _applications_with_package or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module_path in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    zip_path = f"{storage.scratch_path(spark, package_dir.name)}.zip"
    storage.write_bytes(spark, zip_path, buffer.getvalue())
    sc.addPyFile(zip_path)
    _applications_with_package.add(sc.applicationId)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run independent jobs in parallel threads to improve core utilisation, and return their results in order."""
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
