"""Shared storage for intermediate tables and small files.

All I/O uses the Hadoop FileSystem API, with scratch data stored under ``spark.checkpoint.dir``,
so the data that a job depends on survives executor loss.
"""

import json
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"
SUCCESS_MARKER = "_SUCCESS"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scratch_dirs: dict[str, str] = {}
_scoped_scratch_dir: ContextVar[str | None] = ContextVar(
    "short_lived_folder", default=None
)


def unique_path(directory: str, prefix: str) -> str:
    """Return a unique path in ``directory``, named with ``prefix`` and a random UUID."""
    return f"{directory.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path in shared storage that is deleted when the application exits."""
    app_id = spark.sparkContext.applicationId
    if app_id not in _scratch_dirs:
        fs, scratch_dir = _resolve_hadoop_path(
            spark, unique_path(_get_shared_temp_root(spark), "farerank")
        )
        fs.mkdirs(scratch_dir)
        fs.deleteOnExit(scratch_dir)
        _scratch_dirs[app_id] = fs.makeQualified(scratch_dir).toString()
    return unique_path(_scratch_dirs[app_id], prefix)


@contextmanager
def short_lived_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that :func:`materialise` wrote inside the block, so that they do not accumulate."""
    scoped_dir = scratch_path(spark, "short-lived")
    token = _scoped_scratch_dir.set(scoped_dir)
    try:
        yield
    finally:
        _scoped_scratch_dir.reset(token)
        fs, hadoop_path = _resolve_hadoop_path(spark, scoped_dir)
        fs.delete(hadoop_path, True)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Inside the block, delete each query's shuffle files when it finishes rather than on garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, previous_value)


def materialise(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, so that downstream steps do not recompute it."""
    spark = df.sparkSession
    scoped_dir = _scoped_scratch_dir.get()
    path = (
        unique_path(scoped_dir, prefix) if scoped_dir else scratch_path(spark, prefix)
    )
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialise_with_metrics(
    df: DataFrame, prefix: str, aggregates: Sequence[Column]
) -> tuple[DataFrame, list]:
    """Like :func:`materialise`, but also return the values of ``aggregates``, observed during the write."""
    observation = Observation()
    named_aggregates = {
        f"aggregate_{index}": expr for index, expr in enumerate(aggregates)
    }
    materialised_df = materialise(
        df.observe(
            observation, *(expr.alias(name) for name, expr in named_aggregates.items())
        ),
        prefix,
    )
    metrics = observation.get
    return materialised_df, [metrics[name] for name in named_aggregates]


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Set a directory in shared storage for reliable checkpoints, unless one is already set."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(scratch_path(spark, "checkpoints"))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file. Fails if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, record: dict) -> None:
    """Create a small JSON file. Fails if it already exists."""
    write_bytes(spark, path, json.dumps(record, indent=1).encode())


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a small JSON file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def mark_complete(spark: SparkSession, directory: str) -> None:
    """Mark ``directory`` as fully written with a ``_SUCCESS`` file, as Spark's own writers do."""
    write_bytes(spark, f"{directory}/{SUCCESS_MARKER}", b"")


def is_write_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether ``directory`` contains a ``_SUCCESS`` marker."""
    fs, marker_path = _resolve_hadoop_path(spark, f"{directory}/{SUCCESS_MARKER}")
    return fs.exists(marker_path)


def list_entry_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def find_latest_complete_path(
    spark: SparkSession, directory: str, prefix: str
) -> str | None:
    """Return the last fully written ``unique_path(directory, prefix)`` path in name order, or ``None``."""
    candidate_paths = [
        f"{directory}/{name}"
        for name in list_entry_names(spark, directory)
        if name.startswith(f"{prefix}-")
    ]
    return next(
        (path for path in reversed(candidate_paths) if is_write_complete(spark, path)),
        None,
    )


def _get_shared_temp_root(spark: SparkSession) -> str:
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            f"Set {CHECKPOINT_DIR} to a folder that every machine of the cluster can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
