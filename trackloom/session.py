"""Spark session setup and helpers for checkpointing, configuration and concurrency."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trackloom.sources.folders import Folder, TemporaryFolder

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterative jobs plan many short stages. These settings reduce the per-stage overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
}

CheckpointFn = Callable[[DataFrame], DataFrame]

_folder_lock = threading.Lock()
_transient_checkpoint_fn: ContextVar[CheckpointFn | None] = ContextVar(
    "transient_keep", default=None
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults. All jobs also accept an externally created session."""
    builder = SparkSession.builder.appName("trackloom").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which all executors can reach.

    Only a local session may leave the setting out. It then gets a temporary folder until it exits.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _folder_lock:
        current_dir = sc.getCheckpointDir()
        if configured_dir and not (
            current_dir and Folder(spark, configured_dir).contains(current_dir)
        ):
            sc.setCheckpointDir(configured_dir)
        elif current_dir is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            temp_dir = tempfile.mkdtemp(prefix="trackloom-")
            atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
            sc.setCheckpointDir(temp_dir)
        return sc.getCheckpointDir()


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint `frame` to the shared folder so that it survives executor loss."""
    if checkpoint_fn := _transient_checkpoint_fn.get():
        return checkpoint_fn(frame)
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def measured(frame: DataFrame) -> DataFrame:
    """Like `checkpoint`, but materialise as Parquet to give the optimizer accurate size statistics.

    Spark estimates that an aggregate is as large as its input. Once materialised, an aggregate below
    the broadcast threshold is joined without shuffling the other side. The table is deleted when the
    application exits; use `scratch` for shorter-lived tables.
    """
    if checkpoint_fn := _transient_checkpoint_fn.get():
        return checkpoint_fn(frame)
    return _materialise(
        frame,
        TemporaryFolder(frame.sparkSession, get_shared_folder(frame.sparkSession)),
    )


@contextmanager
def scratch(spark: SparkSession) -> Iterator[CheckpointFn]:
    """Yield a function like `measured` whose tables are deleted when the context exits."""
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    try:
        yield lambda frame: _materialise(frame, folder)
    finally:
        folder.remove()


@contextmanager
def transient(spark: SparkSession) -> Iterator[None]:
    """Scope data written by `checkpoint` and `measured` to this context, deleting it on exit."""
    with scratch(spark) as checkpoint_fn:
        token = _transient_checkpoint_fn.set(checkpoint_fn)
        try:
            yield
        finally:
            _transient_checkpoint_fn.reset(token)


def _materialise(frame: DataFrame, folder: Folder) -> DataFrame:
    """Write `frame` to a new table in `folder` and read it back. Spark cleans up the now-unused shuffle files."""
    spark = frame.sparkSession
    path = f"{folder.path}/table-{uuid.uuid4().hex}"
    with setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    ):
        frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config value, unless it is already set on the session."""
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


def resolve_output_folder(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return `output_dir` if provided, otherwise a unique path under the shared folder."""
    return (
        str(output_dir).rstrip("/")
        if output_dir
        else f"{get_shared_folder(spark)}/output-{uuid.uuid4().hex}"
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in argument order."""
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_job_group(action))
            for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def meanwhile(spark: SparkSession, action: Callable[[], Any]) -> Iterator[None]:
    """Run a Spark action in a background thread and wait for it to finish when the context exits."""
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            copy_context().run, inheritable_thread_target(spark)(action)
        )
        yield
        future.result()


def estimated_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate for `frame` without triggering a job."""
    return int(str(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame, e.g. of model parameters. Uses Arrow so reads need no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    ).coalesce(1)
