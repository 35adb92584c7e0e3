"""Spark session setup, shared scratch directories and helpers for running jobs."""

from __future__ import annotations

import re
import tempfile
import threading
import time
import uuid
from collections import Counter, deque
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

# The JVM does not JIT-compile methods above this size, which whole-stage codegen exceeds on wide rows.
WIDE_ROW_CONF = {"spark.sql.codegen.hugeMethodLimit": "8000"}

_SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every expression makes building a wide plan five times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A job that writes several tables per batch exceeds the default cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # With isolation, each streaming query gets its own class loader and recompiles all generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    **WIDE_ROW_CONF,
}

_setting_lock = threading.Lock()
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_intermediate_dirs: ContextVar[list[str]] = ContextVar("intermediates")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session in UTC. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("synthledger")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def get_total_cores(spark: SparkSession) -> int:
    """Return the number of tasks that can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a single-machine session may fall back to a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_single_process(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="synthledger-"))
        shared_dir = sc.getCheckpointDir()
    return shared_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/synthledger-{uuid.uuid4().hex}"


def new_intermediate_dir(spark: SparkSession) -> str:
    """Return a scratch path that the enclosing `discarding_intermediates` block, if any, deletes."""
    path = new_scratch_dir(spark)
    _intermediate_dirs.get([]).append(path)
    return path


@contextmanager
def discarding_intermediates(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate directories created within this block."""
    created_dirs: list[str] = []
    token = _intermediate_dirs.set(created_dirs)
    try:
        yield
    finally:
        _intermediate_dirs.reset(token)
        for path in created_dirs:
            _remove_scratch_dir(spark, path)


@contextmanager
def temporary_dir(spark: SparkSession) -> Iterator[str]:
    """Yield a scratch directory path and delete the directory on exit."""
    path = new_scratch_dir(spark)
    try:
        yield path
    finally:
        _remove_scratch_dir(spark, path)


def _remove_scratch_dir(spark: SparkSession, path: str) -> None:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
        hadoop_path, True
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to the shared directory and read them back, so executor loss cannot change them.

    Unlike a checkpoint, Parquet supports column pruning and gives the optimizer an accurate size.
    """
    path = new_intermediate_dir(rows.sparkSession)
    with default_settings(rows.sparkSession, WIDE_ROW_CONF):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the block. Lost partitions are recomputed."""
    # Without this, a cached aggregate keeps one partition per shuffle partition, however small.
    coalesce_conf = {
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
    }
    with default_settings(rows.sparkSession, coalesce_conf):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the size estimate that the optimizer uses to choose broadcast joins."""
    return _get_plan_bytes(rows._jdf.queryExecution().optimizedPlan())


def get_source_bytes(rows: DataFrame) -> int:
    """Return the total size of the files and other sources that `rows` is computed from."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(_get_plan_bytes(leaves.apply(index)) for index in range(leaves.size()))


def _get_plan_bytes(plan: JavaObject) -> int:
    return int(str(plan.stats().sizeInBytes()))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes, or a negative value if disabled."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", threshold.strip().lower()
    ).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def can_broadcast(rows: DataFrame) -> bool:
    """Return whether Spark would broadcast `rows` without a hint."""
    return estimate_size_bytes(rows) <= get_broadcast_threshold(rows.sparkSession)


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Apply SQL settings within the block, without overriding values set by the user.

    Blocks may overlap across threads. Settings are reference-counted and unset when the last
    block using them exits.
    """
    with ExitStack() as stack:
        for key, value in settings.items():
            stack.enter_context(_use_default_setting(spark, key, str(value)))
        yield


@contextmanager
def _use_default_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    ref_key = (spark, key)
    with _setting_lock:
        is_managed = ref_key in _setting_ref_counts or spark.conf.get(key, None) is None
        if is_managed:
            _setting_ref_counts[ref_key] += 1
            spark.conf.set(key, value)
    try:
        yield
    finally:
        if is_managed:
            with _setting_lock:
                _setting_ref_counts[ref_key] -= 1
                if not _setting_ref_counts[ref_key]:
                    del _setting_ref_counts[ref_key]
                    spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order."""
    items = list(items)
    if len(items) < 2:
        return [action(item) for item in items]
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [_submit_with_context(pool, spark, action, item) for item in items]
        return [future.result() for future in futures]


def prefetch_results(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int,
) -> Iterator[Result]:
    """Yield the results of Spark actions in input order, with up to `at_once` in flight.

    An exception is raised only after all earlier results have been yielded. No further actions are
    submitted once the caller stops iterating.
    """
    with ThreadPoolExecutor(at_once) as pool:
        in_flight = deque()
        for item in items:
            in_flight.append(_submit_with_context(pool, spark, action, item))
            if len(in_flight) == at_once:
                yield in_flight.popleft().result()
        for future in in_flight:
            yield future.result()


def _submit_with_context(
    pool: ThreadPoolExecutor,
    spark: SparkSession,
    action: Callable[[Item], Result],
    item: Item,
) -> Future[Result]:
    return pool.submit(
        copy_context().run, inheritable_thread_target(spark)(action), item
    )


class Stopwatch:
    """Measures wall-clock time elapsed since construction."""

    def __init__(self) -> None:
        self._started = time.perf_counter()

    @property
    def ms(self) -> float:
        return (time.perf_counter() - self._started) * 1000
