"""Run a stream into a store so that each micro-batch takes effect exactly once.

A micro-batch is committed together with the number of its trigger, so a replayed trigger is
skipped. No watermark is used anywhere: late rows always count.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict, dataclass, replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from synthledger.session import (
    WIDE_ROW_CONF,
    get_total_cores,
    default_settings,
    discarding_intermediates,
    is_single_process,
)
from synthledger.sources.store import Staged, Store
from synthledger.sources.tables import Change

# Writes a trigger's rows as micro-batches, given the number of the first in the stream's life.
StageFunction = Callable[[DataFrame, int], list[Staged]]

# State that never expires has to lie on disk, and a checkpoint should cost only what has changed.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamOptions:
    """When triggers run. Without `interval_seconds`, a stream works off what has arrived and ends.

    `after_commit` is called with a micro-batch's number once its rows are visible, before Spark's
    checkpoint knows of it.
    """

    interval_seconds: float | None = None
    after_commit: Callable[[int], None] = lambda _number: None


def start_stream(
    store: Store,
    folder: str,
    stream: DataFrame,
    stage: StageFunction,
    options: StreamOptions,
    *,
    stateful: bool = False,
    after_trigger: Callable[[], object] = lambda: None,
) -> StreamingQuery:
    """Start or resume the stream that has its checkpoint in `folder`.

    If a trigger is written as a wave of several micro-batches, they are committed in order. The
    first commit notes where the others lie, so a restart finishes the wave without any Spark job.
    A `stateful` stream hands over the rows of the keys that the trigger has updated.
    """

    def process(arrivals: DataFrame, trigger: int) -> None:
        # Trigger numbers belong to a checkpoint, which the query id identifies.
        job = f"stream {store.spark.sparkContext.getLocalProperty('sql.streaming.queryId')}"
        last_trigger, done, number = store.progress(job, (None, 0, 0))
        if trigger == last_trigger:
            waiting = store.progress(f"{job} wave")[done - 1 :]
            note = {}
            if (
                stateful
            ):  # Spark saves a trigger's state only when its rows are computed.
                arrivals.write.format("noop").mode("append").save()
        else:
            with discarding_intermediates(store.spark):
                waiting = [asdict(batch) for batch in stage(arrivals, number)]
            done, note = 0, {f"{job} wave": waiting[1:]}
        for batch in waiting:
            reached = {
                job: (trigger, done + 1, number + 1),
                **note,
                **batch["progress"],
            }
            store.commit([Change(**change) for change in batch["changes"]], reached)
            options.after_commit(number)
            done, number, note = done + 1, number + 1, {}
        with discarding_intermediates(store.spark):
            after_trigger()

    writer = stream.writeStream.foreachBatch(process).outputMode(
        "update" if stateful else "append"
    )
    if options.interval_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        interval = f"{round(options.interval_seconds * 1000)} milliseconds"
        writer = writer.trigger(processingTime=interval)
    settings = WIDE_ROW_CONF | (_ROCKSDB_STATE_CONF if stateful else {})
    if stateful and is_single_process(store.spark):
        # Every trigger commits each state partition, and one machine gains nothing from 200.
        settings["spark.sql.shuffle.partitions"] = str(get_total_cores(store.spark))
    with default_settings(stream.sparkSession, settings):
        return writer.start(checkpointLocation=f"{folder}/checkpoint")


class DrillStop(RuntimeError):
    """The deliberate failure of a restart drill."""


def run_restart_test(
    start: Callable[[StreamOptions], StreamingQuery],
    options: StreamOptions = StreamOptions(),
) -> None:
    """Run a stream to its end, failing it once at the worst moment on the way.

    That moment is after a micro-batch has been committed and before Spark has acknowledged it.
    """

    def fail(number: int) -> None:
        raise DrillStop(f"stopped on purpose before acknowledging micro-batch {number}")

    try:
        start(replace(options, after_commit=fail)).awaitTermination()
    except StreamingQueryException as error:
        if DrillStop.__name__ not in str(error):
            raise
    start(options).awaitTermination()
