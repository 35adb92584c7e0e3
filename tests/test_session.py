import threading
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import desc

from synthledger import session
from synthledger.operators import ranking
from tests.support import collect_dicts, settings

SETTING = "spark.sql.codegen.methodSplitThreshold"


def with_first_attempt_failure(rows):
    """Return the rows unchanged, but fail each task's first attempt after it emits its output."""

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError

    return rows.mapInArrow(fail_once, rows.schema)


def test_materialize_writes_to_configured_directory(spark):
    (file,) = session.materialize(spark.range(3).coalesce(1)).inputFiles()
    configured_dir = spark.conf.get(
        "spark.checkpoint.dir", None
    ) or session.get_shared_dir(spark)
    assert Path(file.removeprefix("file:")).is_relative_to(
        configured_dir.removeprefix("file:")
    )


def test_rejects_cluster_without_shared_directory(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(type(spark.conf), "get", lambda _conf, _key, default: default)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.new_scratch_dir(spark)


def test_default_settings_revert_on_exit_and_respect_user_overrides(spark):
    with session.default_settings(spark, {SETTING: 1000}):
        with session.default_settings(spark, {SETTING: 1000}):
            pass
        assert spark.conf.get(SETTING) == "1000"
    assert spark.conf.get(SETTING, None) is None
    with settings(spark, {SETTING: "2000"}), session.default_settings(
        spark, {SETTING: 1000}
    ):
        assert spark.conf.get(SETTING) == "2000"


@pytest.mark.parametrize(
    ("text", "size"), [("-1", -1), ("7b", 7), ("2k", 2048), ("1GB", 2**30)]
)
def test_broadcast_threshold_parses_size_units(spark, text, size):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": text}):
        assert session.get_broadcast_threshold(spark) == size


def test_prefetch_runs_concurrently_and_preserves_result_and_error_order(spark):
    start_barrier = threading.Barrier(3, timeout=30)
    started = []

    def action(index):
        started.append(index)
        if index < 3:
            start_barrier.wait()
        return 1 // (index - 2)

    results = session.prefetch_results(spark, action, range(100), at_once=3)
    assert [next(results), next(results)] == [-1, -1]
    with pytest.raises(ZeroDivisionError):
        next(results)
    assert sorted(started) == [0, 1, 2, 3, 4]


def test_row_numbers_are_stable_across_task_retries(spark, as_if_large):
    ranked_df = ranking.numbered(
        with_first_attempt_failure(spark.range(0, 1000, 1, 4)), [desc("id")]
    )
    assert {row["id"] + row["position"] for row in collect_dicts(ranked_df)} == {1000}
    assert ranked_df.count() == 1000
