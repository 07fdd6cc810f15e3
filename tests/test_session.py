"""Sessions keep explicit settings, and concurrent actions inherit the calling thread's context."""

from contextlib import ExitStack
from threading import Event

import pytest

from changescore.session import (
    INITIAL_PARTITIONS_SETTING,
    TUNING_SETTINGS,
    run_concurrently,
    default_settings,
    tune_session,
)
from changescore.workspace import new_work_dir


def test_tuning_preserves_explicit_session_settings(spark):
    overridden_key, *other_keys = TUNING_SETTINGS
    session = spark.newSession()
    session.conf.set(overridden_key, "7m")
    settings = {name: tune_session(session).conf.get(name) for name in TUNING_SETTINGS}
    assert settings == {
        overridden_key: "7m",
        **{name: TUNING_SETTINGS[name] for name in other_keys},
    }


def test_default_setting_persists_until_last_overlapping_context_exits(spark):
    conf_key = "spark.sql.parquet.outputTimestampType"
    first_stack = ExitStack()
    second_stack = ExitStack()
    for stack in (first_stack, second_stack):
        stack.enter_context(default_settings(spark, {conf_key: "TIMESTAMP_MICROS"}))
    first_stack.close()
    assert spark.conf.get(conf_key, None) == "TIMESTAMP_MICROS"
    second_stack.close()
    assert spark.conf.get(conf_key, None) is None


def test_cluster_shuffle_partitions_are_tuned_only_when_unset(spark, monkeypatch):
    monkeypatch.setattr("changescore.session.runs_in_one_process", lambda _: False)
    session = spark.newSession()
    assert tune_session(session).conf.get(INITIAL_PARTITIONS_SETTING, None) is None
    session.conf.unset("spark.sql.shuffle.partitions")
    assert tune_session(session).conf.get(INITIAL_PARTITIONS_SETTING) == "2000"


def test_new_work_dir_raises_on_cluster_without_shared_directory(spark, monkeypatch):
    monkeypatch.setattr("changescore.workspace.runs_in_one_process", lambda _: False)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda name, default: default)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_work_dir(spark, "anything")


def test_concurrent_actions_inherit_local_properties_and_preserve_result_order(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("test.owner", "caller")
    actions = [lambda: sc.getLocalProperty("test.owner"), spark.range(3).count]
    assert run_concurrently(spark, actions) == ["caller", 3]


def test_exception_is_raised_after_other_actions_complete(spark):
    completed = Event()

    def count_and_signal():
        spark.range(3).count()
        completed.set()

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1 / 0, count_and_signal])
    assert completed.is_set()
