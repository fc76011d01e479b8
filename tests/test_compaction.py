"""Merging a stream's small files: every row once, before, during and after, while the stream goes on."""

from __future__ import annotations

import pytest

from sensorflow.functions.payloads import OBSERVATION_SCHEMA
from sensorflow.sinks import compaction
from sensorflow.sinks.compaction import current_files, merge_small_files, read_merged, replaced_files
from sensorflow.sources.files import read_table
from sensorflow.sources.kafka import message_file_stream
from sensorflow.streaming.observations import start_observation_ingest
from sensorflow.streaming.sinks import run_until_done


@pytest.fixture
def store(spark, small_dir, workdir):
    """A store (its arguments) and a function that lands more messages and lets the stream take them."""
    messages = read_table(spark, small_dir, "messages").limit(60).repartition(6).persist()

    def land(times: int = 1):
        for _ in range(times):
            messages.write.mode("append").parquet(f"{workdir}/landing")
            stream = message_file_stream(spark, f"{workdir}/landing", max_files_per_trigger=1)
            run_until_done(start_observation_ingest(stream, f"{workdir}/out", f"{workdir}/ckpt", available_now=True))
    land()
    yield (spark, f"{workdir}/out", f"{workdir}/merged", OBSERVATION_SCHEMA), land
    messages.unpersist()


def rows(df):
    return sorted(map(str, df.collect()))


def test_merges_keep_every_row_while_the_stream_goes_on(spark, store):
    args, land = store
    before, planned = rows(read_merged(*args)), read_merged(*args)
    assert len(before) == 60 and len(current_files(*args)) == 6
    assert merge_small_files(*args) == 6 and len(current_files(*args)) == 1
    assert rows(read_merged(*args)) == rows(planned) == before  # a reader that planned before goes on
    assert merge_small_files(*args) == 0
    land()
    assert rows(read_merged(*args)) == sorted(before * 2)
    assert merge_small_files(*args) == 7 and len(current_files(*args)) == 1  # the first merge's file is small too
    assert rows(read_merged(*args)) == sorted(before * 2) and replaced_files(*args[::2][:2]).count() == 13
    assert rows(spark.read.parquet(args[1])) == sorted(before * 2)  # the stream's own files are untouched


def test_large_files_stay(store):
    args, _ = store
    assert merge_small_files(*args, target_bytes=16) == 0 and len(current_files(*args)) == 6


def test_a_merge_that_dies_changes_nothing(spark, store, monkeypatch):
    args, _ = store
    before = rows(read_merged(*args))

    def die(*_):
        raise KeyboardInterrupt
    with monkeypatch.context() as patch:
        patch.setattr(compaction, "session_setting", die)  # after the list of files, before their rows
        with pytest.raises(KeyboardInterrupt):
            merge_small_files(*args)
    assert rows(read_merged(*args)) == before and len(current_files(*args)) == 6
    assert merge_small_files(*args) == 6 and rows(read_merged(*args)) == before
