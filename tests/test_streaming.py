"""Micro-batch tests for streaming jobs, covering late data, restarts and batch replay."""

from __future__ import annotations

import os
from datetime import datetime, timedelta
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from logweir.streaming import ingest, late_lines, monitors, sessions
from logweir.streaming.batches import read_line_stream
from tests.samples import NOON, create_arrow_table, make_log_line, to_log_line_rows, uri
from tests.support import rows, fail_on_nth_call


def timestamp_at(minutes):
    return NOON + timedelta(minutes=minutes)


class FileStreamHarness:
    """Feed a file stream source, restarting the job from its checkpoint for each new file."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.numbers = count()
        self.checkpoint = str(folder / "checkpoint")
        self.output = str(folder / "output")
        (folder / "in").mkdir()

    def stream(self, *schema):
        return read_line_stream(self.spark, str(self.folder / "in"), *schema)

    def deliver(self, job, lines, arrived_at=NOON):
        file_index = next(self.numbers)
        table = create_arrow_table(
            "log_lines", to_log_line_rows({uri(name=file_index): lines})
        )
        table = table.append_column("arrived_at", pa.array([arrived_at] * len(lines)))
        pq.write_table(table, self.folder / "in" / f"{file_index}.parquet")
        self.run(job)

    def run(self, job):
        job.trigger(availableNow=True).start().awaitTermination()

    def repeat_last_batch(self, job):
        """Replay the last micro-batch, simulating a crash just before its checkpoint commit."""
        commits_dir = self.folder / "checkpoint" / "commits"
        last_commit = max(commits_dir.glob("[0-9]*")).name
        for name in (last_commit, f".{last_commit}.crc"):
            (commits_dir / name).unlink()
        self.run(job)


@pytest.fixture
def feed(spark, tmp_path):
    return FileStreamHarness(spark, tmp_path)


def test_each_line_is_written_exactly_once_across_failures(
    feed, sample, outputs, monkeypatch
):
    job = ingest.load_continuously(
        feed.stream(), sample.settings(), outputs, feed.checkpoint
    )
    lines = [
        make_log_line(),
        make_log_line(),
        make_log_line(host="news.example"),
        make_log_line(host="box.example"),
    ]
    fail_on_nth_call(monkeypatch, outputs.warehouse.store, "commit", 1)
    with pytest.raises(StreamingQueryException):
        feed.deliver(job, lines)
    feed.deliver(job, lines)
    feed.repeat_last_batch(job)
    assert outputs.warehouse.read().count() == 4
    assert outputs.export.read(sample.formats).count() == 2
    assert outputs.rejected_lines.read().count() == 2


def test_duplicates_are_dropped_regardless_of_lateness(spark, feed, sample):
    table = ingest.deduplicated_lines_table(spark, feed.output)
    job = ingest.deduplicate_stream(
        feed.stream(), sample.formats, table, feed.checkpoint
    )
    base_line, future_line, old_line = (
        make_log_line(time=timestamp_at(minutes)) for minutes in (0, 10**5, -(10**5))
    )
    feed.deliver(job, [base_line, base_line, future_line, "# note"])
    feed.deliver(job, [f" {base_line}\t", old_line])
    feed.repeat_last_batch(job)
    assert rows(table.read(), "line") == sorted(
        [(base_line,), (future_line,), (old_line,)]
    )


def test_late_line_updates_its_event_time_window(spark, feed, sample):
    table = monitors.traffic_table(spark, feed.output)
    formats, rules = sample.formats, sample.rules()
    job = monitors.track_traffic(feed.stream(), formats, rules, table, feed.checkpoint)
    feed.deliver(
        job, [make_log_line(time=timestamp_at(minutes)) for minutes in (0, 5, 10**4)]
    )
    feed.deliver(job, [make_log_line(time=timestamp_at(4.99), status=503, size=-1)])
    feed.repeat_last_batch(job)
    assert rows(table.read(), "window_start", "requests", "bytes", "server_errors") == [
        (timestamp_at(0), 2, 100.0, 1),
        (timestamp_at(5), 1, 100.0, 0),
        (timestamp_at(10**4), 1, 100.0, 0),
    ]


def test_late_lines_raise_and_retract_alerts(spark, feed, sample):
    table = monitors.alert_table(spark, feed.output)
    job = monitors.raise_error_alerts(
        feed.stream(), sample.formats, table, feed.checkpoint
    )
    feed.deliver(job, [make_log_line(status=500)] * 4)
    assert table.read().isEmpty()
    feed.deliver(job, [make_log_line(status=599)])
    assert rows(table.read(), "window_start") == [
        (timestamp_at(-10),),
        (timestamp_at(-5),),
        (timestamp_at(0),),
    ]
    feed.deliver(
        job,
        [make_log_line(time=timestamp_at(-10))] * 46
        + [make_log_line(time=timestamp_at(10))] * 45,
    )
    assert rows(table.read(), "window_start", "error_rate") == [
        (timestamp_at(-5), 1.0),
        (timestamp_at(0), 0.1),
    ]


def test_out_of_order_lines_do_not_overwrite_latest_edge_status(spark, feed, sample):
    table = monitors.edge_table(spark, feed.output)
    job = monitors.track_edges(feed.stream(), sample.formats, table, feed.checkpoint)
    feed.deliver(
        job,
        [
            make_log_line(time=timestamp_at(121), edge="a", status="-"),
            make_log_line(edge="b"),
        ],
    )
    feed.deliver(
        job,
        [
            make_log_line(edge="a", status=503),
            make_log_line(time=timestamp_at(1), edge="c"),
        ],
    )
    assert rows(monitors.flag_silent_edges(table.read()).drop("layout")) == [
        ("a", 2, timestamp_at(121), None, timestamp_at(0), False),
        ("b", 1, timestamp_at(0), 200, None, True),
        ("c", 1, timestamp_at(1), 200, None, False),
    ]


def test_late_line_merges_sessions_across_midnight(spark, feed, sample):
    table = sessions.session_table(spark, feed.output)
    formats, rules = sample.formats, sample.rules()
    job = sessions.track_sessions(feed.stream(), formats, rules, table, feed.checkpoint)
    feed.deliver(
        job,
        [make_log_line(time=timestamp_at(minutes)) for minutes in (700, 760, 10**4)],
    )
    assert table.read().count() == 3
    feed.deliver(job, [make_log_line(time=timestamp_at(730))])
    feed.repeat_last_batch(job)
    assert rows(table.read(), "session_start", "session_end", "requests") == [
        (timestamp_at(700), timestamp_at(760), 3),
        (timestamp_at(10**4), timestamp_at(10**4), 1),
    ]


def test_session_is_extended_in_the_last_minutes_of_year_9999(spark, feed, sample):
    table = sessions.session_table(spark, feed.output)
    formats, rules = sample.formats, sample.rules()
    job = sessions.track_sessions(feed.stream(), formats, rules, table, feed.checkpoint)
    event_times = [datetime(9999, 12, 31, 23, minute) for minute in (50, 55)]
    for event_time in event_times:
        feed.deliver(job, [make_log_line(time=event_time)])
    assert rows(
        table.read(), "string(session_start)", "string(session_end)", "requests"
    ) == [(*map(str, event_times), 2)]


def test_batch_does_not_rewrite_files_of_closed_sessions(spark, feed, sample):
    table = sessions.session_table(spark, feed.output)
    formats, rules = sample.formats, sample.rules()
    job = sessions.track_sessions(feed.stream(), formats, rules, table, feed.checkpoint)
    feed.deliver(
        job, [make_log_line(time=timestamp_at(minutes)) for minutes in (0, 100, 200)]
    )
    files_before = set(table.read().inputFiles())
    feed.deliver(
        job, [make_log_line(time=timestamp_at(210)), make_log_line(client="192.0.2.2")]
    )
    assert (
        len(files_before) == 3
        and len(files_before & set(table.read().inputFiles())) == 2
    )
    assert rows(table.read(), "requests") == [(1,), (1,), (1,), (2,)]


def test_stream_reads_files_regardless_of_modification_time(spark, feed, sample):
    table = ingest.deduplicated_lines_table(spark, feed.output)
    job = ingest.deduplicate_stream(
        feed.stream(), sample.formats, table, feed.checkpoint
    )
    feed.deliver(job, [make_log_line()])
    restored_path = feed.folder / "in" / "restored.parquet"
    pq.write_table(
        create_arrow_table(
            "log_lines", to_log_line_rows({uri(): [make_log_line(size=1)]})
        ),
        restored_path,
    )
    os.utime(restored_path, (0, 0))
    feed.run(job)
    assert table.read().count() == 2


def test_high_water_mark_ignores_simultaneous_arrivals_across_batches(
    spark, feed, sample
):
    late_table = late_lines.late_lines_table(spark, feed.output)
    progress_table = late_lines.progress_table(spark, f"{feed.output}-progress")
    arrivals_df = feed.stream(late_lines.ARRIVAL_SCHEMA)
    job = late_lines.divert_late_lines(
        arrivals_df, sample.formats, late_table, progress_table, feed.checkpoint
    )
    for arrival_minute, event_minutes in [
        (0, [0, -999]),
        (1, [500]),
        (1, [-120, -121]),
        (2, [379]),
    ]:
        feed.deliver(
            job,
            [make_log_line(time=timestamp_at(minute)) for minute in event_minutes],
            timestamp_at(arrival_minute),
        )
    feed.repeat_last_batch(job)
    assert rows(late_table.read(), "request_time", "high_mark") == [
        (timestamp_at(-121), timestamp_at(0)),
        (timestamp_at(379), timestamp_at(500)),
    ]
    assert progress_table.read().count() == 2
