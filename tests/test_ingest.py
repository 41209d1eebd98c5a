"""Test ingestion of gzip files into the three outputs, including job failures and corrupt files."""

from __future__ import annotations

import os
import time
from dataclasses import replace

import pytest
from pyspark.errors import PythonException

from logweir.plans import incremental, ledger, replay, resumable
from logweir.plans.ingest import ingest, load_lines
from logweir.queries.loads import ingest_gzip_objects
from logweir.queries.statements import load_statements
from logweir.sinks.unclassified import UnclassifiedExport
from logweir.sinks.warehouse import Warehouse
from logweir.streaming.ingest import load_arriving_files
from tests.samples import (
    RUN_TIME,
    create_df,
    make_log_line,
    to_log_line_rows,
    packed,
    uri,
    write_gzip,
)
from tests.support import (
    SimulatedJobFailure,
    assert_same_rows,
    rows,
    run_sql,
    fail_on_nth_call,
)

# Two lines are loaded, two are unclassified, one is unrouted and one has no target table.
LINES = [
    make_log_line(),
    make_log_line(),
    make_log_line(host="shop.example"),
    make_log_line(host="news.example"),
    make_log_line(host="box.example"),
    make_log_line(path="/ivod/a"),
]


def read_output_rows(outputs, sample):
    """Return the row counts of the warehouse, the unclassified export and the quarantine table."""
    return (
        outputs.warehouse.read().count(),
        outputs.export.read(sample.formats).count(),
        outputs.rejected_lines.read().count(),
    )


@pytest.fixture
def launch(spark, sample, outputs, tmp_path):
    def run_ingest(input_list, project="main", **options):
        base_options = {
            "root": str(tmp_path),
            "settings": sample.settings(),
            "run_time": RUN_TIME,
        }
        return ingest(
            spark, input_list, project, outputs.export.prefix, **base_options, **options
        )

    return run_ingest


def test_every_line_is_written_to_exactly_one_output(launch, outputs, sample, tmp_path):
    akamai_path = write_gzip(tmp_path / "in" / "akamai 1.gz", LINES)
    write_gzip(tmp_path / "in" / "other.gz", ["x"])
    report = launch(f" {tmp_path}/in/*.gz, ,{tmp_path}/in/*.tmp")
    assert report.counters() == {
        "input_files_count": 2,
        "parsed_rows": 6,
        "failed_rows": 1,
        "nomatch_rows": 2,
        "loaded_rows": 2,
    }
    assert read_output_rows(outputs, sample) == (2, 2, 3)
    stored_df = outputs.warehouse.table("it_akamai_ott_logs.web_linear")
    assert rows(stored_df, "file_name", "date_insert") == [(akamai_path, RUN_TIME)] * 2
    assert rows(outputs.rejected_lines.read(), "reason", "line") == [
        ("no_table", LINES[5]),
        ("unknown_layout", "x"),
        ("unrouted", LINES[4]),
    ]


def test_missing_path_fails_before_any_write(launch, outputs, sample, tmp_path):
    with pytest.raises(FileNotFoundError):
        launch(f"{write_gzip(tmp_path / 'akamai.gz', LINES)},{tmp_path}/absent.gz")
    assert read_output_rows(outputs, sample) == (0, 0, 0)


def test_corrupt_file_fails_ingest_or_is_fully_quarantined(
    launch, outputs, sample, tmp_path
):
    write_gzip(tmp_path / "in" / "akamai-sound", LINES)
    # This file is intentionally truncated.
    (tmp_path / "in" / "akamai-cut.gz").write_bytes(packed(LINES * 999)[:-20])
    with pytest.raises(PythonException, match="akamai-cut.gz: damaged"):
        launch(f"{tmp_path}/in/*")
    assert read_output_rows(outputs, sample) == (0, 0, 0)
    launch(f"{tmp_path}/in/*", set_aside_damaged=True)
    assert read_output_rows(outputs, sample) == (2, 2, 2)
    unreadable = rows(outputs.unreadable_objects.read(), "uri", "reason")
    assert unreadable == [(f"{tmp_path}/in/akamai-cut.gz", "damaged")]


def write_edge_case_files(folder):
    """Write five valid files that Spark's built-in sources would skip, and one truncated file."""
    for name in ("_akamai.gz", ".akamai.gz", "akamai.GZ", "akamai", "akamai-old.gz"):
        write_gzip(folder / name, LINES)
    os.utime(folder / "akamai-old.gz", (time.time() - 8 * 86400,) * 2)
    (folder / "akamai-cut.gz").write_bytes(packed(LINES * 999)[:-20])


def test_ingest_reads_all_files_regardless_of_name(launch, outputs, sample, tmp_path):
    write_edge_case_files(tmp_path / "in")
    launch(f"{tmp_path}/in/*", set_aside_damaged=True)
    assert read_output_rows(outputs, sample) == (10, 10, 10)
    assert rows(outputs.rejected_lines.read(), "line_no") == [(5,)] * 5 + [(6,)] * 5


def test_stream_reads_all_files_and_tolerates_a_corrupt_file(outputs, sample, tmp_path):
    def wait_for_rows(min_rows):
        deadline = time.time() + 180
        while outputs.warehouse.read().count() < min_rows:
            assert not query.awaitTermination(1) and time.time() < deadline

    write_gzip(tmp_path / "in" / "akamai.gz", LINES)
    write_edge_case_files(tmp_path / "awkward")
    writer = load_arriving_files(
        f"{tmp_path}/in", sample.settings(), outputs, f"{tmp_path}/progress"
    )
    query = writer.trigger(processingTime="1 second").start()
    try:
        wait_for_rows(2)
        (tmp_path / "awkward").rename(tmp_path / "in" / "_restored")
        wait_for_rows(12)
    finally:
        query.stop()
    write_gzip(tmp_path / "in" / "akamai-last.gz", LINES)
    writer.trigger(availableNow=True).start().awaitTermination()
    assert read_output_rows(outputs, sample) == (14, 14, 14)
    assert rows(outputs.unreadable_objects.read(), "reason") == [("damaged",)]
    assert outputs.rejected_lines.read().filter("line_no IS NULL").isEmpty()


def test_ingest_retry_after_failure_is_idempotent(
    launch, outputs, sample, tmp_path, monkeypatch
):
    write_edge_case_files(tmp_path / "in")
    fail_on_nth_call(monkeypatch, Warehouse, "append_folder", 1)
    with pytest.raises(SimulatedJobFailure):
        launch(f"{tmp_path}/in/*", set_aside_damaged=True, launch_id="nightly/7")
    assert read_output_rows(outputs, sample) == (0, 10, 10)
    for _ in range(2):
        launch(f"{tmp_path}/in/*", set_aside_damaged=True, launch_id="nightly/7")
    assert read_output_rows(outputs, sample) == (10, 10, 10)
    assert outputs.unreadable_objects.read().count() == 1


def test_load_reads_each_line_once_without_caching(spark, sample, outputs, monkeypatch):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    lines_df = create_df(spark, "log_lines", to_log_line_rows({uri(): LINES}))
    monkeypatch.setattr(type(lines_df), "persist", None)
    load_lines(
        lines_df.mapInArrow(count_rows, lines_df.schema),
        sample.settings(),
        outputs,
        RUN_TIME,
    )
    assert rows_read.value == len(LINES) and read_output_rows(outputs, sample) == (
        2,
        2,
        2,
    )


def test_ledger_compacts_completed_batches_and_still_tracks_files(
    spark, outputs, monkeypatch
):
    monkeypatch.setattr(ledger, "MAX_FINISHED_LOTS", 2)
    store = outputs.warehouse.store
    file_ledger = ledger.FileLedger(f"{outputs.folder}/taken", store)
    files_df = spark.range(7).selectExpr("string(id) AS path", "id AS size")
    file_ledger.take_on(files_df.filter("size < 6"), files_per_lot=2)
    for _, step in file_ledger.open_lots():
        store.commit(step=step)
    assert not list(file_ledger.open_lots()) and len(file_ledger.table.folders()) == 1
    file_ledger.take_on(files_df)
    assert [rows(batch_df) for batch_df, _ in file_ledger.open_lots()] == [[("6", 6)]]


def test_load_into_catalog_tables(spark, launch, tmp_path):
    spark.sql("CREATE SCHEMA it_akamai_ott_logs")
    spark.sql(
        "CREATE TABLE it_akamai_ott_logs.web_ivod"
        " (note string, request_path string, date_start date)"
        " USING parquet PARTITIONED BY (date_start)"
    )
    report = launch(
        write_gzip(tmp_path / "akamai.gz", LINES), "spark_catalog", in_catalog=True
    )
    assert (report.lines["loaded"], report.lines["no_table"]) == (1, 2)
    stored_df = spark.table("it_akamai_ott_logs.web_ivod")
    assert rows(stored_df, "note", "request_path") == [(None, "/ivod/a")]
    assert not spark.catalog.tableExists("it_akamai_ott_logs.web_linear")


def test_gzip_object_ingest_matches_line_based_reference(spark, awkward_dir):
    expected = run_sql(load_statements()["stored_rows_per_file"], awkward_dir)
    assert_same_rows(ingest_gzip_objects(spark, awkward_dir).toArrow(), expected)


@pytest.mark.parametrize("stopping_table", ["rejected_lines", "warehouse"])
def test_batched_ingest_resumes_after_failure(
    spark, sample, outputs, tmp_path, monkeypatch, stopping_table
):
    files = [tmp_path / "in" / f"akamai-{i}.gz" for i in range(3)]
    for file in files:
        write_gzip(file, LINES)

    def run_ingest(input_list=f"{tmp_path}/in/*.gz"):
        plan_path = f"{tmp_path}/plan.json"
        return resumable.ingest_in_batches(
            spark, input_list, plan_path, sample.settings(), outputs, files_per_slice=1
        )

    tables = {
        "rejected_lines": outputs.rejected_lines,
        "warehouse": outputs.warehouse.store,
    }
    fail_on_nth_call(monkeypatch, tables[stopping_table], "commit", 2)
    with pytest.raises(SimulatedJobFailure):
        run_ingest()
    assert outputs.warehouse.read().count() == 2

    files[0].write_bytes(b"reading this finished file again would fail")
    assert run_ingest().lines.total() == 2 * len(LINES)
    assert run_ingest().lines.total() == 0
    assert read_output_rows(outputs, sample) == (6, 6, 6)
    assert len(set(rows(outputs.warehouse.read(), "date_insert"))) == 1
    with pytest.raises(ValueError, match="another input list"):
        run_ingest(str(files[1]))


def test_incremental_load_processes_each_object_once(
    spark, sample, outputs, tmp_path, monkeypatch
):
    lines_by_uri = {
        uri(): LINES,
        "gs://z/logs/akamai-1.gz": LINES,
        uri(name=2): LINES[2:],
    }
    lines_df = create_df(spark, "log_lines", to_log_line_rows(lines_by_uri))
    processed_files = incremental.processed_files_table(spark, f"{tmp_path}/handled")

    def run_load():
        report_df = incremental.load_new_objects(
            lines_df, sample.settings(), outputs, processed_files, RUN_TIME
        )
        return rows(report_df, "action", "appended_rows")

    fail_on_nth_call(monkeypatch, outputs.warehouse.store, "commit", 1)
    with pytest.raises(SimulatedJobFailure):
        run_load()
    assert run_load() == [("new", 0), ("new", 2), ("same_name", 0)]
    assert run_load() == [("already_loaded", 0)] * 3
    assert read_output_rows(outputs, sample) == (2, 4, 4)


@pytest.fixture
def loaded(spark, sample, outputs):
    lines_df = create_df(
        spark, "log_lines", to_log_line_rows({uri(): LINES, "unknown.gz": ["x"]})
    )
    load_lines(lines_df, sample.settings(), outputs, RUN_TIME)
    return outputs


def test_replay_splits_export_between_tables_and_a_new_export(
    spark, sample, loaded, tmp_path
):
    remainder = UnclassifiedExport(spark, f"{tmp_path}/remainder")
    export = loaded.export
    draft_settings = sample.settings("draft")
    for expected in ({"loaded": 1, "nomatch": 1}, {}):
        assert (
            replay.replay_unclassified(
                export, draft_settings, loaded.warehouse, remainder, RUN_TIME
            )
            == expected
        )
        assert read_output_rows(replace(loaded, export=remainder), sample) == (3, 1, 3)


def test_replay_writes_each_record_once_after_failure_and_new_loads(
    launch, spark, sample, loaded, tmp_path, monkeypatch
):
    remainder = UnclassifiedExport(spark, f"{tmp_path}/remainder")
    draft_settings = sample.settings("draft")

    def replay_and_load():
        replay.replay_unclassified(
            loaded.export, draft_settings, loaded.warehouse, remainder, RUN_TIME
        )
        launch(write_gzip(tmp_path / "akamai.gz", LINES[2:4]))

    fail_on_nth_call(monkeypatch, loaded.warehouse.store, "commit", 2)
    replay_and_load()
    with pytest.raises(SimulatedJobFailure):
        replay_and_load()
    launch(f"{tmp_path}/akamai.gz")
    replay_and_load()
    assert loaded.warehouse.read().filter("request_host = 'shop.example'").count() == 3
    assert remainder.read(sample.formats).count() == 3


def test_quarantine_replay_recovers_from_failure(sample, loaded, monkeypatch):
    fail_on_nth_call(monkeypatch, loaded.rejected_lines, "commit", 2)
    with pytest.raises(SimulatedJobFailure):
        replay.replay_quarantined(sample.settings("draft"), loaded, RUN_TIME)
    replay.replay_quarantined(sample.settings("draft"), loaded, RUN_TIME)
    assert read_output_rows(loaded, sample) == (4, 2, 1)
