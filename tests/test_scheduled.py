"""Test batched launches: target tables, exports, catch-up planning and object archiving."""

from __future__ import annotations

import gzip
import json
import zlib
from datetime import timedelta

import pytest

from logweir.plans import catchup, scheduled
from logweir.plans.archive import Archive, CorruptArchiveError
from logweir.sinks.warehouse import Warehouse
from logweir.sources.data_folder import DataFolder
from logweir.sources.input_lists import expand_entries
from tests.samples import NOON, create_df, make_log_line, to_log_line_rows, uri
from tests.support import SimulatedJobFailure, rows, fail_on_nth_call

# One line is loaded, one is unclassified and one is unrouted.
LINES = [
    make_log_line(),
    make_log_line(host="news.example"),
    make_log_line(host="box.example"),
]


@pytest.fixture
def landed(spark):
    lines_df = create_df(
        spark,
        "log_lines",
        to_log_line_rows({uri(): LINES, uri(name="unlisted"): LINES[:1]}),
    )
    return (
        create_df(spark, "log_objects", [(uri(), 1, NOON), ("empty", 0, NOON)]),
        lines_df,
    )


def test_each_project_loads_only_its_own_tables_and_columns(
    spark, sample, landed, tmp_path
):
    table_name = "it_akamai_ott_logs.web_linear"
    tables_by_project = {
        "wide": {table_name: ["client_ip"]},
        "narrow": {table_name: []},
        "none": {},
    }
    warehouses = {
        project: Warehouse.create(spark, f"{tmp_path}/{project}", tables)
        for project, tables in tables_by_project.items()
    }
    runs = [
        (run_id, NOON, project, f"{uri()},{uri()}")
        for run_id, project in enumerate(tables_by_project)
    ]
    runs = create_df(spark, "ingest_runs", runs)
    for _ in range(2):
        scheduled.run_launches(runs, *landed, sample.settings(), warehouses)
    actual = [rows(warehouse.read(), "client_ip") for warehouse in warehouses.values()]
    assert actual == [[("192.0.2.1",)] * 2, [(None,)] * 2, []]


@pytest.mark.parametrize("under_root", [False, True])
def test_each_launch_exports_under_its_own_prefix(
    spark, sample, landed, tmp_path, under_root
):
    prefix = "gs://../a" if under_root else f"{tmp_path}/exports"
    run_configs = [
        (uri(), prefix),
        (f"{uri()},{uri()}", f"{prefix}/"),
        (uri(), None),
        (uri(), " "),
    ]
    runs = [
        (run_id, NOON, "p", *config)
        for run_id, config in enumerate([*run_configs, (f"{uri()},x", prefix)])
    ]
    report_df = scheduled.triage_launches(
        create_df(spark, "ingest_runs", runs),
        *landed,
        sample.settings(),
        sample.target_tables,
        scheduled.launch_quarantine_table(spark, f"{tmp_path}/quarantine"),
        f"{tmp_path}/exports" if under_root else None,
    )
    export_folder = f"{prefix}/akamai/20250328-120000"
    assert rows(report_df.filter("target <> 'unrouted'")) == [
        (0, "unclassified", export_folder, 1, 1),
        (1, "unclassified", export_folder, 2, 1),
        (2, "quarantine", "nomatch", 1, 1),
        (3, "quarantine", "nomatch", 1, 1),
    ]
    first_file, second_file = sorted((tmp_path / "exports").rglob("*.gz"))
    assert first_file.parent == second_file.parent and first_file.match(
        "akamai/20250328-120000/*"
    )
    assert json.loads(gzip.decompress(first_file.read_bytes()))["_run_id"] == "0"


def test_planned_input_lists_include_each_assigned_object_once(spark, tmp_path):
    sizes = {
        "b": 60,
        "a": -5,
        "c": 40,
        "d": 500,
        "e": 1,
        "x,y": 1,
        "gl*b": 1,
        " x": 1,
        "": 1,
    }
    listing = [
        (name, size, NOON + timedelta(hours=name != "b"))
        for name, size in sizes.items()
    ]
    objects_df = create_df(spark, "log_objects", listing)
    lists_table = catchup.launch_lists_table(spark, str(tmp_path))
    assigned_df = catchup.plan_launches(objects_df, 100, lists_table).filter(
        "place IS NOT NULL"
    )
    assert rows(lists_table.read()) == [(1, "b,a,c"), (2, "d"), (3, "e")]
    expanded_df = expand_entries(
        lists_table.read().withColumnRenamed("launch_no", "run_id"), objects_df
    )
    assert rows(expanded_df, "uri", "run_id") == rows(assigned_df, "uri", "launch_no")


def test_archive_round_trips_all_lines_with_correct_manifest_stats(
    spark, awkward_dir, tmp_path
):
    data = DataFolder(spark, awkward_dir)
    archive = Archive(spark, str(tmp_path))
    archive.add(data.lines, data.objects, data.formats)
    expected = dict.fromkeys((row.uri for row in data.objects.collect()), (0, 0, 0))
    for object_uri, line_no, line in rows(data.lines):
        line_stats = (
            1,
            len(line.encode()) + 1,
            zlib.crc32(f"{line_no}\t{line}".encode()),
        )
        expected[object_uri] = tuple(
            map(sum, zip(line_stats, expected.get(object_uri, (0, 0, 0))))
        )
    assert {row[0]: row[3:] for row in rows(archive.manifest.read())} == expected
    assert rows(archive.restore(expected)) == rows(data.lines)
    assert (
        len(archive.restore([object_uri]).inputFiles())
        == 1
        < len(archive.lines.read().inputFiles())
    )


def test_archive_retry_after_failure_does_not_duplicate_lines(
    spark, sample, landed, tmp_path, monkeypatch
):
    (objects_df, lines_df), archive = landed, Archive(spark, str(tmp_path))
    fail_on_nth_call(monkeypatch, archive.manifest, "commit", 1)
    with pytest.raises(SimulatedJobFailure):
        archive.add(lines_df, objects_df, sample.formats)
    for _ in range(2):
        archive.add(lines_df, objects_df, sample.formats)
    assert archive.lines.read().count() == 4
    assert rows(archive.manifest.read(), "line_count", "layout", "arrival_date") == [
        (0, None, NOON.date()),
        (1, "akamai", None),
        (3, "akamai", NOON.date()),
    ]


def test_archive_with_missing_line_is_not_committed(
    spark, sample, landed, tmp_path, monkeypatch
):
    (objects_df, lines_df), archive = landed, Archive(spark, str(tmp_path))
    original_stage = archive.lines.stage
    monkeypatch.setattr(
        archive.lines,
        "stage",
        lambda table, order: original_stage(table.limit(3), order),
    )
    with pytest.raises(CorruptArchiveError):
        archive.add(lines_df, objects_df, sample.formats)
    assert not archive.lines.folders() and not archive.manifest.folders()
