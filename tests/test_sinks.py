"""Tests for versioned tables, the warehouse and the unclassified export."""

from __future__ import annotations

import gzip
import json
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from datetime import timedelta
from pathlib import Path
from random import Random
from threading import Barrier

import pytest

from logweir.operators.classify import classify_lines
from logweir.operators.frames import create_literal_df, extend
from logweir.operators.parse import field_values
from logweir.session import setting
from logweir.sinks import gzip_text
from logweir.sinks.unclassified import UnclassifiedExport
from logweir.sinks.versioned import (
    ConcurrentRewriteError,
    IdempotencyKey,
    VersionedTable,
    partition_of,
)
from logweir.sinks.warehouse import DESTINATION_EXPR, MissingTableError, Warehouse
from tests.samples import (
    RUN_TIME,
    create_df,
    make_log_line,
    to_log_line_rows,
    request,
    uri,
)
from tests.support import with_batch_size_limit, rows


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(
        spark, f"{tmp_path}/t [1] 5%", {"n": "int", "part": "string"}, ["part"]
    )


def values(table, *pairs):
    return create_literal_df(table.spark, pairs, "n int, part string")


def create_sink_records_df(spark, *requests):
    return extend(
        create_df(spark, "loaded_requests", requests), destination=DESTINATION_EXPR
    )


def test_staged_rows_stay_invisible_until_committed(table):
    staged = table.stage(values(table, (1, "a")))
    assert table.read().isEmpty() and len(table.unused_paths()) == 1
    table.commit(staged)
    assert rows(table.read()) == [(1, "a")] and not table.unused_paths()


def test_replace_only_affects_folders_in_read_snapshot(table):
    special_partition = "a/b=c %*é"
    table.append(values(table, (1, special_partition), (2, "other")))
    snapshot_df = table.read()
    target_folders = table.folders_of(values(table, (0, special_partition)))
    table.append(values(table, (3, special_partition)))
    table.replace(target_folders, values(table, (4, special_partition)))
    assert rows(table.read()) == [
        (2, "other"),
        (3, special_partition),
        (4, special_partition),
    ]
    assert rows(snapshot_df) == [(1, special_partition), (2, "other")]
    with pytest.raises(ConcurrentRewriteError):
        table.replace(target_folders, values(table, (5, special_partition)))


def test_append_is_applied_once_per_idempotency_key(table):
    for i, key in enumerate(
        [
            IdempotencyKey("x", 0),
            IdempotencyKey("x", 0),
            IdempotencyKey("y", 0),
            IdempotencyKey("x", 1),
        ]
    ):
        table.append(values(table, (i, "a")), key)
    assert rows(table.read(), "n") == [(0,), (2,), (3,)]


def reopen_table(table):
    return VersionedTable(table.spark, table.path, table.columns, table.partition_by)


def test_concurrent_appends_all_persist_with_constant_commit_size(table):
    def append_batches(writer_id):
        writer_table = reopen_table(table)
        for i in range(40):
            writer_table.commit(frozenset([f"batch={writer_id}{i:02d}/part=a"]))

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(append_batches, range(4)))
    assert len(table.folders()) == 160
    assert (
        len({file.stat().st_size for file in Path(table.path).glob("commits/*.json")})
        == 1
    )


def test_at_most_one_concurrent_rewrite_is_committed(table):
    def rewrite(old_folder, writer_id):
        writer_table = reopen_table(table)
        barrier.wait()
        with suppress(ConcurrentRewriteError):
            writer_table.commit(
                frozenset([old_folder.replace("old", writer_id)]),
                frozenset([old_folder]),
            )

    barrier = Barrier(4)
    for partition in range(10):
        table.commit(frozenset([old_folder := f"batch=old/part={partition}"]))
        with ThreadPoolExecutor(4) as pool:
            list(pool.map(rewrite, [old_folder] * 4, "abcd"))
    assert sorted(map(partition_of, table.folders())) == [
        (str(partition),) for partition in range(10)
    ]


def test_load_fails_if_warehouse_or_table_is_missing(spark, outputs, tmp_path):
    with pytest.raises(MissingTableError):
        Warehouse(spark, f"{tmp_path}/absent")
    with pytest.raises(MissingTableError, match="web_ivod"):
        outputs.warehouse.append(
            create_sink_records_df(spark, request(), request(table_name="web_ivod"))
        )
    assert outputs.warehouse.read().isEmpty()


def test_undeclared_columns_are_dropped_until_added_to_schema(spark, outputs):
    warehouse = outputs.warehouse
    table_name = "it_akamai_ott_logs.web_vod"
    warehouse.append(
        create_sink_records_df(
            spark, request(table_name="web_vod", user_agent="dropped")
        )
    )
    assert "user_agent" not in warehouse.table(table_name).columns
    warehouse.declare({table_name: ["user_agent"]})
    warehouse.append(
        create_sink_records_df(spark, request(table_name="web_vod", user_agent="kept"))
    )
    assert rows(warehouse.table(table_name), "user_agent") == [("kept",), (None,)]


@pytest.fixture
def unclassified(spark, sample):
    user_agent_field = {"csUserAgent": ' "a", {b=c}\\ \x01 é '}
    lines_by_uri = {
        uri("raiway"): [
            make_log_line("raiway", host="x", fields=user_agent_field),
            "",
            "",
        ],
        uri(): ["# a"],
    }
    lines_df = create_df(spark, "log_lines", to_log_line_rows(lines_by_uri))
    return classify_lines(lines_df, sample.formats, sample.rules())


def test_export_writes_one_file_per_layout_and_round_trips(
    spark, sample, unclassified, tmp_path
):
    export = UnclassifiedExport(spark, f"{tmp_path}/")
    timestamp = "20250402-060000"
    export.write(unclassified, sample.formats, RUN_TIME)
    files = sorted(tmp_path.rglob("*.gz"))
    assert [str(file.relative_to(tmp_path)) for file in files] == [
        f"{layout}/{timestamp}/{layout}_nomatch_{timestamp}-0000-of-0001.txt.gz"
        for layout in ("akamai", "raiway")
    ]
    assert sorted(folder.name for folder in tmp_path.iterdir()) == ["akamai", "raiway"]
    expected_fields = {
        "_model": "akamai",
        "_service": "nomatch",
        "cp_code": "a",
        "asnum": "",
    }
    assert (
        json.loads(gzip.decompress(files[0].read_bytes())).items()
        >= expected_fields.items()
    )
    columns = ("layout", "file_name", field_values(sample.formats))
    assert rows(export.read(sample.formats), *columns) == rows(unclassified, *columns)


def test_export_never_overwrites_and_skips_replayed_batches(
    spark, sample, unclassified, tmp_path
):
    export = UnclassifiedExport(spark, str(tmp_path))
    for run_time in (RUN_TIME, RUN_TIME + timedelta(hours=1)):
        export.write(
            unclassified, sample.formats, run_time, IdempotencyKey("stream", 0)
        )
    export.write(unclassified, sample.formats, RUN_TIME)
    export.write(unclassified, sample.formats, RUN_TIME)
    folder_counts_df = export.read(sample.formats).groupBy("folder").count()
    assert rows(folder_counts_df) == [
        ("akamai/20250402-060000", 3 * 1),
        ("raiway/20250402-060000", 3 * 3),
    ]


@pytest.mark.parametrize("shards, count", [(1, 4000), (4, 4000), (4, 1)])
def test_export_file_count_matches_requested_shards(
    spark, sample, tmp_path, shards, count
):
    lines_df = spark.range(count, numPartitions=8).selectExpr(
        "'akamai' uri", "md5(string(id)) line"
    )
    export = UnclassifiedExport(spark, str(tmp_path), shards)
    classified_df = classify_lines(lines_df, sample.formats, sample.rules())
    with setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k"):
        export.write(classified_df, sample.formats, RUN_TIME)
    suffixes = sorted(file.name[-19:] for file in tmp_path.rglob("*.gz"))
    assert suffixes == [
        f"{shard:04d}-of-{shards:04d}.txt.gz" for shard in range(shards)
    ]
    assert export.read(sample.formats).count() == count
    assert spark.read.text(f"{tmp_path}/akamai/*").count() == count


def test_large_gzip_file_is_written_in_bounded_arrow_batches(
    spark, tmp_path, monkeypatch
):
    for func_name in ("_pack", "_write"):
        monkeypatch.setattr(
            gzip_text, func_name, with_batch_size_limit(getattr(gzip_text, func_name))
        )
    rng, file = Random(4), tmp_path / "large.gz"
    lines = [rng.randbytes(5000).hex() for _ in range(2000)]
    lines_df = create_df(
        spark, "log_lines", to_log_line_rows({str(file): lines})
    ).coalesce(1)
    with setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", "64m"):
        written_files_df = gzip_text.write_gzip_text(
            lines_df.selectExpr("uri AS path", "line AS text")
        )
        assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == "64m"
    assert rows(written_files_df) == [(str(file), file.stat().st_size)]
    assert sorted(gzip.decompress(file.read_bytes()).decode().splitlines()) == sorted(
        lines
    )
