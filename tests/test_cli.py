"""End-to-end tests for the command-line interface."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest

from logweir.cli import main
from logweir.plans import masking
from logweir.plans.ingest import warehouse_path
from logweir.session import setting
from logweir.sinks.warehouse import Warehouse
from tests.samples import make_log_line, write_gzip
from tests.support import rows


def test_ingest_repair_and_maintenance_commands(spark, empty_dir, tmp_path, capsys):
    def run_cli(*args):
        main(" ".join(args).split())
        return capsys.readouterr().out

    hosts = ["web.example", "web.example", "shop.example", "box.example"]
    input_path = write_gzip(
        tmp_path / "akamai.gz", [make_log_line(host=host) for host in hosts]
    )
    write_gzip(
        tmp_path / "arrivals" / "day" / "akamai.gz", [make_log_line(path="/live/vod")]
    )
    project_args = f"--root {tmp_path} --project main"
    settings_args = f"{project_args} --settings {empty_dir}"
    load_args = f"{settings_args} --export-prefix {tmp_path}/export"
    draft_args = f"{settings_args} --export-prefix {tmp_path}/rest --rule-set draft"

    run_cli("create", settings_args)
    assert (
        json.loads(run_cli("ingest", load_args, "--inputs", input_path))["loaded_rows"]
        == 2
    )
    run_cli(
        "backfill", load_args, f"--inputs {tmp_path}/*.tmp --plan-file {tmp_path}/plan"
    )
    run_cli(
        "stream",
        load_args,
        f"--arrivals {tmp_path}/arrivals --checkpoint {tmp_path}/progress --once",
    )
    assert json.loads(
        run_cli("replay", draft_args, f"--from-prefix {tmp_path}/export")
    ) == {"loaded": 1}
    assert json.loads(run_cli("release", draft_args)) == {"loaded": 1}
    assert json.loads(run_cli("dedupe", project_args)) == {"removed_rows": 1}
    assert (
        json.loads(run_cli("reclassify", settings_args, "--rule-set draft"))["moved"]
        == 1
    )
    assert "batch=" in run_cli("compact", project_args, "--keep-from 2025-03-01")
    with setting(spark, masking.SECRET_CONFIG_KEY, "made up for the test"):
        run_cli("mask", project_args, f"--output {tmp_path}/masked")

    expected_tables = [("vod_box",), ("web_linear",), ("web_vod",), ("web_vod",)]
    warehouse = Warehouse(spark, warehouse_path(str(tmp_path), "main"))
    assert rows(warehouse.read(), "table_name") == expected_tables
    assert (
        rows(masking.masked_table(spark, f"{tmp_path}/masked").read(), "table_name")
        == expected_tables
    )


def test_query_writes_all_result_rows(spark, typical_dir, tmp_path):
    main(
        [
            "query",
            "route_requests",
            "--data",
            typical_dir,
            "--output",
            f"{tmp_path}/out",
        ]
    )
    line_count = pq.read_metadata(f"{typical_dir}/log_lines.parquet").num_rows
    assert spark.read.parquet(f"{tmp_path}/out").count() == line_count


def test_input_list_is_required(capsys):
    with pytest.raises(SystemExit):
        main("ingest --root r --project p --settings s --export-prefix e".split())
    assert "--inputs" in capsys.readouterr().err
