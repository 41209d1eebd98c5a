"""Test parsing, classification and routing of raw log lines."""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import datetime

import pytest

from logweir.operators import json_vendor
from logweir.operators.canonical import parse_canonical_records, to_records
from logweir.operators.classify import RuleSet, classify_lines
from logweir.operators.formats import FormatRegistry, Layout
from logweir.operators.mappers import BUILT_IN_MAPPERS
from logweir.operators.parse import parse_as, with_layout
from logweir.operators.route import Settings, build_loadable_records, route_lines
from logweir.queries.lines import canonical_custom_mapper
from logweir.sources.data_folder import DataFolder
from logweir.sources.layout_files import read_layout_files
from tests.samples import (
    NOON,
    OBJECT_NAMES,
    create_df,
    layouts,
    make_log_line,
    to_log_line_rows,
    uri,
    write_folder,
)
from tests.support import physical_plan, rows


def create_log_lines_df(spark, objects):
    return create_df(spark, "log_lines", to_log_line_rows(objects))


def test_detects_layout_from_uri(spark, sample):
    expected = {
        "gs://b/in/2025-akAMai-1.gz": "akamai",
        "gs://b/in/E2ABC.raiway.gz": "cloudfront",
        "gs://b/in/e2abc-cloudfront.gz": None,
        "gs://b/aws-relay/raiway-1.gz": "cloudfront_legacy",
        "gs://aws/raiway-1.gz": "raiway",
        "gs://b/Exports/0101_SN-edge.gz": "housecdn",
    }
    objects_df = create_df(spark, "log_objects", [(name,) for name in expected])
    assert (
        dict(rows(with_layout(objects_df, sample.formats), "uri", "layout")) == expected
    )


def test_undeclared_layout_does_not_fall_through_to_next_hint(spark, sample):
    objects_df = create_df(spark, "log_objects", [("aws/akamai.gz",)])
    assert rows(with_layout(objects_df, sample.formats.only("akamai")), "layout") == [
        (None,)
    ]


def test_first_matching_rule_determines_service(spark, sample):
    expected = {
        ("WEB.example", "/LIVE/a"): "web_linear",
        ("web.example", "/ivod/a"): "web_ivod",
        ("web.example", "/vod/online"): "web_linear",
        ("web-box.example", "/vod/a"): "web_vod",
        ("web-box.example", "/a"): "vod_box",
        ("web.example", "/a"): "nomatch",
    }
    lines = [make_log_line(host=host, path=path) for host, path in expected]
    classified_df = classify_lines(
        create_log_lines_df(spark, {uri(): lines}), sample.formats, sample.rules()
    )
    assert rows(classified_df, "line_no", "service") == [
        *enumerate(expected.values(), 1)
    ]


def test_all_layouts_parse_to_same_canonical_record(spark, sample):
    lines_df = create_log_lines_df(
        spark, {uri(layout): [make_log_line(layout)] for layout in OBJECT_NAMES}
    )
    expected = {
        "request_time": NOON,
        "client_ip": "192.0.2.1",
        "http_status_code": 200,
        "request_host": "web.example",
        "request_path": "/live/a.m4s",
        "total_bytes": 100.0,
        "edge_ip": "edge-1",
    }
    assert (
        rows(parse_canonical_records(lines_df, sample.formats), *expected)
        == [(*expected.values(),)] * 5
    )


def test_fallbacks_differ_by_layout(spark, sample):
    fields = {
        "requestedHost": "-",
        "xHostHeader": "-",
        "csHost": "dist.example",
        "csBytes": "7",
    }
    objects = {
        uri(name): [make_log_line(name, size="n/a", fields=fields)]
        for name in OBJECT_NAMES
    }
    records_df = parse_canonical_records(
        create_log_lines_df(spark, objects), sample.formats
    )
    assert rows(records_df, "layout", "request_host", "total_bytes") == [
        ("akamai", "web.example", None),
        ("cloudfront", "-", 7.0),
        ("cloudfront_legacy", "-", None),
        ("housecdn", "-", 7.0),
        ("raiway", "web.example", 7.0),
    ]


def test_routing_assigns_each_disposition(spark, sample):
    cases = [
        ("gs://bucket/other.gz", make_log_line(), "unknown_layout"),
        (uri(), "#Fields: date time", "nomatch"),
        (uri(), make_log_line(host="box.example", path="/a"), "unrouted"),
        (
            uri("raiway"),
            make_log_line("raiway", fields={"datetime": "-"}),
            "no_timestamp",
        ),
        (
            uri("housecdn"),
            make_log_line("housecdn", fields={"datetime": "-"}),
            "bad_time",
        ),
        (uri(), make_log_line(path="/ivod/a"), "no_table"),
        (uri(), make_log_line(status="200.0", size="nan"), "loaded"),
    ]
    lines_df = create_df(
        spark, "log_lines", [(case[0], i, case[1]) for i, case in enumerate(cases)]
    )
    routed_df = route_lines(lines_df, sample.settings(), sample.target_tables)
    assert rows(routed_df, "line_no", "disposition") == [
        (i, case[2]) for i, case in enumerate(cases)
    ]


def test_empty_settings_reject_every_line(spark):
    empty_settings = Settings(FormatRegistry(()), RuleSet(), {})
    routed_df = route_lines(
        create_log_lines_df(spark, {uri(): [make_log_line()]}), empty_settings, []
    )
    assert rows(routed_df, "disposition") == [("unknown_layout",)]
    assert build_loadable_records(routed_df, empty_settings.formats).isEmpty()


def test_undeclared_field_is_null_and_missing_trailing_field_is_empty(spark):
    partial_layout = Layout.from_json(
        "akamai", "whitespace", '{"request_time": 0, "request_path": 5}'
    )
    records_df = parse_canonical_records(
        create_log_lines_df(spark, {uri(): ["0 x"]}), FormatRegistry((partial_layout,))
    )
    assert rows(records_df, "request_host", "request_path") == [(None, "")]


def test_tolerates_missing_layout_files(spark, tmp_path):
    (tmp_path / "raiway_model.json").write_text(json.dumps(layouts()["raiway"][1]))
    formats = read_layout_files(spark, str(tmp_path))
    line = make_log_line("raiway", fields={"csUserAgent": "Play 1"})
    records_df = parse_canonical_records(
        create_log_lines_df(spark, {uri("raiway"): [line], uri(): ["x"]}), formats
    )
    assert rows(records_df, "layout", "user_agent") == [("raiway", "Play 1")]


@pytest.mark.parametrize(
    "split_on, fields", [("comma", '{"a": 0}'), ("tab", '{"a": -1}'), ("tab", '["a"]')]
)
def test_rejects_invalid_layouts(split_on, fields):
    with pytest.raises(ValueError, match="layout 'x'"):
        Layout.from_json("x", split_on, fields)


def test_layout_without_mapper_raises_lookup_error(spark):
    formats = FormatRegistry((Layout.from_json("other", "tab", '{"a": 0}'),))
    with pytest.raises(LookupError, match="'other' has no mapper"):
        to_records(parse_as(create_log_lines_df(spark, {}), formats, "other"), formats)


def test_registered_vendor_is_routed_alongside_built_in_vendors(spark, sample):
    settings = replace(
        sample.settings(), formats=json_vendor.register_vendor(sample.formats)
    )
    objects = {
        "newvendor-1.gz": ['{"at": 0, "url": "https://web/vod"}'],
        uri(): [make_log_line()],
    }
    assert rows(
        route_lines(create_log_lines_df(spark, objects), settings, []), "destination"
    ) == [
        ("it_akamai_ott_logs.web_linear",),
        ("it_newvendor_ott_logs.web_vod",),
    ]
    assert "newvendor" not in BUILT_IN_MAPPERS
    with pytest.raises(ValueError, match="already has a mapper"):
        json_vendor.register_vendor(settings.formats)


@pytest.mark.parametrize(
    "names, expected",
    [
        ("date_start cp_code user-agent_* turn_around_time x y", (1, "a", 2.0)),
        (
            "date_start cp_code user_agent turn_around_time cpcode turnaround_time",
            (None, "a", 3.0),
        ),
        ("request_time CPCODE user-agent a b c", (None, None, None)),
    ],
)
def test_first_declared_alias_takes_precedence_even_if_malformed(
    spark, names, expected
):
    positions = {name: position for position, name in enumerate(names.split())}
    formats = FormatRegistry(
        (Layout.from_json("akamai", "whitespace", json.dumps(positions)),)
    )
    records_df = parse_canonical_records(
        create_log_lines_df(spark, {uri(): ["0 1 a 2 junk 3"]}), formats
    )
    assert rows(records_df, "cpcode", "user_agent", "turnaround_time") == [expected]


def test_json_lines_require_valid_object_and_integer_timestamp(spark, tmp_path):
    nulls = (None,) * 5
    valid_cases = {
        '{"at":1,"peer":"p","url":"http://h/a?b","reply":{"code":200,"bytes":1.5e3},"x":[]}': (
            ("p", 200, "h", "/a", 1500.0)
        ),
        ' {"reply": {"code": 200.0, "bytes": 7}, "peer": 5, "at": 1} ': (
            *nulls[:4],
            7.0,
        ),
        '{"reply": {"code": "200", "bytes": "7"}, "url": null, "at": 1}': nulls,
        '{"reply": {"code": 2147483648, "bytes": true}, "url": {"a": 1}, "at": 1}': nulls,
        '{"reply": "{\\"code\\": 200}", "at": 1, "peer": ""}': ("", *nulls[:4]),
        '{"reply": [{"code": 200}, {"at": 5}], "at": 1, "peer": "p"}': (
            "p",
            *nulls[:4],
        ),
        '{"at": 1, "peer": "p", "peer": "p", "_malformed": 1}': ("p", *nulls[:4]),
        '{"_none": 1, "_corrupt_record": 1, "at": 1, "peer": "p"}': ("p", *nulls[:4]),
    }
    invalid_lines = [
        '{"at": 1',
        '{"at": 1} x',
        '{"at": 1},{}',
        '{"at": 1}]',
        '[{"at": 1}]',
        "{'at': 1}",
        "",
    ]
    invalid_lines += [
        '{"at": "1"}',
        '{"at": 1.0}',
        '{"at": 1e3}',
        '{"At": 1}',
        '{"at": 253402300800000}',
    ]
    invalid_lines += ['{"at": 1, "x": NaN}', '{"at": 1, "x": \'a\'}']
    folder = write_folder(
        tmp_path,
        log_lines=to_log_line_rows({"aws/newvendor-1": [*valid_cases, *invalid_lines]}),
    )
    records = canonical_custom_mapper(spark, folder).orderBy("line_no").collect()
    assert [record[4:9] for record in records] == list(valid_cases.values())
    assert {record.request_time for record in records} == {
        datetime(1970, 1, 1, microsecond=1000)
    }


def test_load_uses_single_codegen_stage_without_shuffle_or_python(spark, typical_dir):
    data = DataFolder(spark, typical_dir)
    routed_df = route_lines(data.lines, data.settings(), data.target_tables)
    records_df = build_loadable_records(routed_df, data.formats)
    plan = physical_plan(records_df)
    assert (
        "Exchange" not in plan and "Python" not in plan and plan.count("FileScan") == 1
    )
    stages = records_df._jdf.queryExecution().debug().codegenToSeq()
    assert stages.size() == 1
    # The JVM does not JIT-compile methods with more than 8,000 bytes of bytecode.
    assert stages.head()._3().maxMethodCodeSize() < 8000
