"""Table-driven tests for the scalar functions."""

from __future__ import annotations

import ipaddress
import re
import struct
from datetime import datetime
from random import Random
from urllib.parse import unquote

from logweir.functions import addresses, syntax, text, times, urls
from tests.support import evaluate


def assert_function_results(spark, function, cases):
    assert dict(zip(cases, evaluate(spark, function, cases))) == cases


def test_literals_preserve_special_characters(spark):
    edge_cases = [
        "it's",
        "\\",
        "\\u0041",
        "${spark.app.name}",
        "a\n\0b",
        "%_",
        "映像😀",
        "",
    ]
    assert (
        spark.range(1).selectExpr(syntax.literal(edge_cases)).first()[0] == edge_cases
    )


def test_integers(spark):
    valid = {"+200": 200, "000": 0, " -7\t": -7, "2147483647": 2**31 - 1}
    invalid = ["200.0", "2e2", "-", "", "2147483648", "1 2", "200\x7f", "٢", None]
    assert_function_results(spark, text.as_integer, valid | dict.fromkeys(invalid))


def test_numbers(spark):
    valid = {".5": 0.5, "5.": 5.0, "-1": -1.0, " 1.2e3 ": 1200.0}
    invalid = dict.fromkeys(
        ["nan", "inf", "Infinity", "0,25", "12ms", "1d", "0x1p3", ".", "1e999"]
    )
    assert_function_results(spark, text.as_double, valid | invalid | {"1e39": 1e39})
    assert_function_results(spark, text.as_float, valid | invalid | {"1e39": None})


def test_optimized_splitting_matches_python_reference(spark):
    rng = Random(1)
    lines = ["".join(rng.choices("ab# \t\x0b\x1a\xa0é", k=i % 9)) for i in range(3000)]
    trimmed = [line.strip("".join(map(chr, range(33)))) for line in lines]
    expected_tokens = [re.split(r"[ \t\x0b]+", line) for line in trimmed]
    assert evaluate(spark, text.split_on_whitespace, lines) == expected_tokens
    assert evaluate(spark, text.split_on_tabs, lines) == [
        line.split("\t") for line in lines
    ]
    assert evaluate(spark, text.is_data_line, lines) == [
        t[:1] not in ("", "#") for t in trimmed
    ]


def test_unquoting_removes_one_pair(spark):
    assert_function_results(
        spark,
        text.unquoted,
        {' "a" ': "a", '""a""': '"a"', '""': "", '"': '"', '"a': '"a'},
    )


def test_percent_decoding(spark):
    inputs = [
        "a%20b+c",
        "100%",
        "%2",
        "%zz%41",
        "%2520",
        "%C3%A0",
        "%C3",
        "%E6%98x",
        "à%FF",
        "+",
    ]
    assert evaluate(spark, text.percent_decoded, inputs) == [
        unquote(value) for value in inputs
    ]


def test_epoch_times(spark):
    cases = {
        "1752128895.220": datetime(2025, 7, 10, 6, 28, 15, 220000),
        "-0.0015": datetime(1969, 12, 31, 23, 59, 59, 999000),
        "253402300799.999": datetime(9999, 12, 31, 23, 59, 59, 999000),
        **dict.fromkeys(["253402300800", "1743120537387", "1e99", "1,5", "-", ""]),
    }
    assert_function_results(
        spark, lambda c: times.from_millis(times.epoch_seconds_to_millis(c)), cases
    )


def test_dates_with_times(spark):
    cases = {
        ("2025-03-30", "02:30"): datetime(2025, 3, 30, 2, 30),
        ("2024-02-29", "20:37:18.123999"): datetime(2024, 2, 29, 20, 37, 18, 123000),
        **{
            (day, "12:00"): None for day in ["2025-02-29", "0000-01-01", "2025-7-2", ""]
        },
        **{
            ("2025-03-28", time): None
            for time in ["24:00", "12:00:60", "1:02:03", "12:00 "]
        },
    }
    assert_function_results(
        spark,
        lambda *cols: times.from_millis(times.date_and_time_to_millis(*cols)),
        cases,
    )


def test_iso_instants(spark):
    cases = {
        "2024-12-08T19:26:11.495Z": datetime(2024, 12, 8, 19, 26, 11, 495000),
        "2025-03-30T04:00:00.0009+01:30": datetime(2025, 3, 30, 2, 30),
        "0001-01-01T00:00:00+01:00": None,
        **dict.fromkeys(
            ["2025-03-28T12:00:00", "2025-03-28 12:00:00Z", "2025-03-28", "-"]
        ),
    }
    assert_function_results(
        spark, lambda c: times.from_millis(times.iso_instant_to_millis(c)), cases
    )


def test_url_hosts_and_paths(spark):
    cases = {
        "https://u@Host.example:8/a%20b?q#f": ["Host.example", "/a%20b"],
        "https://[2001:db8::1]/città": ["[2001:db8::1]", "/città"],
        "https://host.example": ["host.example", ""],
        "https://a_b.example/x": [None, "/x"],
        "/relative?q": [None, "/relative"],
        "urn:x": [None, None],
        **{
            invalid_url: [None, invalid_url]
            for invalid_url in [
                "https://",
                "http://h/|",
                "http://h/%z",
                "http://h/\xa0",
            ]
        },
    }
    assert_function_results(
        spark, lambda url: f"array({urls.url_host(url)}, {urls.url_path(url)})", cases
    )


def test_object_name_strips_only_the_bucket_prefix(spark):
    unchanged = ["gs://bucket/", "gs://bucket", "GS://bucket/a", "/mnt/a", "gs://", ""]
    cases = {
        "gs://bucket/x/y z%.gz": "x/y z%.gz",
        "gs://bucket/x/": "x/",
        "gs://bucket//": "/",
    }
    assert_function_results(
        spark, urls.object_name, cases | {uri: uri for uri in unchanged}
    )


def test_ipv6_normalization_matches_standard_library(spark):
    def normalize(address):
        try:
            groups = struct.unpack(">8H", ipaddress.IPv6Address(address).packed)
        except ValueError:
            return None
        return ":".join(f"{group:x}" for group in groups)

    rng = Random(2)
    hextets = ["", "0", "000", "0Ab", "10", "fFfF", "1", "2"]
    inputs = [":".join(rng.choices(hextets, k=i % 10)) for i in range(3000)]
    assert evaluate(spark, addresses.normal_address, inputs) == list(
        map(normalize, inputs)
    )


def test_subnets(spark):
    valid = {"192.0.2.7": "192.0.2.0/24", "2001:0DB8::1": "2001:db8:0::/48"}
    invalid = [
        "192.0.2.07",
        "192.0.2.256",
        "192.0.2.7 ",
        "::ffff:192.0.2.7",
        "12345::",
        None,
    ]
    cases = valid | dict.fromkeys(invalid, "invalid")
    assert_function_results(
        spark, lambda ip: addresses.get_subnet(addresses.normal_address(ip)), cases
    )
