"""Gzip bytes and gzip files. The damaged files are made up for the tests."""

from __future__ import annotations

import gzip
import tracemalloc
import zlib
from contextlib import suppress
from random import Random

import pyarrow.parquet as pq
import pytest

from logweir.operators.frames import summarise
from logweir.queries.lines import read_gzip_objects
from logweir.sources import gzip_bytes, log_files
from logweir.task_files import TaskFileSystem
from tests.samples import create_df, to_log_line_rows, packed, write_gzip
from tests.support import rows

VALID_GZIP = gzip.compress(b"a\n")


def test_verify_objects_reports_integrity_status(spark):
    expected = {
        VALID_GZIP: ("ok", 2, True),
        gzip.compress(b"\xc3")
        + gzip.compress(b"")
        + gzip.compress(b"\xa0"): ("ok", 2, True),
        gzip.compress(b"a\xc3"): ("ok", 2, False),
        gzip.compress(b""): ("empty", 0, True),
        VALID_GZIP[:2]: ("damaged", None, None),
        VALID_GZIP[:-1]: ("damaged", None, None),
        VALID_GZIP[:-8] + b"\0\0\0\0" + VALID_GZIP[-4:]: ("damaged", None, None),
        VALID_GZIP[:-4] + b"\3\0\0\0": ("damaged", None, None),
        VALID_GZIP + b"\0": ("damaged", None, None),
        VALID_GZIP + VALID_GZIP[:-1]: ("damaged", None, None),
        b"plain text": ("not_gzip", None, None),
        b"": ("not_gzip", None, None),
    }
    objects_df = create_df(
        spark, "gzip_objects", [(content.hex(), content) for content in expected]
    )
    assert rows(gzip_bytes.verify_objects(objects_df)) == sorted(
        (content.hex(), status, len(content), *text_stats)
        for content, (status, *text_stats) in expected.items()
    )
    valid_uris = {
        content.hex() for content, result in expected.items() if result[0] == "ok"
    }
    assert {
        row.uri for row in gzip_bytes.decompress_lines(objects_df).collect()
    } == valid_uris


def test_lines_split_on_cr_lf_or_crlf_and_may_span_gzip_members(spark):
    members = [b" a\r", b"\n\nb\rc", " \x0b\x85".encode(), b"\xff\r\nlast"]
    objects_df = create_df(
        spark, "gzip_objects", [("x", b"".join(map(gzip.compress, members)))]
    )
    expected = [" a", "", "b", "c \x0b\x85�", "last"]
    assert rows(gzip_bytes.decompress_lines(objects_df), "line_no", "line") == [
        *enumerate(expected, 1)
    ]


def test_large_object_round_trips(spark):
    rng = Random(3)
    lines = [f"à{rng.randbytes(200).hex()}" for _ in range(25_000)]
    objects_df = create_df(spark, "gzip_objects", [("x", packed(lines))])
    assert rows(gzip_bytes.decompress_lines(objects_df), "line_no", "line") == [
        *enumerate(lines, 1)
    ]


def test_read_gzip_objects_matches_standard_library(spark, larger_dir):
    expected = []
    for record in pq.read_table(f"{larger_dir}/gzip_objects.parquet").to_pylist():
        with suppress(OSError, EOFError, zlib.error):
            raw_lines = gzip.decompress(record["content"]).splitlines()
            decoded_lines = (line.decode(errors="replace") for line in raw_lines)
            expected += to_log_line_rows({record["uri"]: decoded_lines})
    assert rows(
        read_gzip_objects(spark, larger_dir), "uri", "line_no", "line"
    ) == sorted(expected)


def test_parse_input_list_trims_whitespace_and_drops_empty_entries():
    assert log_files.parse_input_list(" a ,,\n b*\t,a,") == ["a", "b*", "a"]
    assert log_files.parse_input_list(None) == log_files.parse_input_list(" ") == []


def test_files_keep_their_names_and_are_read_once_per_matching_input(spark, tmp_path):
    names = ["a 100%+ [1]{2}.gz", "città%20.gz", "no suffix%41"]
    files = [write_gzip(tmp_path / name, [name]) for name in names]
    write_gzip(tmp_path / "empty.gz", [])
    input_paths = [f"{tmp_path}/*", files[0], f"{tmp_path}/*.tmp"]
    lines_df = log_files.read_log_files(log_files.find_files(spark, input_paths))
    assert rows(lines_df, "uri", "line") == sorted(
        [*zip(files, names), (files[0], names[0])]
    )


def test_globs_match_files_but_not_directories(spark, tmp_path):
    expected_path = write_gzip(tmp_path / "a.gz", ["a"])
    write_gzip(tmp_path / "folder.gz" / "b.gz", ["b"])
    lines_df = log_files.read_log_files(
        log_files.find_files(spark, [f"{tmp_path}/*.gz"])
    )
    assert rows(lines_df, "uri") == [(expected_path,)]


def test_missing_path_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="absent.gz"):
        log_files.find_files(spark, [f"{tmp_path}/absent.gz"])


def test_wildcards_match_directory_components_and_hidden_names(spark, tmp_path):
    expected_paths = [
        write_gzip(tmp_path / name, ["a"]) for name in ("_x/d/.a.gz", "y/d/_b.gz")
    ]
    for unmatched_name in ("y/e/_c.gz", "y/d/abc.gz", "z"):
        write_gzip(tmp_path / unmatched_name, ["a"])
    files_df = log_files.find_files(
        spark, [f"file://{tmp_path}/*/d/??.gz", expected_paths[1]]
    )
    assert rows(files_df, "path") == [
        (f"file:{path}",) for path in (*expected_paths, expected_paths[1])
    ]


def test_corrupt_object_exceeding_buffer_limit_is_rejected_entirely(spark):
    valid_gzip = packed(["line\r"] * 1_500_000)
    objects_df = create_df(
        spark, "gzip_objects", [("sound", valid_gzip), ("cut", valid_gzip[:-1])]
    )
    grouped = gzip_bytes.decompress_objects(objects_df, held_bytes=1000).groupBy(
        "uri", "line", "damage"
    )
    assert rows(grouped.max("line_no")) == [
        ("cut", None, "damaged", None),
        ("sound", "line", None, 1_500_000),
    ]


@pytest.mark.parametrize("suffix", [".gz", ".log"])
def test_only_large_files_are_distributed_across_partitions(spark, tmp_path, suffix):
    rng = Random(10)
    contents = {
        "large": [rng.randbytes(200).hex() for _ in range(12_000)],
        "small": ["x"] * 99,
    }
    files = [
        write_gzip(tmp_path / f"{name}{suffix}", lines)
        for name, lines in contents.items()
    ]
    lines_df = log_files.read_log_files(log_files.find_files(spark, files))
    lines_df = lines_df.selectExpr("*", "spark_partition_id() AS task")
    distribution_df = summarise(
        lines_df, ["uri"], lines="count(*)", is_spread="count(DISTINCT task) > 1"
    )
    assert rows(distribution_df) == [(files[0], 12_000, True), (files[1], 99, False)]


@pytest.mark.parametrize(
    "listing, ending", [(TaskFileSystem.glob, "/*.gz"), (TaskFileSystem.walk, "")]
)
def test_directory_listing_uses_bounded_memory(tmp_path, listing, ending):
    for i in range(10_000):
        (tmp_path / f"{i}.gz").touch()
    tracemalloc.start()
    try:
        count = sum(1 for _ in listing(TaskFileSystem(), f"{tmp_path}{ending}"))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert count == 10_000
    assert peak_bytes < 100_000


def test_listings_follow_symlinks_and_skip_broken_links_and_checksums(tmp_path):
    (tmp_path / "d").mkdir()
    (tmp_path / "d" / "a").write_text("abc")
    (tmp_path / "d" / ".a.crc").touch()
    for name, target in {"file": "d/a", "folder": "d", "broken": "absent"}.items():
        (tmp_path / name).symlink_to(target)

    def get_sizes(listing):
        return {
            path.removeprefix(f"{tmp_path}/"): entry.size for path, entry in listing
        }

    assert get_sizes(TaskFileSystem().glob(f"{tmp_path}/*")) == {
        "d": None,
        "file": 3,
        "folder": None,
    }
    assert get_sizes(TaskFileSystem().glob(f"{tmp_path}/*/*")) == {
        "d/a": 3,
        "folder/a": 3,
    }
    assert get_sizes(TaskFileSystem().walk(str(tmp_path))) == {
        "d/a": 3,
        "file": 3,
        "folder/a": 3,
    }
