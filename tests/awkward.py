"""A data folder full of borderline and deliberately corrupted values, all made up for the tests."""

from __future__ import annotations

from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from tests.samples import (
    NOON,
    OBJECT_NAMES,
    make_log_line,
    to_log_line_rows,
    packed,
    request,
    uri,
    write_folder,
)

NUMBERS = "0 -1 +200 000 200.0 2e2 .5 5. - nan inf 0,25 12ms 2147483648 1e39 1e999 1d 0x10".split()
HOSTS = [
    "web.example",
    "WEB-LIN.example",
    "box.example",
    "shop1.other.example",
    "news.test",
    "-",
]
PATHS = [
    "/live/a",
    "/VOD/t1/manifest.mpd",
    "/ivod/b",
    "/now/online",
    "/x",
    "/it's ${a} 100%_\\",
]
URLS = [
    "https://guest@Web.example:8443/live/a%20b+c?q=1#top",
    "https://web_1.example/vod/città",
    "https://[2001:db8::1]/now/vod",
    "https://web.example/live/a|b",
    "https://web.example/live/%zz",
    "https://web.example",
    '"https://web.example/vod"',
    "https://",
    "/now/vod/relative?x",
    "urn:box:1",
    "-",
    "",
]
TIME_TEXTS = {
    "request_time": "0 -0.0015 1e9 1743300000.9999 253402300799.999 253402300800 - x 1e99".split(),
    "date": "2025-02-29 2024-02-29 0000-01-01 0001-01-02 1582-10-10 2025-3-28 -".split(),
    "time": "02:30 24:00:00 23:59:60 01:02:03.123456789 01:02:03. 1:02:03 -".split(),
    "datetime": [
        "2025-03-30T02:30:00Z",
        "2025-03-28T00:10:00.9999+01:30",
        "1969-12-31T23:59:59.9995-00:00",
        "0001-01-01T00:00:00+01:00",
        "9999-12-31T23:59:59-01:00",
        "2025-03-28T12:00:00+19:00",
        "2025-03-28T12:00:00",
        "2025-03-28T12:00Z",
        "-",
        "",
    ],
}
EDGE_CASE_URIS = [
    "gs://other/logs/akamai-1.gz",
    "gs://aws/logs/AkaMAI (città 100%+) [1]{2}\\-MF.gz",
    "gs://bucket/aws-relay/raiway-9.gz",
    "gs://bucket/_hidden/.akamai~@=!.gz",
    "gs://bucket/Exports/",
    "gs://akamai/",
    "GS://bucket/" + "long/" * 120 + "akamai",
    "/spool/unknown-1.log",
    "akamai*?",
]
CLIENTS = [
    "192.0.2.1",
    "192.0.2.2",
    "192.0.2.256",
    "192.0.02.1",
    " 192.0.2.1",
    "2001:DB8::1",
    "2001:0db8:0:0:0:0:0:1",
    "::",
    "1:2:3:4:5:6:7::",
    "1:2:3:4::5:6:7:8",
    "::ffff:192.0.2.1",
    "fe80::1%eth0",
    "-",
    "",
    None,
]
CMCD_SAMPLES = [
    'br={},ot=v,sid="a"',
    'br={},bs,ot=v,sid="a",br=1',
    "br%3d{}%2Cot%3Dv%2csid%3D%22b%22",
    'cid="x,sid=""c"",bs",br={},ot=v,sid="b,2"',
    'bs=1,bs,br={},ot=a,sid="a"',
    'br,br={},ot=v,sid="a"',
    'br={},ot=v, sid="a"',
    'br={},ot=v,sid="a',
    'sid="",sid="a"',
    "-",
]
BREADCRUMBS = [
    "//BC/[a=192.0.2.1,c=g,l=19],[c=o]",
    "%5ba=,c=,l=-1%5D,%5Bc=p,c=q,l=+7,l=9%5d",
    "[[l=3,a=b=c]][][c=g,l=2",
    "-",
    None,
]
USER_AGENTS = [
    "Play/1.0 (x)",
    "play%2F1.0%20(y)",
    "%20A+B/2/3",
    "100%/%C3",
    "%2520",
    "\x01",
    "-",
    None,
]
# Gaps at and around the time thresholds for bursts, retries, blocks, sessions and sightings.
TIME_GAPS_SECONDS = [0, 0, 0.001, 1, 9.999, 10, 59.999, 60, 60.001, 540, 1800, 1800.001]


def write_edge_case_folder(folder: Path) -> str:
    rng = Random(7)
    objects = _generate_log_objects(rng)
    strides = {name: rng.choice([1, 7, 9000]) for name in objects}
    lines = [
        (name, (line_no - 3) * strides[name], line)
        for name, line_no, line in to_log_line_rows(objects)
    ]
    rng.shuffle(lines)
    listed_uris = [
        name
        for name in [*objects, "gs://bucket/logs/empty-MF.gz"]
        if rng.random() < 0.9
    ]
    arrival_delays = [0, 0.0004, 60, 61, 600, 9000, 200_000]
    object_rows = [
        (name, 9, NOON + timedelta(seconds=rng.choice(arrival_delays)))
        for name in listed_uris
    ]
    sizes = {"a": 30_000, "B": -1, "c": 20_000, "d": 170_000, "é": 1, "f,g": 5, "h ": 5}
    return write_folder(
        folder,
        log_lines=lines,
        trial_lines=lines,
        log_objects=[
            *object_rows,
            *((f"/never/{name}", size, NOON) for name, size in sizes.items()),
        ],
        gzip_objects=[(name, packed(texts)) for name, texts in objects.items()],
        ingest_runs=_generate_runs(listed_uris),
        loaded_requests=_generate_requests(rng),
    )


def _random_log_line(rng: Random, layout: str) -> str:
    fields = {
        name: f"id{rng.randrange(40)}" for name in ("request_id", "xEdgeRequestId")
    }
    cache_statuses = ["1", "0", "tcp_hit", "Miss", " 1 ", "-"]
    fields |= {
        name: rng.choice(cache_statuses)
        for name in ("cache_status", "crc", "xEdgeResultType")
    }
    numeric_fields = (
        "csBytes",
        "timeTaken",
        "requestTime",
        "turn_around_time",
        "asnum",
    )
    fields |= {name: rng.choice(NUMBERS) for name in numeric_fields}
    if rng.random() < 0.4:
        fields |= {
            "csUri": rng.choice(URLS),
            "requestedHost": rng.choice(["-", "", " "]),
        }
    if rng.random() < 0.3:
        fields |= {name: rng.choice(texts) for name, texts in TIME_TEXTS.items()}
    start = rng.choice(
        [NOON, NOON, datetime(2025, 3, 28, 23, 50), datetime(2025, 3, 30, 1, 50)]
    )
    line = make_log_line(
        layout,
        start + timedelta(seconds=rng.choice(TIME_GAPS_SECONDS)),
        rng.choice(HOSTS[:2] + HOSTS),
        rng.choice(PATHS),
        rng.choice(["192.0.2.1", "192.0.2.2", "-"]),
        rng.choice([200, 200, 503, rng.choice(NUMBERS), "\x01404", "200\x7f"]),
        rng.choice([100, 2000, rng.choice(NUMBERS[:12])]),
        rng.choice(["edge-1", "edge-2", f"edge-{start.day}", "-"]),
        fields,
    )
    malformed_lines = [
        line[: rng.randrange(60)],
        f" \x1a{line}\t ",
        line.replace(" ", " \x0b\t"),
        "",
    ]
    return rng.choice([*malformed_lines, " # note", *[line] * 25])


def _generate_log_objects(rng: Random) -> dict[str, list[str]]:
    def generate_lines(layout: str, count: int = 40) -> list[str]:
        return [_random_log_line(rng, layout) for _ in range(count)]

    objects = {
        uri(layout, i): generate_lines(layout)
        for layout in OBJECT_NAMES
        for i in range(1, 5)
    }
    objects |= {name: generate_lines("akamai", 8) for name in EDGE_CASE_URIS}
    original_lines = objects[uri("raiway", 1)]
    legacy_lines = generate_lines("akamai_old")
    return objects | {
        uri("raiway", "copy"): original_lines,
        uri("raiway", "copy-2"): original_lines,
        uri("raiway", "reversed"): original_lines[::-1],
        uri("akamai", "old"): legacy_lines,
        "newvendor-1.gz": [
            '{"at": -1, "url": "urn:x", "a": {"b": {}}, "a": null}',
            "{",
            "{}",
        ],
        uri("akamai", "resend"): [f" {line}" for line in legacy_lines[:6]]
        + generate_lines("akamai", 6),
        uri("cloudfront", "headers"): [
            *generate_lines("cloudfront", 3),
            "#Fields: scStatus csUriStem csUriStem",
            *["404 /first /second", "200"] * 3,
            "#fields: xHostHeader",
            " #Fields:",
            *generate_lines("cloudfront", 3),
        ],
    }


def _generate_runs(listed_uris: list[str]) -> list[tuple]:
    input_lists = [
        None,
        " ,\n, ",
        f"{listed_uris[0]}, {listed_uris[0]} ,,gs://bucket/logs/akamai-?.gz",
        "gs://*/*/*,gs://bucket/*,gs://bucket/logs/*-c*y*.gz,*",
        "gs://aws/logs/*100%+) [1]{2}\\-MF.g?,gs://aws/logs/AkaMAI (citt? *,gs://bucket/logs/sn_*",
        f"{listed_uris[1]},gs://bucket/logs/absent.gz",
        ",".join(listed_uris),
    ]
    projects = ["main", "../a b:c"]
    prefixes = [None, " ", "gs://out/../é *" + "x" * 300, "/out/"]
    return [
        (
            run_id,
            NOON + timedelta(hours=run_id % 3),
            projects[run_id % 2],
            inputs,
            prefixes[run_id % 4],
        )
        for run_id, inputs in enumerate(input_lists)
    ]


def _generate_requests(rng: Random) -> list[dict]:
    rows = []
    for _ in range(90):
        client_ip = rng.choice(CLIENTS[:2] * 3 + CLIENTS)
        table = rng.choice(["web_linear", "web_vod"])
        seconds = rng.choice(
            [-7 * 86400, -72 * 3600, 0, 12 * 3600 - 60, 38 * 3600 - 70]
        )
        for _ in range(rng.randrange(1, 12)):
            seconds += rng.choice(TIME_GAPS_SECONDS)
            row = request(
                seconds,
                client_ip=client_ip,
                table_name=table,
                **_random_request_fields(rng),
            )
            if rng.random() < 0.03:
                row["request_time"] = None
            rows += [row] * rng.choice([1, 1, 1, 2, 9])
            if rng.random() < 0.1:
                rows.append({**row, "date_insert": NOON + timedelta(days=1)})
    for hours in (-1, 0, 25, 26):
        loaded_at = NOON.replace(day=24, hour=20) + timedelta(hours=hours)
        rows += [
            request(date_insert=loaded_at, file_name=f"early-{min(hours, 1)}.gz")
        ] * 2
    for i in range(24):
        for card_id in (i * 7 % 25, (i + 1) * 7 % 25):
            identifiers = {
                "client_ip": f"198.51.100.{i}",
                "custom_field_unprocessed": f"ring{card_id}",
            }
            rows.append(request(layout="cloudfront_legacy", **identifiers))
    return [*rows, request(40 * 86400 + 7, layout="raiway", total_bytes=None)]


def _random_request_fields(rng: Random) -> dict[str, object]:
    choices = {
        "layout": ["akamai", *OBJECT_NAMES],
        "request_id": [None, "-", *(f"id{i}" for i in range(20, 60))],
        "http_status_code": [200, 200, 206, 404, 500, 503, 0, None],
        "request_host": [*HOSTS, None],
        "request_path": [
            *PATHS[:2] * 3,
            *PATHS,
            "/vod/t1/Video-8/manifest",
            "/audio-1",
            "-",
            None,
        ],
        "total_bytes": [100.0, 2.5e6, 0.0, -1.0, None],
        "turnaround_time": [0.0, 0.1, 0.1001, 25.0, 3e4, -1.0, None],
        "asnum": [64500, 64501, None, None, None, None],
        "edge_ip": ["edge-1", "EDGE-1", "-", None],
        "cache_status": [0, 1, 2, None],
        "custom_field_unprocessed": [
            "card1",
            "card2",
            "card3",
            "card4",
            "card5",
            "-",
            None,
        ],
        "cmcd": [
            template.format(rng.choice([400, 800, "x"])) for template in CMCD_SAMPLES
        ],
        "breadcrumbs": BREADCRUMBS,
        "user_agent": USER_AGENTS,
        "file_name": ["logs/akamai-0.gz", "logs/akamai-1.gz", "logs/sn-2.gz"],
    }
    return {column: rng.choice(values) for column, values in choices.items()}
