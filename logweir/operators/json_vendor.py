"""An additional CDN that logs JSON lines, registered through ``FormatRegistry.with_vendor``.

To add another vendor, provide a layout that tokenizes its lines, a mapper from its fields to the
canonical columns, and a name hint that identifies its objects.
"""

from __future__ import annotations

from functools import partial

from logweir.functions.json_lines import INTEGER, NUMBER, STRING, split_json_members
from logweir.functions.times import epoch_millis
from logweir.functions.urls import url_host, url_path
from logweir.operators.formats import FormatRegistry, Layout
from logweir.operators.mappers import Mapper, Source

NAME_HINT = "newvendor-"

_MEMBERS = {
    "at": INTEGER,
    "peer": STRING,
    "url": STRING,
    "reply.code": INTEGER,
    "reply.bytes": NUMBER,
}

LAYOUT = Layout(
    name="newvendor",
    split=partial(split_json_members, members=_MEMBERS),
    positions={member: position for position, member in enumerate(_MEMBERS)},
)

MAPPER = Mapper(
    time=Source(epoch_millis, "at"),
    host=Source(url_host, "url"),
    path="url",
    columns={
        "client_ip": "peer",
        "http_status_code": "reply.code",
        "request_host": Source(url_host, "url"),
        "request_path": Source(url_path, "url"),
        "total_bytes": "reply.bytes",
    },
)


def register_vendor(formats: FormatRegistry) -> FormatRegistry:
    """Return a copy of the registry with this vendor added."""
    return formats.with_vendor(LAYOUT, MAPPER, NAME_HINT)
