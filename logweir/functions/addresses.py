"""Client IP address normalisation and subnet extraction."""

from __future__ import annotations

from logweir.functions.syntax import case_when, matches

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_GROUP = r"[0-9A-Fa-f]{1,4}"
_GROUPS = rf"(?:{_GROUP}(?::{_GROUP}){{0,6}})?"


def normal_address(text: str) -> str:
    """Normalise an IP address, returning null if it is invalid.

    IPv4 is unchanged. IPv6 is expanded to eight lower-case groups without leading zeros; zone IDs
    and embedded IPv4 suffixes are rejected.
    """
    group_count = f"regexp_count({text}, '[^:]+')"
    is_compressed = matches(text, f"{_GROUPS}::{_GROUPS}")
    expanded = f"btrim(replace({text}, '::', concat(':', repeat('0:', 8 - {group_count}))), ':')"
    return case_when(
        [
            (matches(text, rf"{_OCTET}(?:\.{_OCTET}){{3}}"), text),
            (
                matches(text, rf"{_GROUP}(?::{_GROUP}){{7}}"),
                _normalise_ipv6_groups(text),
            ),
            (
                f"{is_compressed} AND {group_count} < 8",
                _normalise_ipv6_groups(expanded),
            ),
        ]
    )


def get_subnet(address: str) -> str:
    """Return the /24 (IPv4) or /48 (IPv6) subnet of a ``normal_address``; ``invalid`` for null."""
    return case_when(
        [
            (
                f"contains({address}, '.')",
                f"concat(substring_index({address}, '.', 3), '.0/24')",
            ),
            (
                f"contains({address}, ':')",
                f"concat(substring_index({address}, ':', 3), '::/48')",
            ),
        ],
        "'invalid'",
    )


def _normalise_ipv6_groups(address: str) -> str:
    return f"regexp_replace(lower({address}), '(?<![^:])0+(?=[^:])', '')"
