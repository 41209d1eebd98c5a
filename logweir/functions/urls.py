"""Expressions for parsing request URLs and log object URIs."""

from __future__ import annotations


def url_host(url: str) -> str:
    """Extract the host without normalising it; null for invalid, relative and opaque URLs."""
    return f"try_parse_url({url}, 'HOST')"


def url_path(url: str) -> str:
    """Extract the undecoded path. Invalid URLs are returned unchanged; opaque URLs return null."""
    fallback = f"if(try_parse_url({url}, 'PROTOCOL') IS NULL, {url}, NULL)"
    return f"coalesce(try_parse_url({url}, 'PATH'), {fallback})"


def object_name(uri: str) -> str:
    """Strip the ``gs://BUCKET/`` prefix from a URI, unless the result would be empty."""
    object_key = f"substr({uri}, locate('/', {uri}, 6) + 1)"
    has_object_key = f"(NOT endswith({uri}, '/') OR {object_key} <> '')"
    return f"if(startswith({uri}, 'gs://') AND {has_object_key}, {object_key}, {uri})"


def base_name(path: str) -> str:
    """Return the last path segment, or the full path if it has a trailing slash."""
    return f"if(endswith({path}, '/'), {path}, substring_index({path}, '/', -1))"


def extract_directory(uri: str) -> str:
    """Return the prefix up to and including the last slash; empty if there is no slash."""
    return f"regexp_extract({uri}, '(?s)^(.*/)')"
