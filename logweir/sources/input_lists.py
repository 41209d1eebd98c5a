"""Resolve the input lists of many runs against a listing of the landing area."""

from __future__ import annotations

from pyspark.sql import DataFrame

from logweir.functions.syntax import literal
from logweir.functions.text import trim_whitespace
from logweir.operators.frames import extend, join_summary, summarise
from logweir.operators.joins import NUM_SALT_BUCKETS
from logweir.session import checkpointed

ENTRIES_EXPR = (
    "array_remove(transform(split(coalesce(input_file_list, ''), ','), "
    f"entry -> {trim_whitespace('entry')}), '')"
)
MAX_GLOBS_PER_KEY = 16

_EXPLODE_SALTS = f"explode(sequence(0L, {NUM_SALT_BUCKETS - 1}))"
_IS_GLOB = "(contains(entry, '*') OR contains(entry, '?'))"


def list_entries(runs: DataFrame) -> DataFrame:
    """Return one row per ``run_id`` and trimmed, non-empty ``entry``, numbered from 1."""
    entries = runs.selectExpr(
        "run_id", f"posexplode({ENTRIES_EXPR}) AS (position, entry)"
    )
    return entries.selectExpr("run_id", "position + 1 AS entry_no", "entry")


def expand_entries(runs: DataFrame, objects: DataFrame) -> DataFrame:
    """Return one row per entry and matching ``uri``; an unmatched entry gets one with a null URI.

    ``status`` is matched, empty_glob, or not_found for a literal path that does not exist.
    """
    entries = list_entries(runs)
    globs = entries.filter(_IS_GLOB).select("entry").distinct()
    literal_matches = objects.selectExpr("uri AS entry", "uri").filter(
        f"NOT {_IS_GLOB}"
    )
    matches = literal_matches.union(match_globs(globs, objects))
    return entries.join(matches, "entry", "left").selectExpr(
        "run_id",
        "entry_no",
        "entry",
        "uri",
        f"CASE WHEN uri IS NOT NULL THEN 'matched' WHEN {_IS_GLOB} THEN 'empty_glob'"
        " ELSE 'not_found' END AS status",
    )


def find_failed_runs(runs: DataFrame, objects: DataFrame) -> DataFrame:
    """Return the ``run_id`` of each run that lists a literal path which does not exist."""
    paths = (
        list_entries(runs).filter(f"NOT {_IS_GLOB}").withColumnRenamed("entry", "uri")
    )
    return paths.join(objects, "uri", "left_anti").select("run_id").distinct()


def get_object_reads(runs: DataFrame, objects: DataFrame) -> DataFrame:
    """Return one ``run_id`` and ``uri`` row for each time a successful run reads an object."""
    matched = (
        expand_entries(runs, objects).filter("uri IS NOT NULL").select("run_id", "uri")
    )
    return matched.join(find_failed_runs(runs, objects), "run_id", "left_anti")


def match_globs(globs: DataFrame, objects: DataFrame) -> DataFrame:
    """Return every pair of a glob ``entry`` and a ``uri`` that it matches."""
    # Both sides have the same path depth, so no wildcard in the LIKE pattern can match a slash.
    pattern = f"translate(regexp_replace(entry, '[!%_]', {literal('!$0')}), '*?', '%_')"
    return find_glob_candidates(globs, objects).filter(f"uri LIKE {pattern} ESCAPE '!'")


def find_glob_candidates(globs: DataFrame, objects: DataFrame) -> DataFrame:
    """Find candidate pairs of ``entry`` and ``uri`` with an equi-join.

    A glob's ``shape`` holds the literal prefix and suffix lengths of each of its path segments.
    Schedulers fill in a few templates, so the globs under one literal folder have few shapes. Each
    URI is masked with the shapes of its parent folders and joined to globs on the remaining text.

    Where many globs share a join key, each also gets a blocking key (``clue``): its least common
    literal between two wildcards. URIs are then exploded into all substrings of that length.
    """
    affix_lengths = (
        "if(segment RLIKE '[*?]', array("
        "length(regexp_extract(segment, '^[^*?]*', 0)), "
        "length(regexp_extract(reverse(segment), '^[^*?]*', 0))), NULL)"
    )
    literal_text = (
        "array_join(zip_with(segments, shape, (segment, ends) -> "
        "if(ends IS NULL, segment, concat(left(segment, ends[0]), right(segment, ends[1])))), '/')"
    )
    globs_with_shape = extend(
        _with_path_segments(globs, "entry"),
        shape=f"transform(segments, segment -> {affix_lengths})",
        folder="regexp_extract(entry, '^([^*?]*)/')",
    )
    join_key = f"xxhash64(folder, to_json(shape), {literal_text})"
    keyed_globs = checkpointed(extend(globs_with_shape, key=join_key))
    # One folder may hold most objects, so salt the URIs and replicate the few shapes to avoid skew.
    shapes = extend(
        keyed_globs.select("folder", "depth", "shape").distinct(), salt=_EXPLODE_SALTS
    )
    parent_folders = (
        "transform(segments, (segment, n) -> array_join(slice(segments, 1, n), '/'))"
    )
    salted_uris = extend(
        _with_path_segments(objects.select("uri"), "uri"),
        folder=f"explode(array_distinct({parent_folders}))",
        salt=f"pmod(xxhash64(uri), {NUM_SALT_BUCKETS})",
    )
    uris = extend(salted_uris.join(shapes, ["folder", "depth", "salt"]), key=join_key)
    hot_keys = keyed_globs.groupBy("key").count().filter(f"count > {MAX_GLOBS_PER_KEY}")
    if hot_keys.isEmpty():
        return uris.join(keyed_globs, "key").select("entry", "uri")

    hot_globs = checkpointed(
        _with_blocking_key(join_summary(keyed_globs, hot_keys, ["key"], "left_semi"))
    )
    lengths = extend(
        hot_globs.selectExpr("key", "length(clue) AS size").distinct(),
        salt=_EXPLODE_SALTS,
    )
    substrings = "transform(sequence(1, length(uri) + 1), at -> substr(uri, at, size))"
    uri_substrings = extend(
        uris.join(lengths, ["key", "salt"]),
        clue=f"explode(array_distinct({substrings}))",
    )
    by_blocking_key = uri_substrings.filter("length(clue) = size").join(
        hot_globs, ["key", "clue"]
    )
    by_join_key = uris.join(
        join_summary(keyed_globs, hot_keys, ["key"], "left_anti"), "key"
    )
    return by_join_key.select("entry", "uri").union(
        by_blocking_key.select("entry", "uri")
    )


def _with_blocking_key(globs: DataFrame) -> DataFrame:
    inner_literals = "regexp_extract_all(entry, '[*?]([^*?]++)(?=[*?])')"
    candidates = globs.selectExpr(
        "entry", "key", f"explode_outer({inner_literals}) AS clue"
    )
    counts = summarise(
        candidates.filter("clue IS NOT NULL"), ["clue"], globs="count(*)"
    )
    rarest = "coalesce(min(struct(globs, -length(clue), clue)).clue, '')"
    return summarise(
        join_summary(candidates, counts, ["clue"], "left"),
        ["entry", "key"],
        clue=rarest,
    )


def _with_path_segments(rows: DataFrame, path: str) -> DataFrame:
    return extend(extend(rows, segments=f"split({path}, '/')"), depth="size(segments)")
