"""Plan backfill launches by grouping objects that were never loaded into input lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweir.functions.text import trim_whitespace
from logweir.operators.frames import extend, summarise
from logweir.operators.ordered import with_running_totals
from logweir.session import checkpointed
from logweir.sinks.versioned import VersionedTable

# In an input list, any other URI would be split, trimmed or interpreted as a glob.
_IS_LISTABLE_URI = (
    f"uri <> '' AND uri = {trim_whitespace('uri')} AND uri NOT RLIKE '[,*?]'"
)


def launch_lists_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table that stores one comma-separated input list per planned launch."""
    return VersionedTable(
        spark, path, {"launch_no": "bigint", "input_file_list": "string"}, []
    )


def plan_launches(
    objects: DataFrame, budget_bytes: int, launch_lists: VersionedTable
) -> DataFrame:
    """Overwrite ``launch_lists`` and return each object's 1-based ``place`` and ``launch_no``.

    Objects are assigned oldest first. A launch ends with the object whose cumulative size reaches
    or crosses a multiple of the budget, so each boundary is independent of the previous one. Both
    numbers are null for an object whose URI cannot be represented in an input list.
    """
    if budget_bytes < 1:
        raise ValueError("the budget must be positive")
    object_sizes = objects.selectExpr(
        "uri", "arrived_at", "greatest(size_bytes, 0) AS planned_bytes"
    )
    running_totals = with_running_totals(
        object_sizes.filter(_IS_LISTABLE_URI),
        ["arrived_at", "uri"],
        ahead="1",
        spent="planned_bytes",
    )
    ends_launch = f"int(spent % {budget_bytes} + planned_bytes >= {budget_bytes})"
    boundary_counts = with_running_totals(running_totals, ["ahead"], ended=ends_launch)
    assigned = checkpointed(
        extend(boundary_counts, place="ahead + 1", launch_no="ended + 1")
    )
    input_list_expr = "array_join(sort_array(collect_list((place, uri))).uri, ',')"
    launch_lists.replace(
        launch_lists.folders(),
        summarise(assigned, ["launch_no"], input_file_list=input_list_expr),
    )
    unassigned = object_sizes.filter(f"NOT ({_IS_LISTABLE_URI})")
    all_objects = assigned.unionByName(unassigned, allowMissingColumns=True)
    return all_objects.select("uri", "planned_bytes", "place", "launch_no")
