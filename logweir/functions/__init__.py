"""Scalar SQL expression builders.

Each function takes Spark SQL expression strings and returns one for use in ``selectExpr``,
``where`` or ``F.expr``. The line parser is generated from settings tables and has a few thousand
nodes; passing it as a string takes a single JVM call instead of one call per node.
"""
