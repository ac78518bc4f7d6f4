"""Column expressions composed from Spark's built-in functions.

The helpers take and return Spark SQL strings, so they can be nested and passed to
``selectExpr`` and ``F.expr``. An expression built this way reaches the JVM in a single call.
"""
