"""Predefined queries. Each takes a Spark session and the folder containing the raw tables.

Queries that depend on thresholds also take ``settings``. Queries that persist data take an ``output``
folder, which a later session can read or resume from; if it is omitted, they use session-scoped
scratch space.

Queries that can be expressed in SQL have a DuckDB definition of the same name alongside the code.
"""
