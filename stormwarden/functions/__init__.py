"""Row-level rules as Spark SQL expressions.

Each helper takes a SQL string, usually a column name, and returns a SQL string. The helpers therefore compose freely
and work in ``selectExpr``, ``where``, ``expr`` and ``spark.sql``, and a wide projection needs only one JVM call.
``dense`` is the exception: it contains the NumPy operations that tasks apply to blocks of vectors.
"""
