"""Row-level helpers for time zone handling, text-encoded vectors and small matrices.

These helpers take and return Spark SQL expression strings for use in ``selectExpr``, ``where`` or
``expr``. Matrix algebra expands to hundreds of terms, and a string needs a single JVM call, whereas
the equivalent ``Column`` arithmetic needs several calls per term.
"""
