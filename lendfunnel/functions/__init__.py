"""Spark SQL expression builders.

Each function takes and returns Spark SQL expression strings, for use in ``selectExpr``, ``where``
and ``expr``. Everything compiles to built-in expressions. A string is sent to the JVM in one call,
whereas a ``Column`` tree needs several calls per node.
"""
