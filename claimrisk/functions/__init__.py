"""Row-level Spark SQL expression builders.

Helpers take and return SQL strings, so they can be nested and passed to ``selectExpr``, ``where`` and
``sql.named_columns``. A SQL string reaches the JVM in one call regardless of its size, which keeps wide plans fast to
build. All expressions compile to built-in functions; there are no Python UDFs.
"""
