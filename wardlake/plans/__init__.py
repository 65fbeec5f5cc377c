"""Predefined jobs that run on an archive, a directory containing each raw feed as ``<feed>.parquet``.

Every plan takes ``(spark, archive)`` and returns a DataFrame. Plans that write tables use a new
lakehouse in the shared checkpoint directory, so live tables are never modified. The ``*_sql``
modules compute the same results in DuckDB SQL, as an independent check.
"""
