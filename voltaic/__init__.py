"""voltaic: Spark-native analytics for energy-investment prioritisation and retail marts.

The library is a set of plain functions from DataFrames to DataFrames.  Each
job in :mod:`voltaic.jobs` reads its tables from a folder, composes those
functions into one lazy plan and returns the result, so Catalyst sees the
whole query and can prune columns, push filters into the Parquet scans and
choose join strategies at run time.
"""

__all__ = ["jobs"]
