"""The shop's CSV seed files: explicit schemas, exact text.

Seeds have a header row (possibly upper-case), quoted fields with commas,
``True``/``False`` booleans, ISO timestamps with microseconds, and trailing
spaces that are data.  Reading with a fixed schema avoids a type-inference
pass and keeps the text exactly as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, D, B, TS = T.StringType(), T.LongType(), T.DoubleType(), T.BooleanType(), T.TimestampNTZType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


SEED_SCHEMAS = {
    "raw_customers": _schema(("id", S), ("name", S)),
    "raw_stores": _schema(("id", S), ("name", S), ("opened_at", TS), ("tax_rate", D)),
    "raw_products": _schema(("sku", S), ("name", S), ("type", S), ("price", L), ("description", S)),
    "raw_supplies": _schema(("id", S), ("name", S), ("cost", L), ("perishable", B), ("sku", S)),
    "raw_orders": _schema(
        ("id", S),
        ("store_id", S),
        ("customer", S),
        ("subtotal", L),
        ("tax_paid", L),
        ("order_total", L),
        ("ordered_at", TS),
    ),
    "raw_items": _schema(("id", S), ("order_id", S), ("sku", S)),
}

#: Seeds of ids and numbers alone, whose rows are one line each: Spark can split these large files.
ONE_LINE_SEEDS = ("raw_orders", "raw_items")

# Options shared by reading and writing seeds so text round-trips exactly:
# leading and trailing spaces are kept, quotes are escaped by doubling, and
# an empty field is NULL (as in the shop's seed files, so empty text also
# reads back as NULL).
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "multiLine": "true",
    "escape": '"',
    "mode": "FAILFAST",
}


def read_seed(spark: SparkSession, path: str, schema: T.StructType, one_line: bool = False) -> DataFrame:
    """Read one seed CSV (a file or a folder of parts) with a fixed schema; ``one_line`` if no text in it holds line breaks."""
    return spark.read.options(**CSV_OPTIONS).option("multiLine", not one_line).schema(schema).csv(path)


def read_seeds(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """All six seeds from ``folder/<name>.csv``."""
    base = folder.rstrip("/")
    return {name: read_seed(spark, f"{base}/{name}.csv", schema, name in ONE_LINE_SEEDS) for name, schema in SEED_SCHEMAS.items()}


def write_seed(df: DataFrame, path: str) -> None:
    """Write a table as a seed CSV that :func:`read_seed` reads back unchanged."""
    opts = {k: v for k, v in CSV_OPTIONS.items() if k not in ("mode", "multiLine")}
    df.write.mode("overwrite").options(**opts).csv(path)
