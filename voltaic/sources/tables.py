"""Projected scans of the stored tables.

Every table is one Parquet dataset under a root folder.  Reads are lazy;
selecting columns here (or later) lets the scan read only those columns, and
filters written later in the plan are pushed into the scan by Catalyst.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Energy inputs.
PAYLOADS = "payloads"
RAW_INDICATORS = "raw_indicators"
RAW_CLIMATE = "raw_climate"
RAW_DISPLACEMENT = "raw_displacement"
AREA_GEO = "area_geo"
# Shop inputs.
RAW_CUSTOMERS = "raw_customers"
RAW_STORES = "raw_stores"
RAW_PRODUCTS = "raw_products"
RAW_SUPPLIES = "raw_supplies"
RAW_ORDERS = "raw_orders"
RAW_ITEMS = "raw_items"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Scan one stored table, optionally keeping only ``columns``."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


@dataclass
class Tables:
    """The tables under one root folder, read on first use."""

    spark: SparkSession
    root: str
    _cache: dict = field(default_factory=dict)

    def __call__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def state(self, *names: str) -> str:
        """A text that changes whenever a file of one of these tables is added, removed or rewritten."""
        files = self.spark.read.format("binaryFile").option("recursiveFileLookup", "true")
        listed = files.load([table_path(self.root, name) for name in names])
        each = F.xxhash64("path", "length", "modificationTime")
        return "-".join(str(n) for n in listed.agg(F.count("*"), F.bit_xor(each)).first())

    @property
    def payloads(self) -> DataFrame:
        return self(PAYLOADS)

    @property
    def indicators(self) -> DataFrame:
        return self(RAW_INDICATORS)

    @property
    def climate(self) -> DataFrame:
        return self(RAW_CLIMATE)

    @property
    def displacement(self) -> DataFrame:
        return self(RAW_DISPLACEMENT)

    @property
    def geo(self) -> DataFrame:
        return self(AREA_GEO)

    @property
    def customers(self) -> DataFrame:
        return self(RAW_CUSTOMERS)

    @property
    def stores(self) -> DataFrame:
        return self(RAW_STORES)

    @property
    def products(self) -> DataFrame:
        return self(RAW_PRODUCTS)

    @property
    def supplies(self) -> DataFrame:
        return self(RAW_SUPPLIES)

    @property
    def orders(self) -> DataFrame:
        return self(RAW_ORDERS)

    @property
    def items(self) -> DataFrame:
        return self(RAW_ITEMS)
