"""Shop models: staging views, supply costs, item, order and customer marts.

Money stays in exact decimals end to end (cents as integers, dollars as
``decimal(16,2)``, sums as ``decimal(26,2)``), so the declared identities
between subtotal, tax and total can be tested for exact equality.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaic.functions.keys import surrogate_key
from voltaic.functions.money import cents_to_dollars
from voltaic.operators.quality import Check, quality_report
from voltaic.operators.ranking import row_number_within

FOOD_TYPE = "jaffle"
DRINK_TYPE = "beverage"


# ---------------------------------------------------------------------------
# Staging


def stage_customers(raw: DataFrame) -> DataFrame:
    return raw.select(F.col("id").alias("customer_id"), F.col("name").alias("customer_name"))


def stage_order_items(raw: DataFrame) -> DataFrame:
    return raw.select(F.col("id").alias("order_item_id"), "order_id", F.col("sku").alias("product_id"))


def stage_orders(raw: DataFrame) -> DataFrame:
    """Orders with amounts in cents and dollars and the calendar date (time dropped)."""
    return raw.select(
        F.col("id").alias("order_id"),
        F.col("store_id").alias("location_id"),
        F.col("customer").alias("customer_id"),
        F.col("subtotal").cast("bigint").alias("subtotal_cents"),
        F.col("tax_paid").cast("bigint").alias("tax_paid_cents"),
        F.col("order_total").cast("bigint").alias("order_total_cents"),
        cents_to_dollars("subtotal").alias("subtotal"),
        cents_to_dollars("tax_paid").alias("tax_paid"),
        cents_to_dollars("order_total").alias("order_total"),
        F.col("ordered_at").cast("date").alias("order_date"),
    )


def stage_products(raw: DataFrame) -> DataFrame:
    """Products with price in dollars; food and drink flags compare the type exactly."""
    t = F.col("type")
    return raw.select(
        F.col("sku").alias("product_id"),
        F.col("name").alias("product_name"),
        t.alias("product_type"),
        F.col("description").alias("product_description"),
        cents_to_dollars("price").alias("product_price"),
        F.coalesce(t == FOOD_TYPE, F.lit(False)).alias("is_food_item"),
        F.coalesce(t == DRINK_TYPE, F.lit(False)).alias("is_drink_item"),
    )


def stage_supplies(raw: DataFrame) -> DataFrame:
    """Supply costs with a surrogate key per (supply, product) and cost in dollars."""
    return raw.select(
        surrogate_key("id", "sku").alias("supply_uuid"),
        F.col("id").alias("supply_id"),
        F.col("sku").alias("product_id"),
        F.col("name").alias("supply_name"),
        cents_to_dollars("cost").alias("supply_cost"),
        F.col("perishable").alias("is_perishable_supply"),
    )


def stage_locations(raw: DataFrame) -> DataFrame:
    """Stores with the opening date truncated (never rounded) to a calendar day."""
    return raw.select(
        F.col("id").alias("location_id"),
        F.col("name").alias("location_name"),
        F.col("tax_rate").cast("double").alias("tax_rate"),
        F.col("opened_at").cast("date").alias("opened_date"),
    )


# ---------------------------------------------------------------------------
# Marts


def supply_cost_per_product(supplies: DataFrame) -> DataFrame:
    """Sum of every supply row per product (NULL product forms its own row)."""
    return supplies.groupBy("product_id").agg(F.sum("supply_cost").cast("decimal(26,2)").alias("supply_cost"))


def order_items_mart(items: DataFrame, orders: DataFrame, products: DataFrame, supply_costs: DataFrame) -> DataFrame:
    """Order lines with order date, product details and the product's supply cost.

    Each right side is unique on its join key (orders on order_id, products
    on product_id, costs after aggregation), so the left joins keep exactly
    the item rows; unmatched lines stay with NULLs.
    """
    o = orders.select("order_id", "order_date")
    p = products.select("product_id", "product_name", "product_price", "is_food_item", "is_drink_item")
    return (
        items.join(o, on="order_id", how="left")
        .join(p, on="product_id", how="left")
        .join(supply_costs, on="product_id", how="left")
        .select(
            "order_item_id",
            "order_id",
            "product_id",
            "order_date",
            "product_name",
            "product_price",
            "is_food_item",
            "is_drink_item",
            F.col("supply_cost").cast("decimal(26,2)").alias("supply_cost"),
        )
    )


def order_item_summary(order_items: DataFrame) -> DataFrame:
    """Per order: cost, price subtotal, line count, food and drink counts."""
    return order_items.groupBy("order_id").agg(
        F.sum("supply_cost").cast("decimal(26,2)").alias("order_cost"),
        F.sum("product_price").cast("decimal(26,2)").alias("order_items_subtotal"),
        F.count_if(F.col("is_food_item")).cast("bigint").alias("count_food_items"),
        F.count_if(F.col("is_drink_item")).cast("bigint").alias("count_drink_items"),
        F.count("order_item_id").cast("bigint").alias("count_order_items"),
    )


def customer_order_number(orders: DataFrame, out: str = "customer_order_number") -> DataFrame:
    """Number each customer's orders from 1 by order date, then order id, whatever a customer's share of the orders."""
    return row_number_within(orders, ["customer_id"], ["order_date", "order_id"], out)


def orders_mart(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """One row per order with item totals, food/drink flags and per-customer sequence.

    An order with no lines gets NULL counts and NULL flags.
    """
    summary = order_item_summary(order_items)
    numbered = customer_order_number(orders)
    return numbered.join(summary, on="order_id", how="left").select(
        *orders.columns,
        "order_cost",
        "order_items_subtotal",
        "count_food_items",
        "count_drink_items",
        "count_order_items",
        (F.col("count_food_items") > 0).alias("is_food_order"),
        (F.col("count_drink_items") > 0).alias("is_drink_order"),
        "customer_order_number",
    )


def customer_lifetime(orders: DataFrame) -> DataFrame:
    """Per customer: distinct orders, first and last date, pre-tax, tax and total spend."""
    return orders.groupBy("customer_id").agg(
        F.count_distinct("order_id").cast("bigint").alias("count_lifetime_orders"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.sum("subtotal").cast("decimal(26,2)").alias("lifetime_spend_pretax"),
        F.sum("tax_paid").cast("decimal(26,2)").alias("lifetime_tax_paid"),
        F.sum("order_total").cast("decimal(26,2)").alias("lifetime_spend"),
    )


def customers_mart(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers with lifetime figures and 'new' or 'returning'; repeated rows stay repeated."""
    life = customer_lifetime(orders)
    df = customers.join(life, on="customer_id", how="left")
    return df.select(
        "customer_id",
        "customer_name",
        "count_lifetime_orders",
        "first_order_date",
        "last_order_date",
        "lifetime_spend_pretax",
        "lifetime_tax_paid",
        "lifetime_spend",
        F.when(F.col("count_lifetime_orders") > 1, "returning").otherwise("new").alias("customer_type"),
    )


def retail_dimensions(stores: DataFrame, products: DataFrame, supplies: DataFrame) -> dict[str, DataFrame]:
    """The three pass-through marts: locations, products and supplies, as staged."""
    return {
        "locations": stage_locations(stores),
        "products": stage_products(products),
        "supplies": stage_supplies(supplies),
    }


# ---------------------------------------------------------------------------
# The whole model graph


class RetailModels(Mapping):
    """Staging views and marts by name, each built from the raw tables when it is first asked for.

    ``materialize`` (e.g. :func:`voltaic.operators.materialize.stage`) is
    applied to the three marts, which the data tests and the customer mart
    read along several branches.
    """

    NAMES = (
        "stage_customers", "stage_order_items", "stage_orders", "stage_products", "stage_supplies", "stage_locations",
        "supply_cost_per_product", "order_items_mart", "orders_mart", "customers_mart",
    )

    def __init__(self, raw: Mapping[str, DataFrame], materialize=None) -> None:
        self.raw = raw
        self.materialize = materialize or (lambda df, name: df)
        self.built: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self.NAMES:
            raise KeyError(name)
        if name not in self.built:
            df = getattr(self, f"_{name}")()
            self.built[name] = self.materialize(df, name) if name.endswith("_mart") else df
        return self.built[name]

    def __iter__(self):
        return iter(self.NAMES)

    def __len__(self) -> int:
        return len(self.NAMES)

    def _stage_customers(self) -> DataFrame:
        return stage_customers(self.raw["raw_customers"])

    def _stage_order_items(self) -> DataFrame:
        return stage_order_items(self.raw["raw_items"])

    def _stage_orders(self) -> DataFrame:
        return stage_orders(self.raw["raw_orders"])

    def _stage_products(self) -> DataFrame:
        return stage_products(self.raw["raw_products"])

    def _stage_supplies(self) -> DataFrame:
        return stage_supplies(self.raw["raw_supplies"])

    def _stage_locations(self) -> DataFrame:
        return stage_locations(self.raw["raw_stores"])

    def _supply_cost_per_product(self) -> DataFrame:
        return supply_cost_per_product(self["stage_supplies"])

    def _order_items_mart(self) -> DataFrame:
        return order_items_mart(self["stage_order_items"], self["stage_orders"], self["stage_products"], self["supply_cost_per_product"])

    def _orders_mart(self) -> DataFrame:
        return orders_mart(self["stage_orders"], self["order_items_mart"])

    def _customers_mart(self) -> DataFrame:
        return customers_mart(self["stage_customers"], self["orders_mart"])


def store_monthly_profit(orders: DataFrame, locations: DataFrame) -> DataFrame:
    """Per store and month: orders, first orders of customers, sales before tax, supply cost and gross profit."""
    money = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,2)")
    months = (
        orders.groupBy("location_id", F.trunc("order_date", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(F.col("customer_order_number") == 1).alias("first_orders"),
            money("subtotal").alias("revenue"),
            money("order_cost").alias("supply_cost"),
        )
        .withColumn("gross_profit", (F.col("revenue") - F.col("supply_cost")).cast("decimal(38,2)"))
    )
    names = locations.groupBy("location_id").agg(F.min("location_name").alias("location_name"))
    return months.join(names, "location_id", "left").select(
        "location_id", "location_name", "month", "orders", "first_orders", "revenue", "supply_cost", "gross_profit"
    )


def customer_cohorts(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per month of first order and month since: the cohort's size, who ordered again, their orders and spend.

    Orders are first summed per customer and month.  Months without orders
    are listed with zeros up to the month of the latest order.
    """
    month = F.trunc("order_date", "month")
    known = customers.select("customer_id").where("customer_id is not null").distinct()
    months = (
        orders.groupBy("customer_id", month.alias("month"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("subtotal").alias("revenue"))
        .join(known, "customer_id", "left_semi")
    )
    starts = months.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    since = lambda last: F.months_between(last, "cohort_month").cast("int")
    active = (
        months.join(starts, "customer_id")
        .groupBy("cohort_month", since("month").alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
    )
    sizes = starts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_customers"))
    grid = sizes.crossJoin(months.agg(F.max("month").alias("last"))).select(
        "cohort_month", "cohort_customers", F.explode(F.sequence(F.lit(0), since("last"))).alias("months_since")
    )
    filled = lambda c, kind: F.coalesce(c, F.lit(0)).cast(kind).alias(c)
    return grid.join(active, ["cohort_month", "months_since"], "left").select(
        "cohort_month", "months_since", "cohort_customers", filled("active_customers", "bigint"), filled("orders", "bigint"), filled("revenue", "decimal(38,2)")
    )


# ---------------------------------------------------------------------------
# Declared data tests and their failures

RETAIL_CHECKS = [
    Check("expression", "orders_mart", "1", predicate="order_items_subtotal = subtotal", name="expression:orders_mart.1"),
    Check("expression", "orders_mart", "2", predicate="order_total = subtotal + tax_paid", name="expression:orders_mart.2"),
    Check("not_null", "orders_mart", "order_id"),
    Check("unique", "orders_mart", "order_id"),
    Check("relationships", "orders_mart", "customer_id", parent="stage_customers", parent_field="customer_id"),
    Check(
        "expression",
        "customers_mart",
        "1",
        predicate="lifetime_spend_pretax + lifetime_tax_paid = lifetime_spend",
        name="expression:customers_mart.1",
    ),
    Check("not_null", "customers_mart", "customer_id"),
    Check("unique", "customers_mart", "customer_id"),
    Check("accepted_values", "customers_mart", "customer_type", values=("new", "returning")),
    Check("not_null", "order_items_mart", "order_item_id"),
    Check("unique", "order_items_mart", "order_item_id"),
    Check("relationships", "order_items_mart", "order_id", parent="orders_mart", parent_field="order_id"),
    Check("expression", "stage_orders", "1", predicate="order_total - tax_paid = subtotal", name="expression:stage_orders.1"),
    Check("not_null", "stage_orders", "order_id"),
    Check("unique", "stage_orders", "order_id"),
    Check("not_null", "stage_order_items", "order_item_id"),
    Check("unique", "stage_order_items", "order_item_id"),
    Check("not_null", "stage_order_items", "order_id"),
    Check("relationships", "stage_order_items", "order_id", parent="stage_orders", parent_field="order_id"),
    Check("not_null", "stage_customers", "customer_id"),
    Check("unique", "stage_customers", "customer_id"),
    Check("not_null", "stage_locations", "location_id"),
    Check("unique", "stage_locations", "location_id"),
    Check("not_null", "stage_products", "product_id"),
    Check("unique", "stage_products", "product_id"),
    Check("not_null", "stage_supplies", "supply_uuid"),
    Check("unique", "stage_supplies", "supply_uuid"),
]


def retail_quality_report(models: Mapping[str, DataFrame], counted: Mapping[str, int] | None = None) -> DataFrame:
    """One row per declared shop test: test, severity, failures, status; ``counted`` as in :func:`quality_report`."""
    return quality_report(RETAIL_CHECKS, models, counted)


def duplicate_supply_keys(supplies: DataFrame) -> DataFrame:
    """Surrogate supply keys held by more than one row."""
    return (
        supplies.filter(F.col("supply_uuid").isNotNull())
        .groupBy("supply_uuid")
        .agg(
            F.first("supply_id").alias("supply_id"),
            F.first("product_id").alias("product_id"),
            F.count(F.lit(1)).cast("bigint").alias("copies"),
        )
        .filter(F.col("copies") > 1)
    )


# Declared relationships: (child model, child column, parent model, parent column).
RELATIONSHIPS = [
    ("stage_order_items", "order_id", "stage_orders", "order_id"),
    ("order_items_mart", "order_id", "orders_mart", "order_id"),
    ("orders_mart", "customer_id", "stage_customers", "customer_id"),
]


def orphan_references(models: Mapping[str, DataFrame]) -> DataFrame:
    """Child keys pointing at no parent row, per declared relationship."""
    from voltaic.operators.quality import relationship_failures

    out = None
    for child, col, parent, field_ in RELATIONSHIPS:
        fails = relationship_failures(models[child], col, models[parent], field_).select(
            F.lit(f"{child}.{col}").alias("relationship"),
            F.col(col).alias("child_value"),
            F.col("copies").cast("bigint").alias("row_count"),
        )
        out = fails if out is None else out.unionByName(fails)
    return out


# Exact money identities: (name, model, key column, predicate).
AMOUNT_IDENTITIES = [
    ("stage_orders.1", "stage_orders", "order_id", "order_total - tax_paid = subtotal"),
    ("orders_mart.1", "orders_mart", "order_id", "order_items_subtotal = subtotal"),
    ("orders_mart.2", "orders_mart", "order_id", "order_total = subtotal + tax_paid"),
    ("customers_mart.1", "customers_mart", "customer_id", "lifetime_spend_pretax + lifetime_tax_paid = lifetime_spend"),
]


def order_amount_violations(models: Mapping[str, DataFrame]) -> DataFrame:
    """One row per row and identity it breaks; NULL passes."""
    out = None
    for name, model, key, predicate in AMOUNT_IDENTITIES:
        bad = models[model].filter(~F.coalesce(F.expr(predicate), F.lit(True))).select(
            F.lit(name).alias("check_name"), F.col(key).alias("row_key")
        )
        out = bad if out is None else out.unionByName(bad)
    return out


def product_pairs(order_items: DataFrame) -> DataFrame:
    """Pairs of products in the same orders, and how much more often than chance they meet there.

    Each order's distinct products are paired once, so an order with many lines
    of one product counts like any other.
    """
    baskets = order_items.where("product_id is not null").groupBy("order_id").agg(F.sort_array(F.collect_set("product_id")).alias("products"))
    first = baskets.select("products", F.posexplode("products").alias("place", "product_a"))
    later = F.slice("products", F.col("place") + 2, F.size("products"))
    pairs = first.select("product_a", F.explode(later).alias("product_b")).groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))
    orders = order_items.where("product_id is not null").select("order_id", "product_id").distinct().groupBy("product_id").agg(F.count("*").alias("orders"))
    side = lambda name: orders.select(F.col("product_id").alias(f"product_{name}"), F.col("orders").alias(f"orders_{name}"))
    joined = pairs.join(side("a"), "product_a").join(side("b"), "product_b").crossJoin(F.broadcast(baskets.agg(F.count("*").alias("n"))))
    lift = F.col("orders_together").cast("double") * F.col("n") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return joined.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
