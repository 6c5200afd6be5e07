"""Shop models: golden cases of the declared unit tests and edge rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from voltaic.plans import retail

ITEMS = "id string, order_id string, sku string"
ORDERS = "id string, store_id string, customer string, subtotal long, tax_paid long, order_total long, ordered_at timestamp_ntz"
PRODUCTS = "sku string, name string, type string, price long, description string"
SUPPLIES = "id string, name string, cost long, perishable boolean, sku string"


def _models(spark, items, orders, products, supplies, customers=None, stores=None):
    raw = {
        "raw_items": spark.createDataFrame(items, ITEMS),
        "raw_orders": spark.createDataFrame(orders, ORDERS),
        "raw_products": spark.createDataFrame(products, PRODUCTS),
        "raw_supplies": spark.createDataFrame(supplies, SUPPLIES),
        "raw_customers": spark.createDataFrame(customers or [], "id string, name string"),
        "raw_stores": spark.createDataFrame(stores or [], "id string, name string, opened_at timestamp_ntz, tax_rate double"),
    }
    return retail.RetailModels(raw)


T0 = dt.datetime(2024, 9, 1, 10, 0)


def test_supply_cost_golden(spark):
    m = _models(
        spark,
        items=[("i1", "1", "1"), ("i2", "2", "2"), ("i3", "2", "2")],
        orders=[("1", "s", "c", 0, 0, 0, T0), ("2", "s", "c", 0, 0, 0, T0)],
        products=[("1", "p1", "jaffle", 100, ""), ("2", "p2", "beverage", 100, "")],
        supplies=[("a", "x", 450, False, "1"), ("b", "y", 350, False, "2"), ("c", "z", 500, True, "2")],
    )
    got = sorted((r.order_id, r.product_id, r.supply_cost) for r in m["order_items_mart"].collect())
    assert got == [("1", "1", Decimal("4.50")), ("2", "2", Decimal("8.50")), ("2", "2", Decimal("8.50"))]


def test_food_and_drink_flags_golden(spark):
    m = _models(
        spark,
        items=[("1", "1", "food"), ("2", "1", "drink"), ("3", "2", "food")],
        orders=[("1", "s", "c", 0, 0, 0, T0), ("2", "s", "c", 0, 0, 0, T0), ("3", "s", "c", 0, 0, 0, T0)],
        products=[("food", "f", "jaffle", 100, ""), ("drink", "d", "beverage", 100, "")],
        supplies=[],
    )
    got = {r.order_id: (r.count_food_items, r.count_drink_items, r.is_food_order, r.is_drink_order) for r in m["orders_mart"].collect()}
    assert got["1"] == (1, 1, True, True)
    assert got["2"] == (1, 0, True, False)
    # An order with no lines has NULL counts and flags.
    assert got["3"] == (None, None, None, None)


def test_product_flags_compare_exactly(spark):
    raw = spark.createDataFrame(
        [("a", "n", "jaffle", 1, "x"), ("b", "n", "Jaffle", 1, "x"), ("c", "n", "beverage ", 1, "x "), ("d", "n", None, 1, None)],
        PRODUCTS,
    )
    got = {r.product_id: (r.is_food_item, r.is_drink_item, r.product_description) for r in retail.stage_products(raw).collect()}
    assert got == {"a": (True, False, "x"), "b": (False, False, "x"), "c": (False, False, "x "), "d": (False, False, None)}


def test_opened_date_is_truncated_not_rounded(spark):
    raw = spark.createDataFrame(
        [("1", "Vice", dt.datetime(2016, 9, 1, 0, 0), 0.2), ("2", "Andreas", dt.datetime(2079, 10, 27, 23, 59, 59, 999900), None)],
        "id string, name string, opened_at timestamp_ntz, tax_rate double",
    )
    got = {r.location_id: (r.opened_date, r.tax_rate) for r in retail.stage_locations(raw).collect()}
    assert got == {"1": (dt.date(2016, 9, 1), 0.2), "2": (dt.date(2079, 10, 27), None)}


def test_surrogate_key_marks_null_parts(spark):
    import hashlib

    raw = spark.createDataFrame([("S1", "n", 5, True, "P1"), ("S1", "n", 5, True, None)], SUPPLIES)
    got = [r.supply_uuid for r in retail.stage_supplies(raw).collect()]
    assert got == [
        hashlib.md5(b"S1-P1").hexdigest(),
        hashlib.md5(b"S1-_dbt_utils_surrogate_key_null_").hexdigest(),
    ]


def test_customer_order_number_matches_window(spark):
    orders = []
    for c in range(6):
        for k in range(c * 3 + 1):
            day = dt.datetime(2024, 9, 1 + (k % 4), 8 + k % 5)
            orders.append((f"o{c}-{k:02d}", "s", f"c{c}", 100, 5, 105, day))
    df = retail.stage_orders(spark.createDataFrame(orders, ORDERS))
    ours = {r.order_id: r.customer_order_number for r in retail.customer_order_number(df).collect()}
    w = Window.partitionBy("customer_id").orderBy("order_date", "order_id")
    brute = {r.order_id: r.n for r in df.select("order_id", F.row_number().over(w).alias("n")).collect()}
    assert ours == brute


def test_customer_order_number_splits_hot_days(spark):
    """One customer-day holds most orders."""
    orders = [(f"h{k:04d}", "s", "hot", 100, 5, 105, dt.datetime(2024, 9, 2, 9)) for k in range(400)]
    orders += [(f"e{k:02d}", "s", "hot", 100, 5, 105, dt.datetime(2024, 9, 1, 9)) for k in range(7)]
    orders += [(f"l{k:02d}", "s", "hot", 100, 5, 105, dt.datetime(2024, 9, 3, 9)) for k in range(5)]
    orders += [(f"c{k:02d}", "s", f"c{k % 3}", 100, 5, 105, dt.datetime(2024, 9, 1 + k % 2, 9)) for k in range(30)]
    orders += [("n1", "s", "hot", 100, 5, 105, None), ("n2", "s", None, 100, 5, 105, None)]
    df = retail.stage_orders(spark.createDataFrame(orders, ORDERS)).repartition(7)
    ours = {r.order_id: r.customer_order_number for r in retail.customer_order_number(df).collect()}
    w = Window.partitionBy("customer_id").orderBy(F.col("order_date").asc_nulls_first(), "order_id")
    brute = {r.order_id: r.n for r in df.select("order_id", F.row_number().over(w).alias("n")).collect()}
    assert len(ours) == len(orders)
    assert ours == brute


def test_order_numbers_of_one_customer_with_most_orders(spark):
    """Wide rows of one customer and day over many partitions keep every order and its number."""
    n = 150_000
    df = spark.range(n, numPartitions=12).select(
        F.lpad(F.col("id").cast("string"), 9, "0").alias("order_id"),
        F.when(F.col("id") % 50 == 0, "rare").otherwise("hot").alias("customer_id"),
        F.lit(dt.date(2024, 9, 1)).alias("order_date"),
        F.repeat(F.sha2(F.col("id").cast("string"), 256), 4).alias("note"),
    )
    got = retail.customer_order_number(df.repartition(9))
    k = F.col("order_id").cast("long")
    rare = F.floor(k / 50)
    want = F.when(F.col("customer_id") == "rare", rare + 1).otherwise(k - rare)
    seen = got.agg(F.count("*"), F.count_distinct("order_id"), F.count_if(F.col("customer_order_number") != want)).first()
    assert tuple(seen) == (n, n, 0)


def test_staging_starts_no_job(spark):
    """A staged model reads its own raw table only; the others are never touched."""
    raw = {"raw_customers": spark.createDataFrame([("c", "n")], "id string, name string")}
    assert retail.RetailModels(raw)["stage_customers"].collect() == [("c", "n")]


def test_store_profit_and_cohorts_by_hand(spark):
    orders = [
        ("o1", "s1", "c1", 1000, 50, 1050, dt.datetime(2024, 9, 3)),
        ("o2", "s1", "c1", 500, 25, 525, dt.datetime(2024, 11, 1)),
        ("o3", "s2", "c2", 700, 35, 735, dt.datetime(2024, 10, 9)),
        ("o4", "s2", "zz", 900, 45, 945, dt.datetime(2025, 1, 9)),
    ]
    items = [("i1", "o1", "p1"), ("i2", "o1", "p1"), ("i3", "o3", "p1")]
    m = _models(
        spark, items, orders, [("p1", "n", "jaffle", 500, "d")], [("u1", "n", 120, True, "p1")],
        customers=[("c1", "a"), ("c1", "a"), ("c2", "b")], stores=[("s1", "north", T0, 0.05)],
    )
    profit = {(r.location_id, str(r.month)): r for r in retail.store_monthly_profit(m["orders_mart"], m["stage_locations"]).collect()}
    r = profit["s1", "2024-09-01"]
    assert (r.location_name, r.orders, r.first_orders, float(r.revenue), float(r.supply_cost), float(r.gross_profit)) == ("north", 1, 1, 10.0, 2.4, 7.6)
    r = profit["s2", "2025-01-01"]
    assert (r.location_name, r.first_orders, float(r.supply_cost), float(r.gross_profit)) == (None, 1, 0.0, 9.0)
    rows = sorted((str(r.cohort_month), *r[1:5], float(r.revenue)) for r in retail.customer_cohorts(m["stage_customers"], m["stage_orders"]).collect())
    assert rows == [
        ("2024-09-01", 0, 1, 1, 1, 10.0), ("2024-09-01", 1, 1, 0, 0, 0.0), ("2024-09-01", 2, 1, 1, 1, 5.0),
        ("2024-10-01", 0, 1, 1, 1, 7.0), ("2024-10-01", 1, 1, 0, 0, 0.0),
    ]


def test_row_number_within_matches_window(spark):
    from voltaic.operators.ranking import row_number_within

    rows = [("a", k % 37, f"{k:05d}") for k in range(900)] + [("b", 1, "x"), (None, None, "y"), (None, None, "z")]
    rows += [(None, 4, f"n{k:02d}") for k in range(15)] + [(None, None, f"m{k:02d}") for k in range(12)]
    df = spark.createDataFrame(rows, "g string, d int, o string").repartition(5)
    got = {(r.g, r.d, r.o): r.n for r in row_number_within(df, ["g", "d"], ["o"], "n").collect()}
    w = Window.partitionBy("g", "d").orderBy("o")
    want = {(r.g, r.d, r.o): r.n for r in df.withColumn("n", F.row_number().over(w)).collect()}
    assert len(got) == len(rows) and got == want


def test_customers_mart_new_and_returning(spark):
    m = _models(
        spark,
        items=[],
        orders=[
            ("o1", "s", "c1", 1000, 50, 1050, T0),
            ("o2", "s", "c1", 2000, 100, 2100, T0 + dt.timedelta(days=3)),
            ("o3", "s", "c2", 500, 25, 525, T0),
            ("o4", "s", "ghost", 1, 0, 1, T0),
        ],
        products=[],
        supplies=[],
        customers=[("c1", "One"), ("c1", "One"), ("c2", None), ("c3", "Never")],
    )
    rows = m["customers_mart"].collect()
    assert len(rows) == 4
    by = {}
    for r in rows:
        by.setdefault(r.customer_id, []).append(r)
    assert [r.customer_type for r in by["c1"]] == ["returning", "returning"]
    assert by["c1"][0].lifetime_spend == Decimal("31.50") and by["c1"][0].first_order_date == dt.date(2024, 9, 1)
    assert by["c2"][0].customer_type == "new" and by["c2"][0].count_lifetime_orders == 1
    assert by["c3"][0].customer_type == "new" and by["c3"][0].lifetime_spend is None


def test_amount_violations_and_orphans(spark):
    m = _models(
        spark,
        items=[("i1", "o1", "p"), ("i2", "missing", "p")],
        orders=[("o1", "s", "c1", 1000, 50, 1051, T0), ("o2", "s", "c1", 0, 0, 0, T0)],
        products=[("p", "n", "jaffle", 1000, "")],
        supplies=[],
        customers=[("c1", "One")],
    )
    v = sorted((r.check_name, r.row_key) for r in retail.order_amount_violations(m).collect())
    assert v == [("customers_mart.1", "c1"), ("orders_mart.2", "o1"), ("stage_orders.1", "o1")]
    o = sorted((r.relationship, r.child_value, r.row_count) for r in retail.orphan_references(m).collect())
    assert o == [("order_items_mart.order_id", "missing", 1), ("stage_order_items.order_id", "missing", 1)]


def test_dimension_marts_equal_staging(spark, data_dir):
    """The three published dimensions are the staged rows, unchanged, on the odd tables."""
    import os

    from voltaic import jobs

    odd = os.path.join(data_dir, "odd")
    for mart, staged in [
        (jobs.locations_mart, jobs.stage_locations),
        (jobs.products_mart, jobs.stage_products),
        (jobs.supplies_mart, jobs.stage_supplies),
    ]:
        a, b = mart(spark, odd), staged(spark, odd)
        assert a.schema == b.schema
        assert a.count() == b.count()
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
