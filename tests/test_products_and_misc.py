"""Product rankings, payments cleaning, graph, ratings, weather and people on small inputs."""

from quarry.plans import graph, people, products, weather
from quarry.schemas import PAYMENT_EXPORT_COLUMNS

PRODUCTS = ("product_id bigint, category_id bigint, product_name string, product_description string, "
            "product_price double, product_image string")


def _products(spark, prices):
    return spark.createDataFrame(
        [(i + 1, 1, f"p{i + 1}", "", p, "img") for i, p in enumerate(prices)], PRODUCTS)


def ids(df):
    return sorted(r["product_id"] for r in df.collect())


def test_rankings_with_ties(spark):
    p = _products(spark, [10.0, 10.0, 9.0, 9.0, 8.0, None])
    assert ids(products.top_n_products_per_category(p, 2)) == [1, 2]
    assert ids(products.dense_top_n_products_per_category(p, 2)) == [1, 2, 3, 4]
    assert ids(products.max_priced_products_per_category(p)) == [1, 2]
    assert ids(products.first_n_products_per_category(p, 2)) == [1, 2]
    assert [r["product_id"] for r in products.max_priced_product(p).collect()] == [1]
    top = products.top_k_products_by_price(p, 3).collect()
    assert [(r["rank"], r["product_id"]) for r in top] == [(1, 1), (2, 2), (3, 3)]
    bottom = products.bottom_k_products_by_price(p, 10).collect()
    assert [r["product_id"] for r in bottom] == [5, 3, 4, 1, 2]


def test_price_lists(spark):
    p = _products(spark, [5.0, 7.0, 5.0, None])
    asc = products.sorted_price_lists_per_category(p).collect()[0]["prices"]
    assert [(e["product_price"], e["product_id"]) for e in asc] == [(5.0, 1), (5.0, 3), (7.0, 2)]
    flat = products.flatten_price_lists(p).orderBy("pos").collect()
    assert [(r["product_id"], r["pos"]) for r in flat] == [(2, 1), (1, 2), (3, 3)]
    lists = products.products_by_category(p).collect()[0]["products"]
    assert [e["product_id"] for e in lists] == [1, 2, 3, 4] and lists[3]["product_price"] is None


def test_quarantine_reasons(spark, scratch):
    p = spark.createDataFrame(
        [(1, 1, "a,b", "", 1.0, "i"), (2, 1, "c", None, None, "i"), (3, 1, "d", "x, y", 0.0, "i"),
         (4, 1, "e", None, 0.0, "i")], PRODUCTS)
    got = {r["product_id"]: r["reject_reason"]
           for r in products.quarantine_malformed_products(p, f"{scratch}/ok", f"{scratch}/bad").collect()}
    assert got == {1: "delimiter_in_text", 2: "missing_price", 3: "delimiter_in_text", 4: None}
    assert [r["product_id"] for r in spark.read.parquet(f"{scratch}/ok").collect()] == [4]
    assert spark.read.parquet(f"{scratch}/bad").count() == 3


def _payments(spark, rows):
    # Made-up payment records for the test: record ids, physician ids, amounts and natures.
    cols = {c: None for c in PAYMENT_EXPORT_COLUMNS}
    data = []
    for rec, phys, amount, nature in rows:
        r = dict(cols, Record_ID=rec, Physician_Profile_ID=phys, Total_Amount_of_Payment_USDollars=amount,
                 Nature_of_Payment_or_Transfer_of_Value=nature, Date_of_Payment="03/15/2024",
                 Applicable_Manufacturer_or_Applicable_GPO_Making_Payment_Name="payer")
        data.append(tuple(r[c] for c in PAYMENT_EXPORT_COLUMNS))
    return spark.createDataFrame(data, ", ".join(f"{c} string" for c in PAYMENT_EXPORT_COLUMNS))


def _lines(spark, values):
    return spark.createDataFrame(list(enumerate(values, 1)), "line_no bigint, value string")


def test_degrees_and_names(spark):
    links = _lines(spark, ["1 2 3 ", "1 3", "2 1 3 4", "5", " 7 8", "x 1"])
    names = _lines(spark, ['1 "ONE"', "2", '3 ""', '1 "UNO"', ' 4 "FOUR  X" '])
    deg = {r["node_id"]: r["degree"] for r in graph.node_degrees(links).collect()}
    assert deg == {1: 3, 2: 3, 5: 0}
    nm = {r["node_id"]: r["name"] for r in graph.node_names(names).collect()}
    assert nm == {1: "UNO", 4: "FOUR  X"}
    assert [tuple(r) for r in graph.most_connected_named(links, names).collect()] == [(1, "UNO", 3)]
    assert [tuple(r) for r in graph.most_connected(links, names).collect()] == [(2, None, 3)]
    assert sorted(r["line_no"] for r in graph.hero_lines_for_top_node(links).collect()) == [3]
    nd = {r["node_id"]: r["name"] for r in graph.named_degrees(links, names).collect()}
    assert nd == {1: "UNO", 2: None, 5: None}


def test_weather_reports(spark):
    rows = [("S", "20200101", "TMIN", -100), ("S", "20200102", "TMIN", 50), ("S", "20200101", "TMAX", -200),
            ("T", "20200101", "TMIN", None), ("S", "20200101", "TMAX", 370)]
    df = spark.createDataFrame([r + (None,) * 4 for r in rows], (
        "station string, obs_date string, kind string, reading int, m_flag string, q_flag string, "
        "s_flag string, obs_time string"))
    assert {r[0]: r[1] for r in weather.station_min_reading(df).collect()} == {"S": -100, "T": None}
    mins = [tuple(r) for r in weather.station_min_fahrenheit(df).collect()]
    assert mins == [("S", 14.0, "S minimum temperature 14.00 F"), ("T", None, None)]
    maxs = [tuple(r) for r in weather.station_max_fahrenheit(df).collect()]
    assert maxs == [("S", 98.6, "S maximum temperature 98.60 F")]


def test_people_range_inclusive(spark):
    df = spark.createDataFrame([(1, "a", 13, 1), (2, "b", 19, 1), (3, "c", 20, 1), (4, "d", None, 1)],
                               "id bigint, name string, age int, num_friends int")
    assert sorted(r["id"] for r in people.people_in_age_range(df).collect()) == [1, 2]
    assert sorted(r["id"] for r in people.people_in_age_range(df, 19, 20).collect()) == [2, 3]


def test_friends_by_age(spark):
    df = spark.createDataFrame([(1, "a", 20, 3), (2, "b", 20, 4), (3, "c", None, 9), (4, "d", 30, 0)],
                               "id bigint, name string, age int, num_friends int")
    assert [tuple(r) for r in people.friends_by_age(df).collect()] == [(20, 2, 3.5), (30, 1, 0.0)]


def test_station_temperature_range(spark):
    rows = [("S", "20200101", "TMIN", -100), ("S", "20200601", "TMAX", 300), ("S", "20210101", "TMAX", None),
            ("S", "20210101", "TMIN", 0), ("S", "20210101", "PRCP", 999)]
    df = spark.createDataFrame([r + (None,) * 4 for r in rows], (
        "station string, obs_date string, kind string, reading int, m_flag string, q_flag string, "
        "s_flag string, obs_time string"))
    got = [tuple(r) for r in weather.station_temperature_range(df).collect()]
    assert got == [("S", "2020", 14.0, 86.0), ("S", "2021", 32.0, None)]
