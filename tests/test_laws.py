"""Laws that tie jobs together, checked on the real tables (including the odd copy)."""

import pytest
from pyspark.sql import functions as F

from helpers import as_set
from quarry.jobs import products, retail
from quarry.plans import logs, text
from quarry.plans import retail as retail_plan
from quarry.sources.tables import load_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_join_form_equals_daily_figures(spark, folder):
    o, li = load_table(spark, folder, "shop_orders"), load_table(spark, folder, "order_lines")
    assert as_set(retail_plan.daily_order_counts_joined(o, li).collect()) == as_set(
        retail.daily_revenue_and_orders(spark, folder).collect())


def test_top_customer_is_one_of_the_ties(spark, folder):
    top = set(map(tuple, retail.top_customer_per_day(spark, folder).collect()))
    ties = set(map(tuple, retail.top_customers_with_ties(spark, folder).collect()))
    assert top <= ties
    assert {t[0] for t in top} == {t[0] for t in ties}


def test_max_per_category_is_dense_rank_one(spark, folder):
    p = load_table(spark, folder, "products")
    from quarry.plans import products as plan

    assert as_set(plan.max_priced_products_per_category(p).collect()) == as_set(
        plan.dense_top_n_products_per_category(p, 1).collect())


def test_daily_revenue_adds_up(spark, folder):
    daily = sum(r["revenue"] or 0 for r in retail.daily_revenue(spark, folder).collect())
    total = retail.total_revenue(spark, folder).collect()[0]["total"]
    o, li = load_table(spark, folder, "shop_orders"), load_table(spark, folder, "order_lines")
    orphan = retail_plan.distinct_lines(li).join(o.select("order_id"), "order_id", "left_anti") \
        .agg(F.sum("subtotal")).collect()[0][0] or 0
    assert round(daily, 2) == round(total - orphan, 2)


def test_status_revenue_adds_up_per_day(spark, folder):
    per_status = retail.daily_status_revenue(spark, folder).groupBy("order_date").agg(
        F.round(F.sum("revenue"), 2).alias("r"))
    daily = retail.daily_revenue(spark, folder).select("order_date", F.round("revenue", 2).alias("r"))
    assert as_set(per_status.collect()) == as_set(daily.collect())


def test_stream_log_levels_equal_batch(spark, folder):
    from quarry.jobs import streams

    lines = load_table(spark, folder, "log_lines")
    assert as_set(streams.stream_log_level_counts(spark, folder).collect()) == as_set(
        logs.log_level_counts(lines).collect())


def test_running_words_equal_batch_word_count(spark, folder):
    from quarry.jobs import streams

    lines = load_table(spark, folder, "log_lines")
    assert as_set(streams.stream_running_word_counts(spark, folder).collect()) == as_set(
        text.count_words(lines).collect())


def test_index_ignores_case(spark, folder):
    files = load_table(spark, folder, "text_files")
    upper = files.withColumn("text", F.upper("text"))
    assert as_set(text.inverted_index(files).collect()) == as_set(text.inverted_index(upper).collect())


def test_json_strings_parse_back(spark, folder):
    o = load_table(spark, folder, "shop_orders")
    js = retail.orders_as_json_strings(spark, folder)
    parsed = js.select(F.from_json("json", o.schema).alias("r")).select("r.*")
    assert as_set(parsed.collect()) == as_set(o.collect())


def test_sample_is_stable(spark, folder):
    a = as_set(retail.sample_orders(spark, folder).collect())
    assert a == as_set(retail.sample_orders(spark, folder).collect())
    assert len({r[0] for r in a}) == len(a) == min(100, load_table(spark, folder, "shop_orders")
                                                   .select("order_id").distinct().count())


def test_quarantine_splits_all_products(spark, folder):
    got = products.quarantine_malformed_products(spark, folder)
    assert got.count() == load_table(spark, folder, "products").count()
