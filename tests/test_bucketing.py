"""Reports over tables bucketed by order id give the same rows with fewer shuffles."""

import uuid

from helpers import as_set, plan_text
from quarry.plans import retail
from quarry.sources.tables import load_table


def test_bucketed_tables_skip_order_shuffles(spark, sf, scratch):
    o, li = load_table(spark, sf, "shop_orders"), load_table(spark, sf, "order_lines")
    tag = uuid.uuid4().hex[:8]
    retail.write_bucketed_orders_and_lines(o, li, scratch, 8, f"bo_{tag}", f"bl_{tag}")
    bo, bl = spark.table(f"bo_{tag}"), spark.table(f"bl_{tag}")
    key = "spark.sql.autoBroadcastJoinThreshold"
    old = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        plan = plan_text(retail.daily_revenue(bo, bl))
        assert plan.count("Exchange hashpartitioning") == 1
        assert "Bucketed: true" in plan
        assert plan_text(retail.order_cogroup(bo, bl)).count("Exchange hashpartitioning") == 0
        for job in [retail.daily_revenue, retail.customer_spend, retail.daily_revenue_and_orders,
                    retail.order_lines_joined, retail.order_cogroup, retail.nested_order_records]:
            assert as_set(job(bo, bl).collect()) == as_set(job(o, li).collect())
    finally:
        spark.conf.set(key, old)
