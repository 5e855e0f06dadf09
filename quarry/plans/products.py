"""Product catalog rankings, price lists and layouts.

Prices are compared as numbers; products without a price take no part in a
price ranking unless a job says otherwise. Per-category rankings filter on a
ranking function so Spark trims each category to its leading rows before
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.groups import collect_by_key, sorted_lists_per_group
from quarry.operators.layout import distribute_and_sort, sorted_rows_per_group
from quarry.operators.ranking import (
    dense_top_n_per_group,
    max_rows_per_group,
    top_k,
    top_n_per_group,
    with_position,
)

SHORT_COLUMNS = ["product_id", "category_id", "product_name", "product_price"]
ALL_COLUMNS = ["product_id", "category_id", "product_name", "product_description", "product_price", "product_image"]



def _price_desc():
    """Price descending, ties by product id ascending."""
    return [F.col("product_price").desc(), F.col("product_id").asc()]


def priced(products: DataFrame) -> DataFrame:
    return products.where(F.col("product_price").isNotNull())


def max_priced_product(products: DataFrame) -> DataFrame:
    """The product with the highest price; ties to the smallest id."""
    return top_k(priced(products).select(*ALL_COLUMNS), _price_desc(), 1, rank_col=None)


MAX_PRICED_PRODUCT_SQL = """SELECT product_id, category_id, product_name, product_description, product_price, product_image
FROM products WHERE product_price IS NOT NULL ORDER BY product_price DESC, product_id LIMIT 1"""


def top_k_products_by_price(products: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most expensive products, ranked from 1."""
    head = top_k(priced(products).select(*SHORT_COLUMNS), _price_desc(), k)
    return head.select(F.col("rank").cast("int").alias("rank"), *SHORT_COLUMNS)


TOP_K_PRODUCTS_BY_PRICE_SQL = """SELECT CAST(ROW_NUMBER() OVER (ORDER BY product_price DESC, product_id) AS INTEGER) AS rank,
product_id, category_id, product_name, product_price FROM products WHERE product_price IS NOT NULL
ORDER BY product_price DESC, product_id LIMIT 5"""


def bottom_k_products_by_price(products: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` cheapest products, ranked from 1."""
    order = [F.col("product_price").asc(), F.col("product_id").asc()]
    head = top_k(priced(products).select(*SHORT_COLUMNS), order, k)
    return head.select(F.col("rank").cast("int").alias("rank"), *SHORT_COLUMNS)


BOTTOM_K_PRODUCTS_BY_PRICE_SQL = """SELECT CAST(ROW_NUMBER() OVER (ORDER BY product_price, product_id) AS INTEGER) AS rank,
product_id, category_id, product_name, product_price FROM products WHERE product_price IS NOT NULL
ORDER BY product_price, product_id LIMIT 5"""


def top_n_products_per_category(products: DataFrame, n: int = 2) -> DataFrame:
    """At most ``n`` products per category, highest price first, ties by id."""
    return top_n_per_group(priced(products).select(*SHORT_COLUMNS), ["category_id"], _price_desc(), n)


TOP_N_PRODUCTS_PER_CATEGORY_SQL = """SELECT product_id, category_id, product_name, product_price FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY category_id ORDER BY product_price DESC, product_id) AS rn
  FROM products WHERE product_price IS NOT NULL) WHERE rn <= 2"""


def dense_top_n_products_per_category(products: DataFrame, n: int = 2) -> DataFrame:
    """Every product at one of the ``n`` highest distinct prices of its category."""
    return dense_top_n_per_group(
        priced(products).select(*SHORT_COLUMNS), ["category_id"], [F.col("product_price").desc()], n
    )


DENSE_TOP_N_PRODUCTS_PER_CATEGORY_SQL = """SELECT product_id, category_id, product_name, product_price FROM (
  SELECT *, DENSE_RANK() OVER (PARTITION BY category_id ORDER BY product_price DESC) AS dr
  FROM products WHERE product_price IS NOT NULL) WHERE dr <= 2"""


def max_priced_products_per_category(products: DataFrame) -> DataFrame:
    """Every product at its category's highest price."""
    return max_rows_per_group(
        priced(products).select(*SHORT_COLUMNS), ["category_id"], [F.col("product_price").desc()]
    )


MAX_PRICED_PRODUCTS_PER_CATEGORY_SQL = """SELECT product_id, category_id, product_name, product_price FROM (
  SELECT *, RANK() OVER (PARTITION BY category_id ORDER BY product_price DESC) AS r
  FROM products WHERE product_price IS NOT NULL) WHERE r = 1"""


def first_n_products_per_category(products: DataFrame, n: int = 2) -> DataFrame:
    """The ``n`` products with the smallest ids in each category, whatever their price."""
    return top_n_per_group(products.select(*SHORT_COLUMNS), ["category_id"], [F.col("product_id").asc()], n)


FIRST_N_PRODUCTS_PER_CATEGORY_SQL = """SELECT product_id, category_id, product_name, product_price FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY category_id ORDER BY product_id) AS rn FROM products) WHERE rn <= 2"""


def products_by_category(products: DataFrame) -> DataFrame:
    """Every product of each category in one list, ordered by product id."""
    return collect_by_key(products, "category_id", ["product_id", "product_name", "product_price"], "products")


PRODUCTS_BY_CATEGORY_SQL = """SELECT category_id,
  list(struct_pack(product_id := product_id, product_name := product_name, product_price := product_price)
       ORDER BY product_id) AS products
FROM products GROUP BY category_id"""


def sorted_price_lists_per_category(products: DataFrame, descending: bool = False) -> DataFrame:
    """One list of (price, id) per category, by price in either direction, ties by id."""
    return sorted_lists_per_group(products, "category_id", "product_price", "product_id", descending, "prices")


SORTED_PRICE_LISTS_PER_CATEGORY_SQL = """SELECT category_id,
  list(struct_pack(product_price := product_price, product_id := product_id) ORDER BY product_price, product_id) AS prices
FROM products WHERE product_price IS NOT NULL GROUP BY category_id"""


def flatten_price_lists(products: DataFrame) -> DataFrame:
    """One row per priced product with its 1-based place in its category's list, highest price first.

    All rows are numbered in one distributed sort, and each category's first number is taken off, so no
    category is gathered in one row.
    """
    priced = products.where(F.col("product_price").isNotNull()).select("category_id", "product_id", "product_price")
    order = [F.col("category_id").asc(), F.col("product_price").desc(), F.col("product_id").asc()]
    placed = with_position(priced, order, "at")
    first = placed.groupBy("category_id").agg(F.min("at").alias("first"))
    pos = (F.col("at") - F.col("first") + 1).cast("int").alias("pos")
    return placed.join(first, "category_id").select("category_id", "product_id", "product_price", pos)


FLATTEN_PRICE_LISTS_SQL = """SELECT category_id, product_id, product_price,
  CAST(ROW_NUMBER() OVER (PARTITION BY category_id ORDER BY product_price DESC, product_id) AS INTEGER) AS pos
FROM products WHERE product_price IS NOT NULL"""


def products_sorted_within_category(products: DataFrame, descending: bool = True) -> DataFrame:
    """Each category in one partition, contiguous and sorted by price (nulls last), then id."""
    price = F.col("product_price").desc_nulls_last() if descending else F.col("product_price").asc_nulls_last()
    return sorted_rows_per_group(products.select(*ALL_COLUMNS), "category_id", [price, F.col("product_id").asc()])


def products_distributed_by_category(products: DataFrame) -> DataFrame:
    """Each category in one partition; partitions sorted by price alone (nulls last)."""
    return distribute_and_sort(products.select(*SHORT_COLUMNS), "category_id",
                               [F.col("product_price").desc_nulls_last()])


def products_by_category_and_price(products: DataFrame) -> DataFrame:
    """All products numbered in order of category, then price descending (nulls last), then id."""
    order = [F.col("category_id").asc(), F.col("product_price").desc_nulls_last(), F.col("product_id").asc()]
    return with_position(products.select(*SHORT_COLUMNS), order, "pos")


PRODUCTS_BY_CATEGORY_AND_PRICE_SQL = """SELECT
  ROW_NUMBER() OVER (ORDER BY category_id, product_price DESC NULLS LAST, product_id) AS pos,
  product_id, category_id, product_name, product_price FROM products"""


def flag_malformed_products(products: DataFrame) -> DataFrame:
    """Each product with ``reject_reason``: missing_price, delimiter_in_text or null."""
    reason = (
        F.when(F.col("product_price").isNull(), F.lit("missing_price"))
        .when(
            F.coalesce(F.col("product_name").contains(","), F.lit(False))
            | F.coalesce(F.col("product_description").contains(","), F.lit(False)),
            F.lit("delimiter_in_text"),
        )
    )
    return products.withColumn("reject_reason", reason)


QUARANTINE_MALFORMED_PRODUCTS_SQL = """SELECT product_id, product_name, product_price,
  CASE WHEN product_price IS NULL THEN 'missing_price'
       WHEN coalesce(contains(product_name, ','), false) OR coalesce(contains(product_description, ','), false)
       THEN 'delimiter_in_text' END AS reject_reason
FROM products"""


def quarantine_malformed_products(products: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Write good products to ``clean_path`` and flagged ones, with their reason, to ``quarantine_path``.

    Returns every product with its ``reject_reason`` (null for a good row).
    """
    flagged = flag_malformed_products(products)
    flagged.where(F.col("reject_reason").isNull()).drop("reject_reason").write.mode("error").parquet(clean_path)
    flagged.where(F.col("reject_reason").isNotNull()).write.mode("error").parquet(quarantine_path)
    return flagged.select("product_id", "product_name", "product_price", "reject_reason")


# Layout jobs keep every source row unchanged.
PRODUCTS_SORTED_WITHIN_CATEGORY_SQL = """SELECT product_id, category_id, product_name, product_description,
product_price, product_image FROM products"""
PRODUCTS_DISTRIBUTED_BY_CATEGORY_SQL = "SELECT product_id, category_id, product_name, product_price FROM products"
