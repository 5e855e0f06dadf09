"""Declared schemas of the raw input tables.

Reading with a declared schema skips inference and pins column types, so a
job fails fast on a mismatched input instead of silently re-typing it.
"""

from pyspark.sql import types as T

SHOP_ORDERS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("order_date", T.StringType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("order_status", T.StringType()),
    ]
)

ORDER_LINES = T.StructType(
    [
        T.StructField("item_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("subtotal", T.DoubleType()),
        T.StructField("product_price", T.DoubleType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("product_description", T.StringType()),
        T.StructField("product_price", T.DoubleType()),
        T.StructField("product_image", T.StringType()),
    ]
)

# Column names of the payments export, as in its header row; every column is text.
PAYMENT_EXPORT_COLUMNS = [
    "Record_ID",
    "Covered_Recipient_Type",
    "Physician_Profile_ID",
    "Recipient_City",
    "Recipient_State",
    "Physician_Specialty",
    "Applicable_Manufacturer_or_Applicable_GPO_Making_Payment_Name",
    "Total_Amount_of_Payment_USDollars",
    "Date_of_Payment",
    "Form_of_Payment_or_Transfer_of_Value",
    "Nature_of_Payment_or_Transfer_of_Value",
    "Program_Year",
]
PAYMENT_RECORDS = T.StructType([T.StructField(c, T.StringType()) for c in PAYMENT_EXPORT_COLUMNS])

MOVIE_RATINGS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.IntegerType()),
        T.StructField("rated_at", T.LongType()),
    ]
)

MOVIE_TITLES = T.StructType(
    [T.StructField("line_no", T.LongType()), T.StructField("raw", T.BinaryType())]
)

NUMBERED_LINES = T.StructType(
    [T.StructField("line_no", T.LongType()), T.StructField("value", T.StringType())]
)
HERO_LINKS = NUMBERED_LINES
HERO_NAMES = NUMBERED_LINES

STATION_READINGS = T.StructType(
    [
        T.StructField("station", T.StringType()),
        T.StructField("obs_date", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("reading", T.IntegerType()),
        T.StructField("m_flag", T.StringType()),
        T.StructField("q_flag", T.StringType()),
        T.StructField("s_flag", T.StringType()),
        T.StructField("obs_time", T.StringType()),
    ]
)

LOG_LINES = T.StructType(
    [T.StructField("received_at", T.TimestampType()), T.StructField("value", T.StringType())]
)

TEXT_FILES = T.StructType(
    [T.StructField("path", T.StringType()), T.StructField("text", T.StringType())]
)

PEOPLE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("num_friends", T.IntegerType()),
    ]
)

TABLES = {
    "shop_orders": SHOP_ORDERS,
    "order_lines": ORDER_LINES,
    "products": PRODUCTS,
    "payment_records": PAYMENT_RECORDS,
    "movie_ratings": MOVIE_RATINGS,
    "movie_titles": MOVIE_TITLES,
    "hero_links": HERO_LINKS,
    "hero_names": HERO_NAMES,
    "station_readings": STATION_READINGS,
    "log_lines": LOG_LINES,
    "text_files": TEXT_FILES,
    "people": PEOPLE,
}
