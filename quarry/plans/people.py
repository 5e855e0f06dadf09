"""People of a social network: range filters through SQL over a registered view."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.numbers import mean_half_up


def people_in_age_range(people: DataFrame, lo: int = 13, hi: int = 19, view: str = "people") -> DataFrame:
    """People with ``lo <= age <= hi``; a null age never qualifies.

    The input is registered as a temporary view and answered with one
    parameterized SQL statement.
    """
    people.createOrReplaceTempView(view)
    return people.sparkSession.sql(
        f"SELECT id, name, age, num_friends FROM {view} WHERE age BETWEEN :lo AND :hi",
        args={"lo": lo, "hi": hi},
    )


PEOPLE_IN_AGE_RANGE_SQL = "SELECT id, name, age, num_friends FROM people WHERE age BETWEEN 13 AND 19"


def friends_by_age(people: DataFrame) -> DataFrame:
    """Per age: number of people and their mean number of friends (rounded half up to 2 places).

    People without an age are left out; rows by age.
    """
    aged = people.where(F.col("age").isNotNull())
    return aged.groupBy("age").agg(
        F.count(F.lit(1)).alias("people"),
        mean_half_up(F.sum("num_friends"), F.count(F.lit(1))).alias("avg_friends"),
    ).orderBy("age")


# Half-up rounding of an exact mean: floor((200 * total + n) / (2 * n)) / 100 for non-negative totals.
FRIENDS_BY_AGE_SQL = """SELECT age, CAST(COUNT(*) AS BIGINT) AS people,
  CAST(FLOOR((200 * SUM(num_friends) + COUNT(*)) / (2 * COUNT(*))) AS DOUBLE) / 100 AS avg_friends
FROM people WHERE age IS NOT NULL GROUP BY age ORDER BY age"""
