"""Application log lines: counts by a hyphen-separated field and plain-text copies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import field, jvm_split

# Lines mentioning any of these words (case-sensitive, anywhere) are counted.
LEVEL_WORDS = ["ERROR", "INFO"]


def log_field(value: Column | str, index: int = 4) -> Column:
    """Piece ``index`` of a line split at every hyphen, untrimmed; null when missing."""
    return field(jvm_split(value, "-"), index)


def mentions_any(value: Column | str, words: list[str]) -> Column:
    col = F.col(value) if isinstance(value, str) else value
    cond = F.lit(False)
    for w in words:
        cond = cond | col.contains(w)
    return cond


def log_level_counts(lines: DataFrame, words: list[str] | None = None, index: int = 4) -> DataFrame:
    """Lines mentioning ERROR or INFO, counted by their fifth hyphen-separated field."""
    kept = lines.where(mentions_any("value", words or LEVEL_WORDS))
    return kept.groupBy(log_field("value", index).alias("field")).agg(F.count(F.lit(1)).alias("count"))


LOG_LEVEL_COUNTS_SQL = """SELECT string_split(regexp_replace(value, '-+$', ''), '-')[5] AS field,
CAST(COUNT(*) AS BIGINT) AS count FROM log_lines
WHERE contains(value, 'ERROR') OR contains(value, 'INFO') GROUP BY 1"""


def _with_fields(lines: DataFrame) -> DataFrame:
    """``lines`` with their fields in ``r``, null where a line lacks the layout TIME - HOST - LEVEL - COMPONENT: MESSAGE."""
    parts = F.split("value", " - ", 4)
    time, rest = F.get(parts, 0), F.get(parts, 3)
    colon = F.locate(": ", rest)
    stamp = F.when(time.rlike(r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3}\z"),
                   F.try_to_timestamp(time, F.lit("yyyy-MM-dd HH:mm:ss,SSS")))
    fits = stamp.isNotNull() & (F.get(parts, 1) != "") & (F.get(parts, 2) != "") & (colon > 1)
    return lines.withColumn("r", F.when(fits, F.struct(
        stamp.alias("logged_at"), F.get(parts, 1).alias("host"), F.get(parts, 2).alias("level"),
        rest.substr(F.lit(1), colon - 1).alias("component"),
        rest.substr(colon + 2, F.length(rest)).alias("message"))))


def log_records(lines: DataFrame, quarantine: str | None = None) -> DataFrame:
    """Typed records of the lines with the usual layout; the others are written unchanged to ``quarantine``, if given."""
    marked = _with_fields(lines)
    if quarantine:
        marked.where("r is null").select(*lines.columns).write.parquet(quarantine)
    return marked.where("r is not null").select("received_at", "r.*")


LOG_RECORDS_SQL = r"""WITH p AS (SELECT received_at, regexp_extract(value,
  '^(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3}) - (.+?) - (.+?) - (.+?): ((?s:.*))$',
  ['t', 'host', 'level', 'component', 'message']) AS m FROM log_lines)
SELECT received_at, strptime(replace(m.t, ',', '.'), '%Y-%m-%d %H:%M:%S.%g') AS logged_at, m.host, m.level, m.component,
  m.message FROM p WHERE m.t <> ''"""


def joined_spans(spans: DataFrame, keys: list[str], gap: str) -> DataFrame:
    """Merge (started_at, ended_at, errors, components) rows of one key that lie at most ``gap`` apart."""
    order = Window.partitionBy(*keys).orderBy("started_at", "ended_at")
    before = F.max("ended_at").over(order.rowsBetween(Window.unboundedPreceding, -1))
    new = F.when(before.isNull() | (F.col("started_at") > before + F.expr(f"interval {gap}")), 1).otherwise(0)
    numbered = spans.withColumn("_new", new).withColumn("_n", F.sum("_new").over(order))
    return numbered.groupBy(*keys, "_n").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("errors").alias("errors"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("components")))).alias("components")).drop("_n")


def error_incidents(records: DataFrame, gap: str = "10 minutes") -> DataFrame:
    """Each host's ERROR records as incidents: a record more than ``gap`` after the one before begins a new one.

    Records are joined within each hour first and the few spans left then across hours, so a busy host is not
    one task's work.
    """
    moments = records.where(F.col("level") == "ERROR").groupBy("host", "logged_at").agg(
        F.count(F.lit(1)).alias("errors"), F.collect_set("component").alias("components"))
    spans = moments.select("host", F.date_trunc("hour", "logged_at").alias("hour"), F.col("logged_at").alias("started_at"),
                           F.col("logged_at").alias("ended_at"), "errors", "components")
    whole = joined_spans(joined_spans(spans, ["host", "hour"], gap).drop("hour"), ["host"], gap)
    return whole.select("host", "started_at", "ended_at", "errors", "components")


ERROR_INCIDENTS_SQL = "WITH r AS (" + LOG_RECORDS_SQL + """),
e AS (SELECT *, lag(logged_at) OVER (PARTITION BY host ORDER BY logged_at) AS before FROM r WHERE level = 'ERROR'),
n AS (SELECT *, SUM(CASE WHEN before IS NULL OR logged_at > before + INTERVAL 10 MINUTE THEN 1 ELSE 0 END)
        OVER (PARTITION BY host ORDER BY logged_at ROWS UNBOUNDED PRECEDING) AS i FROM e)
SELECT host, MIN(logged_at) AS started_at, MAX(logged_at) AS ended_at, CAST(COUNT(*) AS BIGINT) AS errors,
  list_sort(list(DISTINCT component)) AS components FROM n GROUP BY host, i"""
