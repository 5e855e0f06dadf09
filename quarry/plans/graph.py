"""Degree analysis of a social graph given as raw adjacency lines.

A line is a node id followed by neighbour ids separated by white space; a
node may head several lines, whose degrees add up, and a repeated neighbour
counts again. Names come from raw ``id "name"`` lines. Degrees are summed
with map-side partial aggregation, so a famous node heading many lines does
not concentrate rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import field, jvm_split, strict_long
from quarry.session import fresh_path

WHITESPACE = r"\s+"
# Steps of the ranking between two looks at its precision.
STEPS = 5


def parse_adjacency(links: DataFrame) -> DataFrame:
    """(line_no, node_id, neighbours) per line whose first piece is an integer."""
    parts = links.select("line_no", "value", jvm_split("value", WHITESPACE).alias("parts"))
    return parts.select(
        "line_no", "value",
        strict_long(field(F.col("parts"), 0)).alias("node_id"),
        (F.size("parts") - 1).alias("neighbours"),
    ).where(F.col("node_id").isNotNull())


def node_degrees(links: DataFrame) -> DataFrame:
    """Degree of every node heading at least one line."""
    return parse_adjacency(links).groupBy("node_id").agg(F.sum("neighbours").cast("bigint").alias("degree"))


_DEGREES_CTE = """WITH p AS (
  SELECT line_no, value, regexp_split_to_array(regexp_replace(value, '\\s+$', ''), '\\s+') AS parts FROM hero_links),
d AS (SELECT CAST(parts[1] AS BIGINT) AS node_id, CAST(SUM(len(parts) - 1) AS BIGINT) AS degree
      FROM p WHERE regexp_full_match(parts[1], '[+-]?[0-9]+') GROUP BY 1)
"""
_NAMES_CTE = """, q AS (
  SELECT line_no, string_split(regexp_replace(value, '"+$', ''), '"') AS parts FROM hero_names),
n AS (SELECT CAST(trim(parts[1]) AS BIGINT) AS node_id, arg_max(parts[2], line_no) AS name
      FROM q WHERE len(parts) >= 2 AND regexp_full_match(trim(parts[1]), '[+-]?[0-9]+') GROUP BY 1)
"""

NODE_DEGREES_SQL = _DEGREES_CTE + "SELECT node_id, degree FROM d"


def node_names(names: DataFrame) -> DataFrame:
    """(node_id, name) from ``id "name"`` lines; the latest line of an id wins."""
    parts = names.select("line_no", jvm_split("value", '"').alias("parts"))
    parsed = parts.where(F.size("parts") >= 2).select(
        "line_no",
        strict_long(F.trim(field(F.col("parts"), 0))).alias("node_id"),
        field(F.col("parts"), 1).alias("name"),
    ).where(F.col("node_id").isNotNull())
    return parsed.groupBy("node_id").agg(F.max_by("name", "line_no").alias("name"))


NODE_NAMES_SQL = "WITH x AS (SELECT 1)" + _NAMES_CTE + "SELECT node_id, name FROM n"


def named_degrees(links: DataFrame, names: DataFrame) -> DataFrame:
    """Degree of every node with its name (null when it has none)."""
    return node_degrees(links).join(node_names(names), "node_id", "left").select("node_id", "name", "degree")


NAMED_DEGREES_SQL = _DEGREES_CTE + _NAMES_CTE + "SELECT d.node_id, n.name, d.degree FROM d LEFT JOIN n ON d.node_id = n.node_id"


def most_connected_named(links: DataFrame, names: DataFrame) -> DataFrame:
    """The named node with the highest degree; ties to the smallest id."""
    named = node_degrees(links).join(node_names(names), "node_id", "inner")
    return named.orderBy(F.col("degree").desc(), F.col("node_id").asc()).limit(1).select("node_id", "name", "degree")


MOST_CONNECTED_NAMED_SQL = _DEGREES_CTE + _NAMES_CTE + """SELECT d.node_id, n.name, d.degree
FROM d JOIN n ON d.node_id = n.node_id ORDER BY d.degree DESC, d.node_id LIMIT 1"""


def _top_node(links: DataFrame) -> DataFrame:
    """One row: the node with the largest degree, ties to the largest id."""
    d = node_degrees(links)
    return d.agg(F.max(F.struct("degree", "node_id")).alias("top")).select(
        F.col("top.node_id").alias("node_id"), F.col("top.degree").alias("degree")
    ).where(F.col("node_id").isNotNull())


def most_connected(links: DataFrame, names: DataFrame) -> DataFrame:
    """The node with the highest degree (ties to the largest id), named if it has a name."""
    top = _top_node(links)
    return top.join(node_names(names), "node_id", "left").select("node_id", "name", "degree")


MOST_CONNECTED_SQL = _DEGREES_CTE + _NAMES_CTE + """SELECT t.node_id, n.name, t.degree
FROM (SELECT * FROM d ORDER BY degree DESC, node_id DESC LIMIT 1) t LEFT JOIN n ON t.node_id = n.node_id"""


def hero_lines_for_top_node(links: DataFrame) -> DataFrame:
    """Every adjacency line headed by the most connected node."""
    top = _top_node(links).select("node_id")
    # ``top`` is a global aggregate: exactly one row, so broadcasting it is bounded.
    lines = parse_adjacency(links).join(F.broadcast(top), "node_id", "left_semi")
    return lines.select("line_no", "value")


HERO_LINES_FOR_TOP_NODE_SQL = _DEGREES_CTE + """SELECT line_no, value FROM p
WHERE regexp_full_match(parts[1], '[+-]?[0-9]+')
  AND CAST(parts[1] AS BIGINT) = (SELECT node_id FROM d ORDER BY degree DESC, node_id DESC LIMIT 1)"""


def hero_degree_histogram(links: DataFrame) -> DataFrame:
    """Number of nodes per degree."""
    return node_degrees(links).groupBy("degree").agg(F.count(F.lit(1)).alias("nodes"))


HERO_DEGREE_HISTOGRAM_SQL = _DEGREES_CTE + "SELECT degree, CAST(COUNT(*) AS BIGINT) AS nodes FROM d GROUP BY degree"


def hero_separation(links: DataFrame, names: DataFrame, start: int | None = None) -> DataFrame:
    """(node_id, name, hops): the fewest links from ``start``, by default the most connected node, to every node.

    Links hold in both directions; ``hops`` is null for a node that no links lead to. The search goes level by
    level. A node's neighbours are at most one level away from it, so a new level is compared with the last two
    only. Each level is written to the shared folder, which keeps plans short however long the way is.
    """
    spark = links.sparkSession
    # The first piece is among the pieces, so a node without neighbours is linked with itself.
    pairs = _node_pairs(links).distinct()
    path = fresh_path(spark, "separation")
    pairs.union(pairs.select("b", "a")).distinct().write.parquet(f"{path}/links")
    both = spark.read.parquet(f"{path}/links")
    nodes = both.select(F.col("a").alias("node_id")).distinct()
    level = _top_node(links).select("node_id") if start is None else nodes.where(F.col("node_id") == start)
    hops, before = 0, None
    while True:
        level.write.parquet(f"{path}/levels/hops={hops}")
        level = spark.read.schema("node_id long").parquet(f"{path}/levels/hops={hops}")
        if level.isEmpty():
            break
        known = level if before is None else level.union(before)
        reached = both.join(level, F.col("a") == F.col("node_id"), "left_semi").select(F.col("b").alias("node_id")).distinct()
        before, level, hops = level, reached.join(known, "node_id", "left_anti"), hops + 1
    found = spark.read.schema("node_id long, hops int").parquet(f"{path}/levels")
    return nodes.join(found, "node_id", "left").join(node_names(names), "node_id", "left").select("node_id", "name", "hops")


def _node_pairs(links: DataFrame) -> DataFrame:
    """(a, b) for every piece of every line, the first included, so that each node is in at least one pair."""
    ids = F.transform(jvm_split("value", WHITESPACE), strict_long)
    # Inside the outer function the pieces are a value: a line is split once, and not again for each of its pieces.
    pairs = F.transform(F.array(ids), lambda of_line: F.transform(
        of_line, lambda b: F.struct(F.get(of_line, 0).alias("a"), b.alias("b"))))
    return links.select(F.inline(F.flatten(pairs))).where("a is not null and b is not null")


def _both_ways(pairs: DataFrame) -> DataFrame:
    """Links between different nodes, once in each direction for every time they are named."""
    links = pairs.where("a <> b")
    return links.union(links.select("b", "a"))


def _all_nodes(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")).alias("node_id")).distinct()


def hero_rank(links: DataFrame, names: DataFrame, damping: float = 0.85, tolerance: float = 5e-5) -> DataFrame:
    """(node_id, name, rank): importance of every node, handed on along its links in proportion to their weight.

    Every node gets the same small share of its own, and ``damping`` times what linked nodes give it. The ranks are
    the fixed point of that rule, which is applied until the last change proves every rank to be within ``tolerance`` of
    its value. Nodes without links all have one rank, which follows directly. Links and ranks are kept in the shared
    folder, and each step sums a node's gifts within every task before they are sent, so a popular node is not one
    task's work.
    """
    spark = links.sparkSession
    path = fresh_path(spark, "rank")
    pairs = _node_pairs(links)
    nodes = _all_nodes(pairs)
    _both_ways(pairs).groupBy("a", "b").agg(F.count("*").alias("weight")).write.parquet(f"{path}/links")
    weights = spark.read.parquet(f"{path}/links")
    weights.groupBy(F.col("a").alias("node_id")).agg(F.sum("weight").alias("total")).write.parquet(f"{path}/totals")
    totals = spark.read.parquet(f"{path}/totals")
    n, (linked, whole) = nodes.count(), totals.agg(F.count("*"), F.sum("total")).first()
    own = (1 - damping) / ((n - damping * (n - linked)) or 1)
    given = weights.join(totals, F.col("a") == F.col("node_id")).select("a", "b", (F.col("weight") / F.col("total")).alias("share"))

    def stepped(ranks: DataFrame) -> DataFrame:
        got = F.sum(F.col("share") * F.col("rank")) * damping + own
        return given.join(ranks, F.col("a") == F.col("node_id")).groupBy(F.col("b").alias("node_id")).agg(got.alias("rank"))

    # Without damping a node's rank would be its part of all weights.
    ranks = totals.select("node_id", (F.col("total") / F.lit(float(whole or 1)) * (1 - (n - linked) * own)).alias("rank"))
    step = 0
    while linked:
        # Some steps at a time, so that plans stay short and few jobs are needed.
        for _ in range(STEPS):
            before, ranks = ranks, stepped(ranks)
        step += STEPS
        changed = ranks.join(before.withColumnRenamed("rank", "before"), "node_id").join(totals, "node_id")
        changed.write.parquet(f"{path}/ranks/step={step}")
        ranks = spark.read.parquet(f"{path}/ranks/step={step}")
        # In this norm the rule shrinks errors by ``damping`` at least, so the last change bounds what is left.
        change, most, scale = ranks.agg(F.sqrt(F.sum((F.col("rank") - F.col("before")) ** 2 / F.col("total"))),
                                        F.max(F.sqrt("total") / F.col("rank")), F.sum("rank")).first()
        ranks = ranks.select("node_id", "rank")
        if change * damping / (1 - damping) * most <= tolerance:
            ranks = ranks.withColumn("rank", F.col("rank") * ((1 - (n - linked) * own) / scale))
            break
    return nodes.join(ranks, "node_id", "left").join(node_names(names), "node_id", "left").select(
        "node_id", "name", F.coalesce("rank", F.lit(own)).alias("rank"))


def hero_triangles(links: DataFrame, names: DataFrame) -> DataFrame:
    """(node_id, name, neighbours, triangles, clustering): how many of a node's neighbours are linked with each other.

    Every link is directed from the node with fewer neighbours to the one with more. A node then points at few others
    even if it is linked with very many (at most the square root of twice the number of links), so no list
    grows with a popular node. A triangle is found once: at the link between its two lower nodes, whose lists both
    hold the third.
    """
    spark = links.sparkSession
    path = fresh_path(spark, "triangles")
    # Lines are cut into pairs once; all else reads the different pairs.
    _node_pairs(links).distinct().write.parquet(f"{path}/pairs")
    pairs = spark.read.parquet(f"{path}/pairs")
    _both_ways(pairs).distinct().write.parquet(f"{path}/links")
    both = spark.read.parquet(f"{path}/links")
    degrees = both.groupBy(F.col("a").alias("node_id")).agg(F.count("*").alias("neighbours"))
    of = lambda end: degrees.select(F.col("node_id").alias(end), F.col("neighbours").alias(f"{end}_neighbours"))
    upward = both.join(of("a"), "a").join(of("b"), "b").where("(a_neighbours, a) < (b_neighbours, b)")
    upward.groupBy("a").agg(F.collect_list("b").alias("above")).write.parquet(f"{path}/above")
    above = spark.read.parquet(f"{path}/above")
    sides = above.select("a", "above", F.explode("above").alias("b"))
    third = sides.join(above.select(F.col("a").alias("b"), F.col("above").alias("b_above")), "b").select(
        "a", "b", F.array_intersect("above", "b_above").alias("third")).where(F.size("third") > 0)
    # The two lower nodes count the link's triangles, each third node its own.
    corners = F.concat(F.array(*(F.struct(F.col(c).alias("node_id"), F.size("third").alias("n")) for c in ("a", "b"))),
                       F.transform("third", lambda c: F.struct(c.alias("node_id"), F.lit(1).alias("n"))))
    counts = third.select(F.inline(corners)).groupBy("node_id").agg(F.sum("n").alias("triangles"))
    joined = _all_nodes(pairs).join(degrees, "node_id", "left").join(counts, "node_id", "left").join(node_names(names), "node_id", "left")
    filled = joined.select("node_id", "name", F.coalesce("neighbours", F.lit(0)).alias("neighbours"),
                           F.coalesce("triangles", F.lit(0)).alias("triangles"))
    among = F.col("neighbours") * (F.col("neighbours") - 1) / 2
    return filled.withColumn("clustering", F.when(F.col("neighbours") > 1, F.col("triangles") / among))


HERO_TRIANGLES_SQL = r"""WITH p AS (
  SELECT regexp_split_to_array(regexp_replace(value, '\s+$', ''), '\s+') AS parts FROM hero_links),
e AS (SELECT TRY_CAST(parts[1] AS BIGINT) AS a, TRY_CAST(unnest(parts) AS BIGINT) AS b FROM p),
v AS (SELECT a AS node_id FROM e WHERE a IS NOT NULL UNION SELECT b FROM e WHERE a IS NOT NULL AND b IS NOT NULL),
u AS (SELECT a, b FROM e WHERE a <> b UNION SELECT b, a FROM e WHERE a <> b),
k AS (SELECT a AS node_id, COUNT(*) AS neighbours FROM u GROUP BY 1),
t AS (SELECT x.a AS node_id, COUNT(*) AS triangles
      FROM u x JOIN u y ON x.a = y.a AND x.b < y.b JOIN u z ON z.a = x.b AND z.b = y.b GROUP BY 1)
""" + _NAMES_CTE + """SELECT v.node_id, n.name, COALESCE(neighbours, 0) AS neighbours, COALESCE(triangles, 0) AS triangles,
  CASE WHEN neighbours > 1 THEN COALESCE(triangles, 0) / (neighbours * (neighbours - 1) / 2) END AS clustering
FROM v LEFT JOIN k USING (node_id) LEFT JOIN t USING (node_id) LEFT JOIN n USING (node_id)"""
