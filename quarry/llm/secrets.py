"""Credentials in texts: secrets that stand alone, and weak parts that only mean something together.

A cloud access identifier, a bare 40-character key and a service address are each common in harmless text.
Found within one stretch of text they are a working login. So strong findings are reported by themselves,
and the weak kinds only when an interval join finds their complement in the same scope.

All of it is DataFrame functions: the regular expressions run in the JVM, positions come from the lengths of
the matches and of the text between them.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.common import saved

# Kinds that are reported wherever they occur, in the order in which spans at one place are listed.
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
STRONG = {"assign": ASSIGN, "access": "AKIA[A-Z0-9]{14,}", "hex": "[0-9a-f]{16,}"}
ASSIGNED_LENGTH = 12
# Kinds that are reported only beside their complement.
WEAK = {
    "account": r"""(?i)(?:user(?:name)?|login|client_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}""",
    "key": r"(?<![A-Za-z0-9/+])[A-Za-z0-9/+]{40}(?![A-Za-z0-9/+=])",
    "endpoint": r"""[a-z][a-z0-9+:]{1,20}://[^\s"'<>]+""",
}
KINDS = [*STRONG, *WEAK]
# What each kind stands for in a login.
PARTS = {"assign": "secret", "key": "secret", "access": "identifier", "account": "identifier", "endpoint": "endpoint"}


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """One struct per match, in order: its place in the list, the text before it since the last match, its length."""
    fits = (lambda m: F.length(F.regexp_extract(m, pattern, 2)) >= ASSIGNED_LENGTH) if kind == "assign" else (
        lambda m: F.lit(True))
    pairs = F.zip_with(
        F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda gap, m: F.when(m.isNotNull(), F.struct(
            F.length(gap).cast("long").alias("gap"), F.length(m).cast("long").alias("len"), fits(m).alias("fits"))))
    listed = F.transform(F.filter(pairs, lambda x: x.isNotNull()), lambda x, i: F.struct(
        F.lit(kind).alias("kind"), i.alias("i"), x["gap"].alias("gap"), x["len"].alias("len"), x["fits"].alias("fits")))
    none = F.array().cast("array<struct<kind:string,i:int,gap:bigint,len:bigint,fits:boolean>>")
    return F.when(text.rlike(pattern), listed).otherwise(none)


def _candidates(docs: DataFrame) -> DataFrame:
    """(row, doc_id, kind, start, end) of every match; ``kind`` is null where a match is too short or a row has none."""
    text = F.coalesce(F.col("text"), F.lit(""))
    strong = F.concat(*(_matches(text, k, p) for k, p in STRONG.items()))
    weak = F.concat(*(_matches(text, k, p) for k, p in WEAK.items()))
    # Every login has an identifier and a secret, so texts without one of them are not searched for weak kinds.
    holds = lambda part: reduce(or_, (text.rlike(p) for k, p in (STRONG | WEAK).items() if PARTS.get(k) == part))
    promising = holds("identifier") & holds("secret")
    found = F.when(promising, F.concat(strong, weak)).otherwise(strong)
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", found.alias("found"))
    rows = numbered.select("row", "doc_id", F.explode_outer("found").alias("m"))
    until = Window.partitionBy("row", "m.kind").orderBy("m.i")
    end = F.sum(F.col("m.gap") + F.col("m.len")).over(until)
    return rows.select("row", "doc_id", F.when(F.col("m.fits"), F.col("m.kind")).alias("kind"),
                       (end - F.col("m.len")).alias("start"), end.alias("end"))


def _linked(parts: DataFrame, scope: int) -> DataFrame:
    """The weak candidates with a complement: an identifier or a secret needs the other within ``scope`` characters,
    an endpoint needs both. An interval join on blocks of ``scope`` characters: a match lies in every block from its
    start to its end, and a weak one also looks into the block before and the one after. Matches do not overlap within
    a kind, so each block of a candidate meets a bounded number of partners."""
    role = F.create_map(*(F.lit(x) for pair in PARTS.items() for x in pair))[F.col("kind")]
    sided = parts.withColumn("role", role).where("role is not null")
    first, last = F.floor(F.col("start") / scope), F.floor(F.col("end") / scope)
    weak = sided.where(F.col("kind").isin(*WEAK)).withColumn("block", F.explode(F.sequence(first - 1, last + 1)))
    other = sided.where("role <> 'endpoint'").select(
        "row", F.explode(F.sequence(first, last)).alias("block"), F.col("role").alias("other"), F.col("start").alias("at"), F.col("end").alias("until"))
    near = weak.join(other, ["row", "block"]).where(
        (F.col("other") != F.col("role")) & (F.col("at") <= F.col("end") + scope) & (F.col("start") <= F.col("until") + scope))
    met = near.groupBy("row", "doc_id", "kind", "role", "start", "end").agg(F.count_distinct("other").alias("met"))
    return met.where("met >= if(role = 'endpoint', 2, 1)").select("row", "doc_id", "kind", "start", "end")


def credential_spans(docs: DataFrame, scope: int = 400) -> DataFrame:
    """(doc_id, spans) for every row of ``docs`` (doc_id, text; other columns are ignored).

    ``spans`` lists (kind, start, end) by start and then kind, in code points with the end exclusive. The kinds
    in ``STRONG`` are always reported, those in ``WEAK`` only beside their complement within ``scope``
    characters. A null or empty text has no spans, repeated rows give repeated results, a null doc_id is kept,
    and an empty table gives an empty result.
    """
    parts = saved(_candidates(docs))
    # Every row keeps a line, so that one without reported spans is in the result too.
    strong = parts.withColumn("kind", F.when(F.col("kind").isin(*STRONG), F.col("kind")))
    order = F.array_position(F.array(*(F.lit(k) for k in KINDS)), F.col("kind"))
    span = F.when(F.col("kind").isNotNull(), F.struct("start", order.alias("order"), "end", "kind"))
    return (strong.unionByName(_linked(parts, scope))
            .groupBy("row", "doc_id").agg(F.array_sort(F.collect_list(span)).alias("found"))
            .select("doc_id", F.transform("found", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"),
                                                                     s["end"].alias("end"))).alias("spans")))


def spans_as_text(spans: Column) -> Column:
    """``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
