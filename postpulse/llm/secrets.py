"""Credentials in texts, told from widely copied examples by who owns them.

Patterns find candidates.  Each candidate's hash is counted over the whole corpus by distinct
repositories and owners: a value that many share is an example from documentation, one that
few have looks live.  Everything here is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.session import stored

# Kinds in the order in which spans at the same place are listed.
KINDS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"(AKIA[A-Z0-9]{16,})",
    "hex": r"([0-9a-f]{24,})",
    # Further candidates: long words of letters and digits that no pattern above names.
    "token": r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])(?=[0-9+/_=-]*+[A-Za-z])([A-Za-z0-9+/_=-]{20,}+)",
}
SHORTEST = 6  # characters of an assigned value
PLAIN = "^([A-Z]?[a-z]{1,15}|[A-Z]{1,15})$"  # an assigned word of prose, as in "her secret: garden walls"


def candidates(docs: DataFrame, repository: str = "source", owner: str = "source") -> DataFrame:
    """Every match: doc_id, copy, kind, start and end in code points, value, repository and owner.

    ``copy`` is a hash of the text, which tells apart different texts under one doc_id.  Equal rows
    have their matches listed once.
    """
    texts = docs.select("doc_id", F.col(repository).alias("repository"), F.col(owner).alias("owner"), "text").filter("text IS NOT NULL")
    matched = texts.withColumns({k: F.regexp_extract_all("text", F.lit(p), F.lit(0)) for k, p in KINDS.items()})
    matched = matched.filter(" OR ".join(f"size({k}) > 0" for k in KINDS))
    found = F.concat(*(_found(F.col("text"), k, p) for k, p in KINDS.items()))
    rows = matched.withColumn("copy", F.xxhash64("text")).select("doc_id", "repository", "owner", "copy", F.inline(found)).filter("match IS NOT NULL").distinct()
    # The text before a match is known by its length; running totals turn lengths into positions.
    before = Window.partitionBy("doc_id", "repository", "owner", "copy", "kind").orderBy("at")
    ends = F.sum(F.col("gap") + F.length("match")).over(before)
    return (
        rows.withColumn("end", ends.cast("int")).withColumn("start", F.col("end") - F.length("match"))
        .withColumn("value", F.when(F.col("kind") == "assign", F.regexp_extract("match", KINDS["assign"], 1)).otherwise(F.col("match")))
        .filter((F.col("kind") != "assign") | (F.length("value") >= SHORTEST))
        .select("doc_id", "copy", "repository", "owner", "kind", "start", "end", "value")
    )


def _found(text: Column, kind: str, pattern: str) -> Column:
    """(kind, at, gap, match) of each match of a pattern, where gap is the text's length since
    the last one; what follows the last match comes with a null match."""
    none = F.array().cast("array<struct<kind:string,at:int,gap:int,match:string>>")
    gaps = F.split(text, pattern, -1)
    return F.when(F.size(kind) > 0, F.zip_with(
        F.transform(gaps, lambda g, i: F.struct(i.alias("at"), F.length(g).alias("gap"))), kind,
        lambda g, m: F.struct(F.lit(kind).alias("kind"), g["at"].alias("at"), g["gap"].alias("gap"), m.alias("match")),
    )).otherwise(none)


def scan(docs: DataFrame, repository: str = "source", owner: str = "source", most: int = 3) -> DataFrame:
    """Candidates with ``live``: true if at most ``most`` repositories and owners have the value.

    A word of prose after a colon is no live value.  Kind ``token`` is reported only where it is live and
    overlaps no other span; the other kinds always are.  Null texts have no candidates; a null
    repository or owner counts as none, so such a value looks live.  Equal rows are reported once, and
    different texts under one doc_id, also a null one, each have their spans.  An empty table has none.
    """
    found = stored(candidates(docs, repository, owner).distinct(), "secret-candidates")
    owned = found.groupBy(F.xxhash64("value").alias("hash")).agg(
        F.countDistinct("repository").alias("repositories"), F.countDistinct("owner").alias("owners")
    )
    judged = found.withColumn("hash", F.xxhash64("value")).join(owned, "hash").withColumn(
        "live", (F.col("repositories") <= most) & (F.col("owners") <= most) & ~((F.col("kind") == "assign") & F.col("value").rlike(PLAIN))
    )
    named = F.col("kind") != "token"
    order = Window.partitionBy("doc_id", "copy").orderBy("start", "end")
    covered = F.coalesce(F.max(F.when(named, F.col("end"))).over(order.rowsBetween(Window.unboundedPreceding, 0)), F.lit(-1))
    follows = F.coalesce(F.min(F.when(named, F.col("start"))).over(order.rowsBetween(0, Window.unboundedFollowing)), F.lit(2**31 - 1))
    alone = (covered <= F.col("start")) & (follows >= F.col("end"))
    return (
        judged.withColumn("alone", alone).filter(named | (F.col("alone") & F.col("live")))
        .select("doc_id", "copy", "kind", "start", "end", "value", "repositories", "owners", "live").distinct()
    )


def redact(docs: DataFrame, mark: str = "[SECRET]", **options) -> DataFrame:
    """``docs`` with ``mark`` in place of each live-looking value that was found; no row is dropped.

    The same characters elsewhere in a text stay.
    """
    span = F.struct((F.col("end") - F.length("value")).alias("start"), "end")
    live = scan(docs, **options).filter("live").groupBy("doc_id", "copy").agg(F.array_sort(F.collect_set(span)).alias("spans"))

    whole, spans = F.col("docs.text"), F.col("secrets.spans")

    def masked(done: Column, span: Column) -> Column:
        """The text up to the end of a span; one that overlaps the span before adds no second mark."""
        text = F.concat(done["text"], F.substr(whole, done["at"] + 1, span["start"] - done["at"]), F.lit(mark))
        text = F.when(span["start"] >= done["at"], text).otherwise(done["text"])
        return F.struct(text.alias("text"), F.greatest(done["at"], span["end"]).alias("at"))

    def finished(done: Column) -> Column:
        return F.concat(done["text"], F.substr(whole, done["at"] + 1, F.length(whole)))

    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    text = F.when(spans.isNull(), whole).otherwise(F.aggregate(spans, start, masked, finished)).alias("text")
    same = F.col("docs.doc_id").eqNullSafe(F.col("secrets.doc_id")) & (F.xxhash64("docs.text") == F.col("secrets.copy"))
    joined = docs.alias("docs").join(live.alias("secrets"), same, "left")
    return joined.select(*(text if c == "text" else F.col(f"docs.`{c}`") for c in docs.columns))
