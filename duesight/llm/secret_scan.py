"""Secret scans over every version of every text, each content scanned once.

The ledger is a folder of three tables. ``paths`` records which content (by its
SHA-256) each path held in each delivery. ``scanned`` lists the contents each
version of the rules has seen. ``findings`` holds what was found in them. A new
delivery scans only contents that the current rules have not seen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RULES_VERSION = 1

#: Kind of secret and its pattern, in the order in which equal starts are listed.
RULES = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
SHORTEST_VALUE = 6

_SPAN = "array<struct<start:bigint,rank:int,end:bigint>>"
LEDGER = {
    "paths": "path bigint, blob string, delivery string",
    "scanned": "blob string, rules int",
    "findings": f"blob string, rules int, spans {_SPAN}",
}


def _spans(text: Column, rank: int, pattern: str) -> Column:
    """Code-point spans of a pattern's matches, leftmost first, without overlaps.

    The functions that extract matches give no positions. Each match is the first
    occurrence of its string after the previous match, since the pattern would
    have matched at any earlier one.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    start = F.struct(F.lit(1).cast("int").alias("next"), F.array().cast(_SPAN).alias("spans"))

    def add(state: Column, match: Column) -> Column:
        return F.transform(F.array(F.position(match, text, state["next"])), lambda at: F.struct(
            (at + F.length(match)).cast("int").alias("next"),
            F.concat(state["spans"], F.array(F.struct(
                (at - 1).cast("bigint").alias("start"),
                # A value that is too short uses up its text but isn't a finding.
                (F.when(F.length(F.regexp_extract(match, pattern, 2)) < SHORTEST_VALUE, -1).otherwise(rank)
                 if rank == 0 else F.lit(rank)).cast("int").alias("rank"),
                (at - 1 + F.length(match)).cast("bigint").alias("end")))).alias("spans")))[0]

    return F.filter(F.aggregate(found, start, add, lambda s: s["spans"]), lambda s: s["rank"] >= 0)


def find_secrets(text: Column) -> Column:
    """All findings of a text by start, then kind, as structs of start, rank and end."""
    return F.array_sort(F.concat(*(_spans(text, k, p) for k, p in enumerate(RULES.values()))))


def _table(docs: DataFrame, ledger: str, name: str) -> DataFrame:
    return docs.sparkSession.read.schema(LEDGER[name]).parquet(f"{ledger}/{name}")


def open_ledger(spark, ledger: str) -> None:
    """Create the empty tables of a ledger, or leave existing ones as they are."""
    for name, schema in LEDGER.items():
        spark.createDataFrame([], schema).write.mode("append").parquet(f"{ledger}/{name}")


def scan_delivery(docs: DataFrame, ledger: str, delivery: str, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """Record a delivery in the ledger, scan its unseen contents and report all paths.

    Returns one row per row of ``docs``: ``path`` (the id), ``blob`` and ``spans``
    (empty without findings). A null text counts as empty. Equal texts are
    scanned once. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    paths = docs.select(F.col(id_column).cast("bigint").alias("path"), F.sha2(text, 256).alias("blob"), F.lit(delivery).alias("delivery"))
    paths.write.mode("append").parquet(f"{ledger}/paths")
    seen = _table(docs, ledger, "scanned").where(F.col("rules") == RULES_VERSION)
    blobs = docs.select(F.sha2(text, 256).alias("blob"), text.alias("content")).groupBy("blob").agg(F.first("content").alias("content"))
    found = blobs.join(seen, "blob", "left_anti").select("blob", F.lit(RULES_VERSION).alias("rules"), find_secrets(F.col("content")).alias("spans"))
    found.write.mode("append").parquet(f"{ledger}/findings")
    # Findings are written first: a job that fails between the two scans again, and
    # the repeated findings are equal.
    now = _table(docs, ledger, "findings").where(F.col("rules") == RULES_VERSION)
    now.select("blob", "rules").join(seen, "blob", "left_anti").distinct().write.mode("append").parquet(f"{ledger}/scanned")
    hits = now.where(F.size("spans") > 0).groupBy("blob").agg(F.first("spans").alias("spans"))
    current = _table(docs, ledger, "paths").where(F.col("delivery") == delivery)
    # Findings grow with the texts, so they are joined by merging and never pass through the driver.
    return current.join(hits.hint("merge"), "blob", "left").select("path", "blob", F.coalesce("spans", F.array().cast(_SPAN)).alias("spans"))


def redacted(docs: DataFrame, found: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with every finding's text replaced by ``[SECRET]``.

    ``found`` is what :func:`scan_delivery` returned for the same rows. Overlapping
    findings are replaced as one. Findings belong to an id and its content, so
    repeated and missing ids are redacted rightly, too.
    """
    hits = found.where(F.size("spans") > 0).groupBy("path", "blob").agg(F.first("spans").alias("spans")).alias("f")
    text = F.col(f"d.{text_column}")
    start = F.struct(F.lit(0).cast("bigint").alias("next"), F.lit("").alias("text"))
    cut = F.aggregate("f.spans", start, lambda s, x: F.struct(
        F.greatest(s["next"], x["end"]).alias("next"),
        F.when(x["start"] < s["next"], s["text"]).otherwise(F.concat(
            s["text"], F.substring(text, (s["next"] + 1).cast("int"), (x["start"] - s["next"]).cast("int")), F.lit("[SECRET]"))).alias("text")),
        lambda s: F.concat(s["text"], F.substring(text, (s["next"] + 1).cast("int"), F.length(text))))
    same = F.col(f"d.{id_column}").cast("bigint").eqNullSafe(F.col("f.path")) & (F.sha2(F.coalesce(text, F.lit("")), 256) == F.col("f.blob"))
    joined = docs.alias("d").join(hits.hint("merge"), same, "left")
    return joined.select(*(F.when(F.col("f.spans").isNull(), text).otherwise(cut).alias(c) if c == text_column else F.col(f"d.`{c}`") for c in docs.columns))
