"""Removal of lines that many documents share, such as menus and legal notes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickgraph.llm.frames import BLANKS, ascii_lower, free_name, whole_text
from clickgraph.sources.tables import stored


def line_key(line: Column) -> Column:
    """A line as it is compared: blanks at both ends gone, A-Z lower-cased."""
    return ascii_lower(F.btrim(line, F.lit(BLANKS)))


def drop_shared_lines(
    docs: DataFrame, min_docs: int = 3, min_chars: int = 20, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` documents hold.

    Lines are compared by :func:`line_key`; shorter ones than ``min_chars``
    code points stay. A shared line survives in the document with the largest
    id that holds it, everywhere it stands there. The text column is replaced,
    and a struct ``line_dedup`` (n_lines, n_dropped) is added.

    A missing or empty text is one empty line, and comes back empty. A row
    without an id counts as a document that sorts below all others. Rows that
    repeat an id and text count as further documents and get equal results.
    Other columns stay as they are.

    The lines' hashes are stored, so that texts are compared once. Each document
    then sends one hash for each different line, counted before and after the
    shuffle, so a line found everywhere stays cheap. The frequent hashes are
    stored too, which lets the join that follows split a frequent one.
    """
    dropped_at, all_lines = free_name(docs, "line_dedup_at"), free_name(docs, "line_dedup_lines")
    body = whole_text(text)
    lines = F.split(body, "\n", -1)
    docs = docs.withColumn("line_dedup", F.struct(F.coalesce(F.col(doc_id), F.lit(-(2**63))).alias("id"), F.xxhash64(body).alias("h")))

    def hashed(line: Column) -> Column:
        # 128 bits from two seeds; null for lines too short to count.
        long_enough = F.length(line) >= min_chars
        key = line_key(line)
        return F.when(
            long_enough & (F.length(key) >= min_chars), F.struct(F.xxhash64(key).alias("a"), F.xxhash64(F.lit(1), key).alias("b"))
        )

    keys = stored(docs.select("line_dedup", F.transform(lines, hashed).alias("keys")), "line-keys")
    frequent = (
        keys.select("line_dedup.id", F.explode(F.array_distinct("keys")).alias("k"))
        .where("k IS NOT NULL")
        .groupBy("k.a", "k.b")
        .agg(F.count("*").alias("n"), F.max("id").alias("keeper"))
        .where(F.col("n") >= min_docs)
        .select("a", "b", "keeper")
    )
    frequent = stored(frequent, "shared-lines")
    placed = keys.select("line_dedup", F.posexplode("keys").alias("at", "k")).where("k IS NOT NULL")
    dropped = (
        placed.select("line_dedup", "at", "k.a", "k.b")
        .join(frequent, ["a", "b"])
        .where(F.col("line_dedup.id") != F.col("keeper"))
        .groupBy("line_dedup")
        .agg(F.array_sort(F.collect_set("at")).alias(dropped_at))
    )
    joined = docs.join(dropped, "line_dedup", "left")
    gone = F.coalesce(F.col(dropped_at), F.array().cast("array<int>"))
    # What stays: the stretches of lines between one dropped line and the next.
    stretches = F.transform(
        F.concat(gone, F.array(F.size(lines))),
        lambda end, i: F.struct(F.when(i == 0, F.lit(0)).otherwise(F.get(gone, i - 1) + 1).alias("from"), end.alias("to")),
    )
    kept = F.flatten(F.transform(stretches, lambda s: F.slice(F.col(all_lines), s["from"] + 1, s["to"] - s["from"])))
    named = [c for c in docs.columns if c not in (text, "line_dedup")]
    return (
        joined.withColumn(all_lines, lines)
        .withColumn(text, F.when(F.size(gone) == 0, body).otherwise(F.array_join(kept, "\n")))
        .withColumn(
            "line_dedup",
            F.struct(F.size(all_lines).cast("long").alias("n_lines"), F.size(gone).cast("long").alias("n_dropped")),
        )
        .select(*[F.col(f"`{c}`") for c in docs.columns if c in named or c == text], "line_dedup")
    )
