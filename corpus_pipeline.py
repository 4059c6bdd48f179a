"""From raw documents to packed training sequences, stage by stage.

Every stage reads the table the stage before it wrote, so a failed run loses
one stage at most. Each takes (spark, docs, data_dir).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickgraph.llm import decontamination, lines, near_duplicates, quality
from clickgraph.llm.queries import pack_sequences
from clickgraph.sources.tables import read_table, stored


# Each stage keeps the columns of documents, whatever further ones there are and what they are
# called. Missing and empty texts are documents without words, texts of any length are taken
# whole, and empty tables give empty tables.


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules; missing and empty texts don't. Repeated rows are judged alike."""
    return quality.judge(docs).where(quality.passes()).select(*[F.col(f"`{name}`") for name in docs.columns])


def drop_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that many of them share. A missing text comes back empty; repeated rows get equal texts."""
    kept = lines.drop_shared_lines(docs).drop("line_dedup")
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else kept


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, and one row of those that repeat an id.

    Rows without an id and texts without words are nobody's duplicates and stay.
    """
    groups = near_duplicates.near_duplicates(docs)
    others = stored(groups.where("NOT kept").select(F.col("doc_id").alias("copy")), "copies")
    kept = docs.join(others, docs["doc_id"] == others["copy"], "left_anti")
    repeated = stored(docs.groupBy(F.col("doc_id").alias("id")).count().where("count > 1 AND id IS NOT NULL").select("id"), "repeated-ids")
    if not repeated.head(1):
        return kept
    # Of rows that repeat an id, the one with the first text stays.
    row = F.struct(*[F.col(f"`{name}`") for name in docs.columns])
    again = kept.join(repeated, kept["doc_id"] == repeated["id"], "left_semi").groupBy("doc_id").agg(F.min_by(row, F.struct("text", F.xxhash64(row))).alias("row"))
    return kept.join(repeated, kept["doc_id"] == repeated["id"], "left_anti").union(again.select("row.*"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return decontamination.drop_leaks(docs, read_table(spark, data_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document and their place in the training sequences."""
    return pack_sequences(docs)


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
