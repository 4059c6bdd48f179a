"""Ready-made corpus jobs over a data folder, each taking (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickgraph.llm import credentials, decontamination, hard_negatives, hosts, licenses, lines, near_duplicates, near_vectors, packing, quality, repeats, search, tokens
from clickgraph.session import fresh_path
from clickgraph.sources.tables import read_table


def _sha256(text: Column) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds credentials: counts by kind, spans and a digest of the known shapes."""
    found = credentials.find_secrets(read_table(spark, data_dir, "documents"), ["doc_id"])
    known = F.filter("secrets", lambda x: x["kind"] != "random")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind, *_ in credentials.SHAPES]
    return found.select("doc_id", *counts, _sha256(listed(known)).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document once lines shared by three or more are dropped."""
    kept = lines.drop_shared_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "line_dedup.n_lines", "line_dedup.n_dropped", _sha256(F.col("text")).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's measurements, failed rules and verdict."""
    judged = quality.judge(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select(
        "doc_id",
        *[f"ledger.{m}" for m in measures],
        (~quality.passes("base")).alias("base_failed"),
        quality.passes("v1").alias("kept"),
        "ledger.failed",
    )


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence each document is a copy of, and the licences its lines state."""
    found = licenses.scan_licenses(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "license", "license_notices", "license_digest")


def token_store(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write every document's token ids to a compressed store; return what the store gives back."""
    tokenizer = tokens.load_tokenizer(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    path = fresh_path(spark, "token-store")
    tokens.write_token_store(read_table(spark, data_dir, "documents"), path, tokenizer, end_id=0)
    return tokens.read_token_store(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The place of every document, or piece of a long one, in sequences of 4096 tokens."""
    packed = pack_sequences(read_table(spark, data_dir, "documents"), tokenizer_dir)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def pack_sequences(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents for a model that reads 4096 tokens and knows 1 as the end of a text."""
    tokenizer = tokens.load_tokenizer(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return packing.pack_documents(docs, tokenizer, capacity=4096, end_id=1)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with a shingle similarity of 0.85 or more, and the one to keep."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"), percent=85)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, also an edited one."""
    return decontamination.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


#: Addresses that are allowed or blocked whatever links to them.
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may be used, by rules on its address or by its host's links."""
    return hosts.judge_pages(read_table(spark, data_dir, "pages"), URL_RULES)


def repeated_string_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without any 400 bytes that also stand elsewhere."""
    left = repeats.drop_repeats(read_table(spark, data_dir, "documents"), length=400, keep_first=False)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def hard_negative_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hundredth vector and its five best positives, the five hardest negatives of each.

    Every seventh vector is first given the next label, as a share of wrongly labelled rows.
    """
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding", "label")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.hard_negatives(vectors.withColumn("label", label), is_anchor=F.col("vec_id") % 100 == 0)


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that answer each benchmark item best."""
    return search.search_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), k=20)


def near_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of vectors with a cosine of 0.9 or more, and the one to keep."""
    return near_vectors.near_vectors(read_table(spark, data_dir, "embeddings"), cosine=0.9)
