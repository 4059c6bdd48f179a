"""Token ids of documents, and a compressed store that gives single ones back fast.

The store is a folder with two Parquet tables. ``dictionary`` has one row: a
zstandard dictionary trained on the id arrays of a sample of documents, and its
hash. ``blocks`` has the documents in ascending order of their ids, some
megabytes to a row. Each document is compressed by itself with the shared
dictionary, and the row keeps where each one ends. So one document is read by
finding its block through Parquet's statistics and unpacking a few hundred
bytes. Spark reads and writes both tables, so they work in any store.
"""

from __future__ import annotations

import hashlib
import os
import re
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickgraph.llm.frames import share_package, whole_text

#: Documents from whose ids the dictionary is trained, and the characters taken of each.
SAMPLE_DOCS, SAMPLE_CHARS = 2000, 20_000
DICTIONARY_BYTES = 64 * 1024
#: A block is closed once it has so many bytes.
BLOCK_BYTES = 4 << 20

BLOCKS = """part int, before long, total long, first_doc long, last_doc long, docs array<long>, counts array<long>,
            ends array<long>, data binary, dictionary string"""


class Encoder:
    """Token ids of whole texts as little-endian unsigned 32-bit integers.

    Tokenizers cut a text where a blank follows a word, so the stretches between
    such places can be encoded apart and remembered. Most words are then looked
    up instead of encoded again.
    """

    #: Stretches in one generation of the memory, about 50 MB.
    MOST = 200_000

    _cut = re.compile(r"(?<=\S)(?=[ \n\t\r])")

    def __init__(self, tokenizer: str) -> None:
        # A task has one core; threads would only wait for each other.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer)
        #: Ids by stretch. A key leaves out the space the stretch begins with;
        #: one that starts with a return stands for exactly what follows.
        self._known: dict[str, bytes] = {}
        #: The generation before. Words still in use move on to the new one.
        self._old: dict[str, bytes] = {}

    def _learn(self, keys: set[str]) -> None:
        """Encode stretches; marks at the end of a word are encoded apart from it."""
        known = self._known
        words = {}
        for key in keys:
            if key in self._old:
                known[key] = self._old[key]
                continue
            word = key.rstrip(".,;:!?|")
            words[key] = (word, "\r" + key[len(word) :]) if word and word[-1].isalpha() else (key, "\r")
        new = [part for part in {part for pair in words.values() for part in pair} if part not in known]
        texts = [part[1:] if part[:1] == "\r" else part if part[:1] == "\n" else " " + part for part in new]
        for part, encoding in zip(new, self._tokenizer.encode_batch_fast(texts, add_special_tokens=False), strict=True):
            known[part] = struct.pack(f"<{len(encoding.ids)}I", *encoding.ids)
        for key, (word, marks) in words.items():
            known[key] = known[word] + known[marks]

    def _keys(self, text: str) -> list[str]:
        if " ".join(text.split()) == text.replace("\n", " "):
            # Words between single spaces and newlines: a plain split is several times faster.
            return ("\r" + text.replace("\n", " \n")).split(" ")
        return ["\r" + piece for piece in self._cut.split(text)]

    def __call__(self, texts: Iterable[str]) -> Iterator[bytes]:
        for text in texts:
            if len(self._known) > self.MOST:
                self._old, self._known = self._known, {}
            known = self._known
            keys = self._keys(text)
            ids = list(map(known.get, keys))
            if None in ids:
                self._learn({key for key, found in zip(keys, ids, strict=True) if found is None})
                ids = [known[key] if found is None else found for key, found in zip(keys, ids, strict=True)]
            yield b"".join(ids)


@lru_cache(maxsize=2)
def encoder(tokenizer: str) -> Encoder:
    """The encoder of this process; later tasks find the words of earlier ones."""
    return Encoder(tokenizer)


def load_tokenizer(path: str) -> str:
    """A tokenizer file's text. It travels with the job, so executors need no copy."""
    return Path(path).read_text(encoding="utf-8")


def _train(samples: list[bytes]) -> bytes:
    """A shared dictionary; from too few samples, simply their bytes."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES]


def _dictionary(data: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(data) if data else None


def write_token_store(
    docs: DataFrame, path: str, tokenizer: str, end_id: int | None = None, doc_id: str = "doc_id", text: str = "text"
) -> None:
    """Encode every document and write the store to the new folder ``path``.

    ``tokenizer`` is the text of a tokenizers file. ``end_id`` is put after each
    document. A missing text has no ids of its own. Documents without an id
    come first; repeated rows are stored as often as they occur. Other columns
    are left out. An empty table gives a store without blocks.
    """
    spark = docs.sparkSession
    share_package(spark)
    docs = docs.select(F.col(doc_id).cast("long").alias("doc"), whole_text(text).alias("text"))
    end = b"" if end_id is None else np.array([end_id], "<u4").tobytes()

    chosen = docs.select("doc").orderBy(F.xxhash64("doc"), "doc").limit(SAMPLE_DOCS).collect()
    sample = docs.where(F.col("doc").isin([row.doc for row in chosen if row.doc is not None]))
    sample = sample.select(F.substring("text", 1, SAMPLE_CHARS).alias("text"))

    def sample_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"ids": list(encoder(tokenizer)(batch["text"]))})

    dictionary = _train([bytes(row.ids) for row in sample.mapInPandas(sample_ids, "ids binary").limit(SAMPLE_DOCS).collect()])
    name = hashlib.sha256(dictionary).hexdigest()

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pack = zstandard.ZstdCompressor(dict_data=_dictionary(dictionary)).compress
        before, ids, counts, ends, data = 0, [], [], [], bytearray()

        def close() -> pd.DataFrame:
            row = (TaskContext.get().partitionId(), before, sum(counts), ids[0], ids[-1], ids, counts, ends, bytes(data), name)
            return pd.DataFrame([row], columns=[part.split()[0] for part in BLOCKS.split(",")])

        for batch in batches:
            for doc, encoded in zip(batch["doc"].astype(object), encoder(tokenizer)(batch["text"]), strict=True):
                data += pack(encoded + end)
                ids.append(None if pd.isna(doc) else int(doc))
                counts.append(len(encoded + end) // 4)
                ends.append(len(data))
                if len(data) >= BLOCK_BYTES:
                    yield close()
                    before += sum(counts)
                    ids, counts, ends, data = [], [], [], bytearray()
        if ids:
            yield close()

    spark.createDataFrame([(name, dictionary)], "name string, data binary").coalesce(1).write.parquet(f"{path}/dictionary")
    docs.repartitionByRange("doc").sortWithinPartitions("doc").mapInPandas(blocks, BLOCKS).write.parquet(f"{path}/blocks")


def read_token_store(spark: SparkSession, path: str, only: int | None = None) -> DataFrame:
    """The documents of a store: doc_id, start, n_tokens and ids.

    ``start`` counts the ids of all documents before, ``ids`` are little-endian
    unsigned 32-bit integers. With ``only``, just that document is unpacked.
    """
    share_package(spark)
    name, dictionary = spark.read.parquet(f"{path}/dictionary").first()
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    # Two numbers a block give one row for each task that wrote blocks: few enough to send everywhere.
    parts = blocks.groupBy("part").agg(F.max(F.col("before") + F.col("total")).alias("n"))
    starts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start"))
    if only is not None:
        blocks = blocks.where((F.col("first_doc") <= only) & (F.col("last_doc") >= only))

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        read = zstandard.ZstdDecompressor(dict_data=_dictionary(dictionary)).decompress
        for batch in batches:
            for block in batch.itertuples():
                if block.dictionary != name:
                    raise ValueError(f"a block needs the dictionary {block.dictionary}")
                frame = pd.DataFrame({"doc_id": pd.array(block.docs, "Int64"), "n_tokens": block.counts})
                frame["start"] = block.part_start + block.before + frame["n_tokens"].cumsum() - frame["n_tokens"]
                spans = list(zip([0, *block.ends[:-1]], block.ends, strict=True))
                if only is not None:
                    wanted = (frame["doc_id"] == only).fillna(False).to_numpy(bool)
                    frame, spans = frame[wanted], [span for span, take in zip(spans, wanted, strict=True) if take]
                for at in range(0, len(frame), 1000):
                    part = frame.iloc[at : at + 1000]
                    yield part.assign(ids=[read(block.data[a:b]) for a, b in spans[at : at + 1000]])

    joined = blocks.join(F.broadcast(starts), "part")
    return joined.mapInPandas(unpack, "doc_id long, start long, n_tokens long, ids binary")
