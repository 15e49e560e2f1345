"""Documents as blocks of word positions with a dictionary per block.

Looking up every word occurrence of a corpus in a table of all distinct words
would shuffle each occurrence.  Instead a block of documents lists its
distinct words once; only these travel to the table and back, dealt to
buckets by hash, and occurrences stay small numbers inside the block.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.llm.common import shared_table

# UTF-8 bytes of text in a block (one document more at most): bounds the memory of a task.
BLOCK_BYTES = 32_000_000


def pack(values: np.ndarray) -> bytes:
    """Whole numbers, compressed plane by plane of their bytes."""
    codec = pa.Codec("zstd", compression_level=9)
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes()
    return bytes([values.itemsize]) + len(planes).to_bytes(8, "little") + codec.compress(planes, asbytes=True)


def unpack(data: bytes) -> np.ndarray:
    """The unsigned numbers that ``pack`` wrote."""
    width, size = data[0], int.from_bytes(data[1:9], "little")
    planes = np.frombuffer(pa.decompress(memoryview(data)[9:], size, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, -1).T).reshape(-1).view(f"<u{width}")


def pack_words(words: list[bytes]) -> bytes:
    """Words without white space, one per line, compressed."""
    joined = b"\n".join(words)
    return len(joined).to_bytes(8, "little") + pa.Codec("zstd", compression_level=9).compress(joined, asbytes=True)


def unpack_words(data: bytes) -> list[bytes]:
    joined = pa.decompress(memoryview(data)[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)
    return joined.split(b"\n")


def bucket_order(buckets: bytes) -> np.ndarray:
    """The dictionary positions of a block in the order in which its buckets list them."""
    return np.argsort(unpack(buckets), kind="stable")


def split_blocks(
    df: DataFrame, doc_id: str, text: str, lower: bool = False, marked: Column | None = None, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Split texts at ASCII white space and write them as blocks of documents.

    One row per block: ``block``; per document ``ids``, ``sizes`` (words) and
    ``marks``; packed ``positions`` of all words in the block's dictionary;
    packed ``buckets`` of the dictionary's words; ``words``, the packed distinct
    words of each bucket, and ``counts``, how often each stands in
    marked documents (packed).  ``lower`` lower-cases A-Z first.  A null text
    has no words.  Smaller blocks take less memory and more room on disk.
    """
    spark = df.sparkSession
    n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    id_type = df.schema[doc_id].dataType.simpleString()
    source = df.select(df[doc_id].alias("id"), (F.lit(False) if marked is None else F.coalesce(marked, F.lit(False))).alias("mark"), df[text].cast("binary").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = count(TaskContext.get().partitionId() << 32)
        ids: list[pa.Array] = []
        sizes, marks, volume = [], [], 0
        index: dict[bytes, int] = defaultdict(count().__next__)
        positions: list[np.ndarray] = []

        def block() -> pa.RecordBatch:
            names = list(index)
            flat = np.concatenate(positions)
            buckets = np.fromiter((crc32(w) % n_buckets for w in names), np.uint32, len(names))
            # Frequent words get small numbers, words of like frequency follow the alphabet: both compress well.
            alphabet = np.array(sorted(range(len(names)), key=names.__getitem__), np.int64)
            often = np.log2(np.bincount(flat, minlength=len(names))[alphabet]).astype(np.int64)
            ranked = alphabet[np.lexsort((buckets[alphabet], -often))]
            names, buckets = [names[i] for i in ranked], buckets[ranked]
            numbers = np.empty(len(names), np.uint32)
            numbers[ranked] = np.arange(len(names), dtype=np.uint32)
            flat = numbers[flat]
            order = np.argsort(buckets, kind="stable")
            counted = np.bincount(flat[np.repeat(marks, sizes).astype(bool)], minlength=len(names)).astype(np.uint32)
            ends = np.searchsorted(buckets[order], np.arange(n_buckets + 1))
            parts = [order[a:b] for a, b in zip(ends, ends[1:], strict=False)]
            columns = [
                pa.array([next(number)], pa.int64()),
                pa.ListArray.from_arrays(pa.array([0, len(sizes)], pa.int32()), pa.concat_arrays(ids)),
                pa.array([sizes], pa.list_(pa.int32())),
                pa.array([marks], pa.list_(pa.bool_())),
                pa.array([pack(flat)]),
                pa.array([pack(buckets)]),
                pa.array([[pack_words([names[i] for i in p]) if len(p) else None for p in parts]], pa.list_(pa.binary())),
                pa.array([[pack(counted[p]) for p in parts]], pa.list_(pa.binary())),
            ]
            return pa.RecordBatch.from_arrays(columns, names=["block", "ids", "sizes", "marks", "positions", "buckets", "words", "counts"])

        for batch in batches:
            texts, start = batch.column(2), 0
            for i, (mark, body) in enumerate(zip(batch.column(1).to_pylist(), texts, strict=True)):
                raw = body.as_py() or b""
                words = (raw.lower() if lower else raw).split()
                positions.append(np.fromiter(map(index.__getitem__, words), np.uint32, len(words)))
                sizes.append(len(words))
                marks.append(mark)
                volume += len(raw)
                if volume >= block_bytes:
                    ids.append(batch.column(0).slice(start, i + 1 - start))
                    yield block()
                    start, ids, sizes, marks, volume, positions = i + 1, [], [], [], 0, []
                    index = defaultdict(count().__next__)
            ids.append(batch.column(0).slice(start))
        if sizes:
            yield block()

    schema = (
        f"block bigint, ids array<{id_type}>, sizes array<int>, marks array<boolean>, positions binary, buckets binary, "
        "words array<binary>, counts array<binary>"
    )
    return shared_table(source.mapInArrow(run, schema), "word-blocks")


def bucket_rows(blocks: DataFrame) -> DataFrame:
    """The dictionaries as rows: block, bucket, words and counts; each distinct word of the corpus has one bucket."""
    rows = blocks.select("block", F.posexplode(F.arrays_zip("words", "counts")).alias("bucket", "entry"))
    return rows.select("block", "bucket", "entry.words", "entry.counts").where("words is not null")


def per_block(answers: DataFrame, columns: list[str], name: str) -> DataFrame:
    """Answers gathered per block as an array ordered by bucket; its size is bounded by the block's dictionary."""
    return answers.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("bucket", *columns))).alias(name))
