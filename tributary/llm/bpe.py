"""Encode texts with a byte-pair-encoding vocabulary and decode them again.

Every distinct word of the corpus is encoded once; documents get the ids by
their words' positions.  This gives what encoding whole texts gives for
vocabularies that never join text across white space.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tributary.llm.wordblocks import BLOCK_BYTES, bucket_order, bucket_rows, pack, per_block, split_blocks, unpack, unpack_words

# Words whose ids are written out at a time, so that a block never expands as a whole.
CHUNK_WORDS = 500_000


def _read(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def _encode_words(vocabulary: str):
    """Ids for the words of each bucket; a task sees every word of its buckets and encodes each once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(vocabulary)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        known: dict[bytes, np.ndarray] = {}
        for batch in batches:
            for block, bucket, packed in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                words = unpack_words(packed)
                new = [w for w in words if w not in known]
                for at in range(0, len(new), 10_000):
                    part = new[at : at + 10_000]
                    encoded = tokenizer.encode_batch_fast([w.decode("utf-8", "replace") for w in part], add_special_tokens=False)
                    known.update((w, np.array(e.ids, np.uint32)) for w, e in zip(part, encoded, strict=True))
                ids = [known[w] for w in words]
                lengths = np.fromiter(map(len, ids), np.uint32, len(ids))
                rows = [pa.array([block], pa.int64()), pa.array([bucket], pa.int32()), pa.array([pack(lengths)]), pa.array([pack(np.concatenate(ids))])]
                yield pa.RecordBatch.from_arrays(rows, names=["block", "bucket", "lengths", "tokens"])

    return run


def _piece_table(pieces: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The text of each id and whether there is one."""
    return np.array([p or "" for p in pieces], dtype=object), np.array([p is not None for p in pieces], bool)


def _joined_pieces(ids: pa.Array, pieces: tuple[np.ndarray, np.ndarray]) -> pa.Array:
    """The text of each row's ids: their pieces joined by spaces, unknown ids left out."""
    table, known = pieces
    texts = []
    for value in ids:
        if value.is_valid:
            numbers = np.frombuffer(value.as_buffer(), "<u4")
            numbers = numbers[numbers < len(table)]
            texts.append(" ".join(table[numbers[known[numbers]]]))
        else:
            texts.append(None)
    return pa.array(texts, pa.string())


def _place_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put each word's ids at its positions in the documents of a block."""
    for batch in batches:
        for row in range(batch.num_rows):
            ids, sizes = batch.column(0)[row].values, batch.column(1)[row].values.to_numpy()
            positions, order = unpack(batch.column(2)[row].as_py()), bucket_order(batch.column(3)[row].as_py())
            answers = batch.column(4)[row].as_py() or []
            lengths, starts = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64)
            tokens = np.concatenate([unpack(a["tokens"]) for a in answers]) if answers else np.empty(0, np.uint32)
            if answers:
                lengths[order] = in_order = np.concatenate([unpack(a["lengths"]) for a in answers]).astype(np.int64)
                starts[order] = np.cumsum(in_order) - in_order
            ends = np.cumsum(sizes, dtype=np.int64)
            first = 0
            while first < len(sizes):
                before = ends[first - 1] if first else 0
                last = max(first + 1, int(np.searchsorted(ends, before + CHUNK_WORDS, "right")))
                words = positions[before : ends[last - 1]]
                each = lengths[words]
                after = np.cumsum(each)
                total = int(after[-1]) if len(after) else 0
                placed = tokens[np.repeat(starts[words] - (after - each), each) + np.arange(total)]
                cuts = np.concatenate([[0], after])[np.concatenate([[0], ends[first:last] - before])]
                data = pa.Array.from_buffers(pa.binary(), last - first, [None, pa.py_buffer((cuts * 4).astype(np.int32)), pa.py_buffer(placed.astype("<u4"))])
                yield pa.RecordBatch.from_arrays([ids.slice(first, last - first), pa.array(np.diff(cuts)), data], names=["id", "n_tokens", "ids"])
                first = last


def encode(
    df: DataFrame, vocabulary: str, text: str = "text", doc_id: str = "doc_id", decoded: bool = False, decoded_digest: bool = False,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Encode every whole text: the id column, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit numbers).

    ``vocabulary`` is the path of a tokenizer file (JSON) that the driver can
    read; no special tokens are added, nothing is truncated or padded.  A null
    text is an empty one and has no ids.  Repeated rows each come back.
    ``decoded`` adds what ``decode`` gives, made in the same tasks, and
    ``decoded_digest`` only its SHA-256, as ``decoded_sha256``.
    ``block_bytes`` of text are held by a task at a time.
    """
    blocks = split_blocks(df, doc_id, text, block_bytes=block_bytes)
    n_buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    words = bucket_rows(blocks).select("block", "bucket", "words").repartition(n_buckets, "bucket")
    answers = words.mapInArrow(_encode_words(_read(vocabulary)), "block bigint, bucket int, lengths binary, tokens binary")
    joined = blocks.join(per_block(answers, ["lengths", "tokens"], "answers"), "block", "left")
    id_type = df.schema[doc_id].dataType.simpleString()
    pieces = _piece_table(pieces_of(vocabulary) if decoded or decoded_digest else [])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for placed in _place_ids(batches):
            if decoded_digest:
                # A text at a time: texts are several times as long as their ids.
                texts = (_joined_pieces(placed.column(2).slice(i, 1), pieces)[0] for i in range(placed.num_rows))
                placed = placed.append_column("decoded_sha256", pa.array([sha256(t.as_buffer()).hexdigest() for t in texts], pa.string()))
            yield placed.append_column("decoded", _joined_pieces(placed.column(2), pieces)) if decoded else placed

    schema = f"id {id_type}, n_tokens bigint, ids binary" + ", decoded_sha256 string" * decoded_digest + ", decoded string" * decoded
    placed = joined.select("ids", "sizes", "positions", "buckets", "answers").mapInArrow(place, schema)
    return placed.withColumnRenamed("id", doc_id)


def pieces_of(vocabulary: str) -> list[str | None]:
    """The piece of each id of a tokenizer file."""
    file = json.loads(_read(vocabulary))
    named = dict(file["model"]["vocab"]) | {t["content"]: t["id"] for t in file.get("added_tokens", [])}
    pieces: list[str | None] = [None] * (max(named.values(), default=-1) + 1)
    for piece, number in named.items():
        pieces[number] = piece
    return pieces


def decode(df: DataFrame, vocabulary: str, ids: str = "ids") -> DataFrame:
    """Add ``decoded``: the pieces of each row's ids, joined by spaces, special tokens included.

    Ids and pieces are joined in the tasks against the vocabulary's table,
    whose size the file fixes.  Unknown ids are left out; null ids give null.
    For vocabularies without a decoder of their own, whose words end in a mark.
    """
    pieces = _piece_table(pieces_of(vocabulary))
    kept = [c for c in df.columns if c != "decoded"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # A few rows at a time: decoded texts are several times as long as their ids.
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                yield pa.RecordBatch.from_arrays([*part.columns[1:], _joined_pieces(part.column(0), pieces)], names=[*kept, "decoded"])

    schema = ", ".join(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in kept)
    return df.select(df[ids].alias("\0ids"), *kept).mapInArrow(run, f"{schema}, decoded string")
