"""Align the tokens of two tokenizers and count which ids stand for the same text.

Both tokenizers cut a text into stretches of bytes.  Where both end a token,
a group ends; tokens that share a group are linked.  How many documents hold
a pair of ids linked is counted over the whole corpus:

1. Documents become blocks whose distinct words are encoded and aligned once.
   Each block lists its distinct pairs with the number of its documents.
2. The distinct pairs of a bucket get a minimal perfect hash function, under
   which every bundle of blocks adds its lists into one dense vector of
   counts; the vectors are summed as a tree.
3. The blocks look their pairs up (keys are stored and checked), align their
   words again and sum what they found.

A bucket holds the pairs of some first ids, so its size is bounded by the two
vocabularies, whatever the corpus.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Iterator
from hashlib import sha256
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.bytelevel import byte_of_character, piece_bytes
from tributary.llm.common import shared_table
from tributary.llm.perfecthash import PerfectHash
from tributary.llm.wordblocks import pack, per_block, unpack

# Both tokenizers start a new token at a blank between two words and treat "blank, word" alike in any text.
WORD_GAP = re.compile(r"(?<=\S) (?=\S)")
# UTF-8 bytes of text in a block (one document more at most).
BLOCK_BYTES = 8_000_000
# Pairs that a bucket may hold at most.
BUCKET_PAIRS = 1 << 25
# Lists or vectors brought together in one step of a tree.
FAN = 64


class Tokenizers:
    """Both tokenizers with the bytes of their tokens; made once per task."""

    def __init__(self, first: str, second: bytes) -> None:
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import sentencepiece
        from tokenizers import Tokenizer

        self.first, self.second = Tokenizer.from_str(first), sentencepiece.SentencePieceProcessor(model_proto=second)
        self.first.encode_special_tokens = True
        self.first.no_truncation()
        self.first.no_padding()
        file, table = json.loads(first), byte_of_character()
        self.first_bytes = [b""] * self.first.get_vocab_size()
        for piece, number in file["model"]["vocab"].items():
            self.first_bytes[number] = piece_bytes(piece, table)
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        splitter = file.get("pre_tokenizer") or {}
        if any("▁" in p.lstrip("▁") for p in pieces) or splitter.get("type") != "ByteLevel" or not splitter.get("use_regex", True):
            raise ValueError("tokenizers that join text across the blank between two words can't be aligned word by word")
        self.second_bytes = [
            bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else p.replace("▁", " ").encode() for p in pieces
        ]
        self.lengths = tuple(np.fromiter(map(len, t), np.int64, len(t)) for t in (self.first_bytes, self.second_bytes))

    def _ids(self, text: str) -> tuple[list[int], list[int]] | None:
        """The ids of a text with a blank before it; None if either tokenizer alters it."""
        first, second = self.first.encode(" " + text, add_special_tokens=False).ids, self.second.encode(text)
        raw = b" " + text.encode()
        same = b"".join(map(self.first_bytes.__getitem__, first)) == raw == b"".join(map(self.second_bytes.__getitem__, second))
        return (first, second) if same else None

    def encode(self, words: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For either tokenizer the ids of all words, each with a blank before it, and how many each word has.

        Words that one of them alters have none.  Many words are encoded as one text.
        """
        parts: list[list[np.ndarray]] = [[], [], [], []]

        def add(part: list[str]) -> None:
            ids = self._ids(" ".join(part)) if len(part) > 1 and all(w and not w[0].isspace() and not w[-1].isspace() for w in part) else None
            if ids is None and len(part) > 1:
                add(part[: len(part) // 2])
                add(part[len(part) // 2 :])
                return
            ids = ids or self._ids(part[0]) or ([], [])
            word_ends = np.cumsum([len(w.encode()) + 1 for w in part])
            for side in (0, 1):
                tokens = np.array(ids[side], np.uint32)
                before = np.searchsorted(np.cumsum(self.lengths[side][tokens]), word_ends, "right")
                parts[side] += [tokens]
                parts[side + 2] += [np.diff(before, prepend=0)]

        for at in range(0, len(words), 4096):
            add(words[at : at + 4096])
        return [(np.concatenate(parts[side] or [np.empty(0, np.uint32)]), np.concatenate(parts[side + 2] or [np.empty(0, np.int64)])) for side in (0, 1)]


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[: len(values)]]


class Words:
    """The aligned tokens of a block's distinct words."""

    def __init__(self, first: np.ndarray, first_sizes: np.ndarray, second: np.ndarray, second_sizes: np.ndarray, lengths: tuple[np.ndarray, np.ndarray]) -> None:
        """Token ids of all words in a row, the number of tokens of each word, and the byte lengths of all ids."""
        self.ids, self.sizes = (first, second), (first_sizes, second_sizes)
        ends = [np.cumsum(lengths[side][self.ids[side]], dtype=np.int64) for side in (0, 1)]
        shared = np.intersect1d(*ends, assume_unique=True)
        self.groups = [np.searchsorted(shared, e).astype(np.int32) for e in ends]
        # The word that a group lies in is the first one to end there or later.
        word_ends = np.append(0, ends[0])[np.cumsum(first_sizes)]
        word_of_group = np.searchsorted(word_ends, shared).astype(np.int32)
        del ends
        self.n_groups = np.bincount(word_of_group, minlength=len(first_sizes))
        # Repeated ids of a group count once here, with their number as weight.
        distinct = []
        for side in (0, 1):
            keys, weights = np.unique(self.groups[side].astype(np.uint64) << np.uint64(32) | self.ids[side], return_counts=True)
            distinct += [(keys >> np.uint64(32)).astype(np.int32), (keys & np.uint64(0xFFFFFFFF)).astype(np.uint32), weights.astype(np.int32)]
            del keys, weights
        group, a, weight, others, b, other_weight = distinct
        start = np.searchsorted(others, group).astype(np.int32)
        each = np.searchsorted(others, group, "right").astype(np.int32) - start
        which = np.repeat(np.arange(len(group), dtype=np.int32), each)
        partner = np.arange(len(which)) + (start - (np.cumsum(each) - each))[which]
        self.word = word_of_group[group[which]]
        self.weight = weight[which].astype(np.int64) * other_weight[partner]
        pairs = a[which].astype(np.uint64) << np.uint64(32) | b[partner]
        del distinct, group, a, weight, others, b, other_weight, start, each, which, partner
        self.pairs, pair = np.unique(pairs, return_inverse=True)
        self.pair = pair.astype(np.int32)

    def per_word(self, values: np.ndarray | int = 1) -> np.ndarray:
        """The sum of ``values`` (one per distinct pair) over the links of each word."""
        out = np.zeros(len(self.sizes[0]), np.int64)
        np.add.at(out, self.word, self.weight * (values if isinstance(values, int) else values[self.pair]))
        return out

    def texts(self, labels: list[bytes], n_ids: tuple[int, int]) -> list[bytes]:
        """Each word's groups as text: ids of both sides, each group closed by a semicolon (see ``_labels``)."""
        codes = np.empty(sum(map(len, self.ids)), np.int64)
        for side, other, offset in ((0, 1, 0), (1, 0, 2 * n_ids[0])):
            group = self.groups[side]
            last = np.append(group[1:] != group[:-1], True)[: len(group)]
            # Before a token stand those before it on its side and the other side's of earlier groups (or of its own).
            place = np.arange(len(group)) + np.searchsorted(self.groups[other], group, "left" if side == 0 else "right")
            codes[place] = offset + self.ids[side] + np.where(last, n_ids[side], 0)
        ends = np.cumsum(self.sizes[0] + self.sizes[1]).tolist()
        return [b"".join(map(labels.__getitem__, codes[a:b].tolist())) for a, b in zip([0, *ends], ends, strict=False)]


def _labels(n_ids: tuple[int, int]) -> list[bytes]:
    """Ids as text, followed by what stands behind them inside and at the end of a group's side."""
    return [b"%d%s" % (i, mark) for side, end in ((0, b"|"), (1, b";")) for mark in (b",", end) for i in range(n_ids[side])]


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums over consecutive stretches of the given sizes, 0 for empty ones."""
    total = np.concatenate([[0], np.cumsum(values)])
    ends = np.cumsum(sizes)
    return total[ends] - total[ends - sizes]


def _in_buckets(pairs: np.ndarray, n_buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs dealt by their first id: the order by bucket, the buckets that have pairs and where each begins in it."""
    buckets = (pairs >> np.uint64(32)) % np.uint64(n_buckets)
    order = np.argsort(buckets, kind="stable")
    present, starts = np.unique(buckets[order], return_index=True)
    return order, present.astype(np.int64), starts


_BLOCK = (
    "block bigint, ids array<{id_type}>, n_a array<bigint>, n_b array<bigint>, n_groups array<bigint>, n_links array<bigint>, groups array<string>, "
    "sizes binary, positions binary, first binary, first_sizes binary, second binary, second_sizes binary, "
    "pairs array<struct<bucket int, keys binary, counts binary>>"
)
_WORDS = ["first", "first_sizes", "second", "second_sizes"]


def _block_maker(first: str, second: bytes, n_buckets: int, schema: pa.Schema):
    def block(number: int, ids: pa.Array, texts: list[np.ndarray], words: list[str], tools: Tokenizers, labels: list[bytes]) -> pa.RecordBatch:
        flat, sizes = zip(*tools.encode(words), strict=True)
        n_ids = len(tools.first_bytes), len(tools.second_bytes)
        aligned = Words(flat[0], sizes[0], flat[1], sizes[1], tools.lengths)
        altered = sizes[0] == 0
        kept = [t[:0] if altered[t].any() else t for t in texts]
        n_words = np.fromiter(map(len, kept), np.int64, len(kept))
        positions = np.concatenate(kept).astype(np.int64)
        facts = [_sums(x[positions], n_words) for x in (sizes[0], sizes[1], aligned.n_groups, aligned.per_word())]
        names = aligned.texts(labels, n_ids)
        groups = [sha256(b"".join(map(names.__getitem__, t.tolist()))[:-1]).hexdigest() if len(t) else "" for t in kept]
        # Documents per pair: distinct words of each document first, then the distinct pairs of those.
        in_docs = _distinct(np.repeat(np.arange(len(kept)), n_words) * len(words) + positions)
        document, word = in_docs // max(1, len(words)), in_docs % max(1, len(words))
        order = np.argsort(aligned.word, kind="stable")
        links = np.bincount(aligned.word, minlength=len(words))
        begin = np.cumsum(links) - links
        each = links[word]
        at = order[np.arange(each.sum()) + np.repeat(begin[word] - (np.cumsum(each) - each), each)]
        held = _distinct(np.repeat(document, each) * max(1, len(aligned.pairs)) + aligned.pair[at]) % max(1, len(aligned.pairs))
        counts = np.bincount(held, minlength=len(aligned.pairs)).astype(np.uint32)
        order, buckets, starts = _in_buckets(aligned.pairs, n_buckets)
        lists = [
            {"bucket": int(b), "keys": pack(aligned.pairs[order[s:e]]), "counts": pack(counts[order[s:e]])}
            for b, s, e in zip(buckets, starts, [*starts[1:], len(order)], strict=False)
        ]
        row = [*facts, groups, *map(pack, [n_words.astype(np.uint32), positions.astype(np.uint32), flat[0], sizes[0].astype(np.uint32), flat[1], sizes[1].astype(np.uint32)]), lists]
        columns = [pa.array([number]), pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids)]
        return pa.RecordBatch.from_arrays(columns + [pa.array([x], schema.field(i + 2).type) for i, x in enumerate(row)], names=schema.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools = Tokenizers(first, second)
        labels, number = _labels((len(tools.first_bytes), len(tools.second_bytes))), count(TaskContext.get().partitionId() << 32)
        ids, texts, volume = [], [], 0
        index: dict[str, int] = defaultdict(count().__next__)
        for batch in batches:
            start = 0
            for i, value in enumerate(batch.column(1)):
                raw = value.as_py() or b""
                body = raw.decode("utf-8", "replace")
                texts.append(np.fromiter(map(index.__getitem__, WORD_GAP.split(body)), np.uint32) if body else np.empty(0, np.uint32))
                volume += len(raw)
                if volume >= BLOCK_BYTES:
                    ids.append(batch.column(0).slice(start, i + 1 - start))
                    yield block(next(number), pa.concat_arrays(ids), texts, list(index), tools, labels)
                    start, ids, texts, volume, index = i + 1, [], [], 0, defaultdict(count().__next__)
            ids.append(batch.column(0).slice(start))
        if texts:
            yield block(next(number), pa.concat_arrays(ids), texts, list(index), tools, labels)

    return run


def _unite(group: pa.Table) -> pa.Table:
    """All distinct keys of a bucket's lists."""
    keys = np.unique(np.concatenate([unpack(k) for k in group["keys"].to_pylist()]))
    return pa.table({"bucket": group["bucket"][:1], "part": group["part"][:1], "keys": [pack(keys)]})


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A perfect hash function for each bucket, with the keys in its order."""
    for batch in batches:
        for i in range(batch.num_rows):
            keys = unpack(batch.column(1)[i].as_py())
            numbered = PerfectHash.build(keys)
            placed = np.empty_like(keys)
            placed[numbered.index(keys)] = keys
            columns = [batch.column(0).slice(i, 1), pa.array([numbered.sizes], pa.list_(pa.int64())), pa.array([pack(numbered.bits)]), pa.array([pack(placed)])]
            yield pa.RecordBatch.from_arrays(columns, names=["bucket", "sizes", "bits", "keys"])


def _hash_of(table: pa.Table) -> PerfectHash:
    return PerfectHash(table["sizes"][0].as_py(), unpack(table["bits"][0].as_py()))


def _add_up(lists: pa.Table, table: pa.Table) -> pa.Table:
    """One dense vector of counts, indexed by hash, for a bundle of lists."""
    if not lists.num_rows:
        return pa.table({"bucket": lists["bucket"], "part": lists["part"], "totals": pa.array([], pa.binary())})
    hashed, total = _hash_of(table), np.zeros(len(unpack(table["keys"][0].as_py())), np.uint64)
    for keys, counts in zip(lists["keys"].to_pylist(), lists["counts"].to_pylist(), strict=True):
        total[hashed.index(unpack(keys))] += unpack(counts)
    return pa.table({"bucket": lists["bucket"][:1], "part": lists["part"][:1], "totals": [pack(total)]})


def _sum_vectors(group: pa.Table) -> pa.Table:
    total = np.sum([unpack(t) for t in group["totals"].to_pylist()], axis=0, dtype=np.uint64)
    return pa.table({"bucket": group["bucket"][:1], "part": group["part"][:1], "totals": [pack(total)]})


def _look_up(lists: pa.Table, table: pa.Table) -> pa.Table:
    """For each list its pairs' counts, doubled, and one more where the count is the highest of the first id."""
    if not lists.num_rows:
        return pa.table({"block": lists["block"], "bucket": lists["bucket"], "found": pa.array([], pa.binary())})
    hashed, stored, totals = _hash_of(table), unpack(table["keys"][0].as_py()), unpack(table["totals"][0].as_py())
    firsts, which = np.unique(stored >> np.uint64(32), return_inverse=True)
    highest = np.zeros(len(firsts), np.uint64)
    np.maximum.at(highest, which, totals)
    answers = totals * np.uint64(2) + (totals == highest[which])
    found = []
    for packed in lists["keys"].to_pylist():
        keys = unpack(packed)
        at = hashed.index(keys)
        found.append(pack(np.where(stored[at] == keys, answers[at], np.uint64(0))))
    return pa.table({"block": lists["block"], "bucket": lists["bucket"], "found": found})


def _bundled(df: DataFrame, parts: int, by: str) -> DataFrame:
    return df.withColumn("part", F.pmod(F.xxhash64(by), F.lit(parts)).cast("int"))


def _tree(df: DataFrame, parts: int, join, schema: str) -> DataFrame:
    """Bring the rows of each bucket together, at most about FAN at a time."""
    while True:
        df = df.groupBy("bucket", "part").applyInArrow(join, schema)
        if parts == 1:
            return df
        parts = -(-parts // FAN)
        df = _bundled(df, parts, "part")


def align(df: DataFrame, first: str, second: str, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Align every text's tokens and count over the corpus how many documents hold each pair of ids linked.

    ``first`` is the path of a byte-level tokenizer file (JSON), ``second``
    that of a SentencePiece model; the driver must be able to read both.  The
    first gets a blank before the text, as the second adds one.  Columns: the
    id; n_a and n_b (tokens); n_groups; n_links; n_best (links whose count is
    the highest of their first id, ties included); count_sum (over links);
    groups_sha256 of the groups as ``a1,a2|b1;a3|b2,b3``.

    Texts that are null or empty, or that a tokenizer doesn't give back as
    they are, have no tokens: zeros and an empty digest.  Repeated rows each
    count and come back.
    """
    with open(first, encoding="utf-8") as file:
        first_file = file.read()
    with open(second, "rb") as file:
        second_file = file.read()
    tools = Tokenizers(first_file, second_file)
    lengths = tools.lengths
    n_buckets = -(-len(tools.first_bytes) * len(tools.second_bytes) // BUCKET_PAIRS)

    from pyspark.sql import types as T
    from pyspark.sql.pandas.types import to_arrow_schema

    schema = _BLOCK.format(id_type=df.schema[doc_id].dataType.simpleString())
    run = _block_maker(first_file, second_file, n_buckets, to_arrow_schema(T.StructType.fromDDL(schema)))
    blocks = shared_table(df.select(df[doc_id].alias("id"), df[text].cast("binary").alias("text")).mapInArrow(run, schema), "aligned-blocks")
    parts = max(1, -(-blocks.count() // FAN))
    lists = _bundled(blocks.select("block", F.explode("pairs").alias("list")), parts, "block").select("block", "part", "list.*")

    keys = _tree(lists.select("bucket", "part", "keys"), parts, _unite, "bucket int, part int, keys binary")
    hashes = shared_table(keys.select("bucket", "keys").mapInArrow(_hashed, "bucket int, sizes array<bigint>, bits binary, keys binary"), "pair-hashes")

    def for_each_part(table: DataFrame) -> DataFrame:
        return table.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))

    together = ("bucket", "part")
    vectors = lists.groupBy(*together).cogroup(for_each_part(hashes).groupBy(*together)).applyInArrow(_add_up, "bucket int, part int, totals binary")
    if parts > 1:
        parts_left = -(-parts // FAN)
        vectors = _tree(_bundled(vectors, parts_left, "part"), parts_left, _sum_vectors, "bucket int, part int, totals binary")
    tables = shared_table(hashes.join(vectors.select("bucket", "totals"), "bucket"), "pair-counts")
    found = lists.drop("counts").groupBy(*together).cogroup(for_each_part(tables).groupBy(*together)).applyInArrow(_look_up, "block bigint, bucket int, found binary")

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                def column(name: str, batch: pa.RecordBatch = batch, i: int = i) -> pa.Scalar:
                    return batch.column(name)[i]

                words = Words(*(unpack(column(c).as_py()).astype(t) for c, t in zip(_WORDS, (np.uint32, np.int64) * 2, strict=True)), lengths)
                order, _, _ = _in_buckets(words.pairs, n_buckets)
                answers = np.zeros(len(order), np.int64)
                answers[order] = np.concatenate([unpack(a["found"]) for a in column("found").as_py() or []] or [answers]).astype(np.int64)
                sizes, positions = unpack(column("sizes").as_py()).astype(np.int64), unpack(column("positions").as_py())
                sums = [_sums(words.per_word(x)[positions], sizes) for x in (answers & 1, answers >> 1)]
                facts = [column(c).values for c in ("ids", "n_a", "n_b", "n_groups", "n_links")]
                yield pa.RecordBatch.from_arrays([*facts, *map(pa.array, sums), column("groups").values], names=names)

    names = ["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    joined = blocks.drop("pairs").join(per_block(found, ["found"], "found"), "block", "left")
    types = ["bigint"] * 6 + ["string"]
    out = ", ".join(f"{n} {t}" for n, t in zip(names, [df.schema[doc_id].dataType.simpleString(), *types], strict=True))
    return joined.mapInArrow(finish, out).withColumnRenamed("id", doc_id)
