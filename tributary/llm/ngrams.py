"""Score texts with a bigram model held in Elias-Fano tries.

The model is learned from the marked documents and asked about all of them.
Its word pairs are dealt to shards; each shard is a trie of two levels,
contexts and their successors, whose pointers are Elias-Fano coded and whose
probabilities are quantised.  A context with a large share of all tokens is
spread over several shards.

``p(word | context) = (pairs + PRIOR * p(word)) / (context + PRIOR)`` with
``p(word) = (count + 1) / (tokens + words + 1)``, which sums to one.
"""

from __future__ import annotations

import mmap
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.llm.common import shared_table
from tributary.llm.wordblocks import bucket_order, bucket_rows, pack, per_block, split_blocks, unpack, unpack_words

# Tokens that the single-word probability is worth in every context.
PRIOR = 1000.0
# Probabilities are kept to 16 bits, down to 10^-RANGE.  Steps are even in the square root of the
# logarithm: finer for likely pairs, whose errors add up in texts that repeat them.
RANGE = 16.0


def quantise(p: np.ndarray) -> np.ndarray:
    """Codes from 1 for probabilities above 0; 0 is left for pairs that a trie lacks."""
    return np.rint(np.sqrt(-np.log10(p) / RANGE).clip(0, 1) * 65534).astype(np.uint16) + np.uint16(1)


def restore(codes: np.ndarray) -> np.ndarray:
    """The probabilities of codes, 0 for code 0."""
    return np.where(codes > 0, 10.0 ** (-RANGE * ((codes.astype(np.float64) - 1) / 65534) ** 2), 0.0)


class EliasFano:
    """A rising sequence: whole low bytes as they are, the rest in unary, about two bits each."""

    def __init__(self, values: np.ndarray) -> None:
        top = int(values[-1]) if len(values) else 0
        self.low_bytes = 1
        while (top >> 8 * self.low_bytes) > len(values):
            self.low_bytes += 1
        self.low = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : self.low_bytes])
        ones = (values.astype(np.uint64) >> np.uint64(8 * self.low_bytes)).astype(np.int64) + np.arange(len(values))
        bits = np.zeros((int(ones[-1]) // 64 + 1) * 64 if len(ones) else 64, np.uint8)
        bits[ones] = 1
        self.high = np.packbits(bits, bitorder="little").view("<u8")
        self.before = np.cumsum(np.bitwise_count(self.high), dtype=np.int64)

    def get(self, index: np.ndarray) -> np.ndarray:
        """The values at some places, by selecting their ones in the unary part."""
        word = np.searchsorted(self.before, index, "right")
        nth = index - (self.before[word] - np.bitwise_count(self.high[word]))
        bits = np.unpackbits(self.high[word].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        place = np.argmax(np.cumsum(bits, axis=1, dtype=np.uint8) > nth[:, None], axis=1)
        low = np.zeros((len(index), 8), np.uint8)
        low[:, : self.low_bytes] = self.low[index]
        return (word * 64 + place - index << 8 * self.low_bytes) + low.view("<u8").ravel().astype(np.int64)


class Trie:
    """Two levels in memory maps: contexts with pointers, successors with quantised probabilities."""

    def __init__(self, contexts: np.ndarray, words: np.ndarray, counts: np.ndarray, totals: np.ndarray, prior: float) -> None:
        """Pairs may repeat; ``totals`` holds each pair's context count."""
        order = np.lexsort((words, contexts))
        contexts, words, counts, totals = contexts[order], words[order], counts[order], totals[order]
        new = np.ones(len(order), bool)
        new[1:] = (contexts[1:] != contexts[:-1]) | (words[1:] != words[:-1])
        starts = np.flatnonzero(new)
        counts = np.add.reduceat(counts, starts) if len(starts) else counts
        starts, counts = starts[counts > 0], counts[counts > 0]
        codes = quantise(counts / (totals[starts] + prior))
        first_level, pointers = np.unique(contexts[starts], return_index=True)
        self.contexts, self.words, self.codes = map(self.mapped, (first_level, words[starts], codes))
        self.pointers = EliasFano(np.append(pointers, len(starts)))

    @staticmethod
    def mapped(level: np.ndarray) -> np.ndarray:
        area = mmap.mmap(-1, max(1, level.nbytes))
        area.write(level.tobytes())
        return np.frombuffer(area, level.dtype, len(level))

    def codes_of(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The code of each pair, 0 where the trie lacks it: a search for the word among its context's successors."""
        if not len(self.words):
            return np.zeros(len(words), np.uint16)
        asked, which = np.unique(contexts, return_inverse=True)
        node = np.minimum(np.searchsorted(self.contexts, asked), len(self.contexts) - 1)
        known = self.contexts[node] == asked
        low = self.pointers.get(node)[which]
        end = np.where(known, self.pointers.get(node + 1), self.pointers.get(node))[which]
        high = end.copy()
        while (open_ := low < high).any():
            middle = (low + high) // 2
            less = open_ & (self.words[np.minimum(middle, len(self.words) - 1)] < words)
            low, high = np.where(less, middle + 1, low), np.where(open_ & ~less, middle, high)
        at = np.minimum(low, len(self.words) - 1)
        return np.where((low < end) & (self.words[at] == words), self.codes[at], 0).astype(np.uint16)


def _count_words(n_buckets: int):
    """Number and count the words of one bucket: for each block's list the packed numbers and counts in all marked texts."""
    def run(bucket: pa.Table) -> pa.Table:
        number = bucket["bucket"][0].as_py()
        lists = [unpack_words(w) for w in bucket["words"].to_pylist()]
        index = {w: i for i, w in enumerate(sorted(set().union(*lists)))}
        totals = np.zeros(len(index), np.uint64)
        places = [np.fromiter(map(index.__getitem__, words), np.int64, len(words)) for words in lists]
        for at, counts in zip(places, bucket["counts"].to_pylist(), strict=True):
            totals[at] += unpack(counts)
        # Number 0 is the end of a text.
        names = np.arange(len(index), dtype=np.uint64) * np.uint64(n_buckets) + np.uint64(number + 1)
        known = [int((totals > 0).sum())] + [0] * (len(lists) - 1)
        tokens = [int(totals.sum())] + [0] * (len(lists) - 1)
        return pa.table({
            "block": bucket["block"], "bucket": bucket["bucket"], "names": [pack(names[at]) for at in places],
            "totals": [pack(totals[at]) for at in places], "known": known, "tokens": tokens,
        })

    return run


class _Block:
    """The tokens of a block's texts, each text closed by an end token, and their distinct pairs in order of shard."""

    def __init__(self, row: dict, ends: int, tokens: int, n_shards: int) -> None:
        order, answers = bucket_order(row["buckets"]), row["answers"] or []
        self.names, self.totals = np.zeros(len(order) + 1, np.uint64), np.zeros(len(order) + 1, np.int64)
        self.totals[0] = ends
        if answers:
            self.names[order + 1] = np.concatenate([unpack(a["names"]) for a in answers])
            self.totals[order + 1] = np.concatenate([unpack(a["totals"]) for a in answers]).astype(np.int64)
        sizes = np.array(row["sizes"], np.int64) + 1
        self.starts = np.cumsum(sizes) - sizes
        self.sizes = sizes
        self.sequence = np.zeros(int(sizes.sum()), np.uint32)
        inner = np.ones(len(self.sequence), bool)
        inner[self.starts + sizes - 1] = False
        self.sequence[inner] = unpack(row["positions"]) + np.uint32(1)
        # The text before ends where the next begins, so its end token is the first word's context.
        pairs = np.zeros(len(self.sequence), np.uint64)
        pairs[1:] = self.sequence[:-1]
        pairs = pairs << np.uint64(32) | self.sequence
        distinct, self.which = np.unique(pairs, return_inverse=True)
        self.first, self.second = (distinct >> np.uint64(32)).astype(np.int64), (distinct & np.uint64(0xFFFFFFFF)).astype(np.int64)
        spread = 1 + self.totals[self.first] * n_shards // max(1, tokens)
        mixed = self.names * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)
        self.shard = ((mixed[self.first] + mixed[self.second] % spread.astype(np.uint64)) % np.uint64(n_shards)).astype(np.uint16 if n_shards < 65536 else np.uint32)
        self.order = np.argsort(self.shard, kind="stable")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def score_texts(df: DataFrame, train: Column, text: str = "text", doc_id: str = "doc_id", prior: float = PRIOR) -> DataFrame:
    """Learn from the rows where ``train`` holds and score every whole text.

    Tokens are words between ASCII white space, A-Z lower-cased, and one end
    per text.  Columns: the id, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (single words) and score (the model), both log10
    probabilities of the whole text.  A null text has only its end; repeated
    rows each count and come back; with nothing to learn from, every token is new.
    """
    blocks = split_blocks(df, doc_id, text, lower=True, marked=train)
    n_shards = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    words = bucket_rows(blocks).groupBy("bucket").applyInArrow(
        _count_words(n_shards), "block bigint, bucket int, names binary, totals binary, known bigint, tokens bigint"
    )
    words = shared_table(words, "word-counts")
    known, tokens = (x or 0 for x in words.agg(F.sum("known"), F.sum("tokens")).first())
    ends = blocks.agg(F.sum(F.size(F.filter("marks", lambda m: m)))).first()[0] or 0
    known, tokens = known + (ends > 0), tokens + ends
    placed = blocks.select("block", "ids", "sizes", "marks", "positions", "buckets").join(per_block(words, ["names", "totals"], "answers"), "block", "left")

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            block = _Block(row, ends, tokens, n_shards)
            marked = np.repeat(np.array(row["marks"], bool), block.sizes)
            counts = np.bincount(block.which[marked], minlength=len(block.first)).astype(np.uint32)
            cuts = np.searchsorted(block.shard[block.order], np.arange(n_shards + 1))
            for shard in np.flatnonzero(np.diff(cuts)):
                part = block.order[cuts[shard] : cuts[shard + 1]]
                first, second = block.first[part], block.second[part]
                packed = [block.names[first], block.names[second], counts[part], block.totals[first]]
                columns = [pa.array([row["block"]]), pa.array([shard], pa.int32()), *(pa.array([pack(x)]) for x in packed)]
                yield pa.RecordBatch.from_arrays(columns, names=["block", "bucket", "contexts", "words", "counts", "totals"])

    def look_up(shard: pa.Table) -> pa.Table:
        parts = [[unpack(x) for x in shard[c].to_pylist()] for c in ("contexts", "words", "counts", "totals")]
        trie = Trie(*(np.concatenate(p) for p in parts), prior)
        codes = [pack(trie.codes_of(c, w)) for c, w in zip(parts[0], parts[1], strict=True)]
        return pa.table({"block": shard["block"], "bucket": shard["bucket"], "codes": codes})

    id_type = df.schema[doc_id].dataType.simpleString()
    asked = placed.drop("ids").mapInArrow(pairs, "block bigint, bucket int, contexts binary, words binary, counts binary, totals binary")
    answered = asked.groupBy("bucket").applyInArrow(look_up, "block bigint, bucket int, codes binary")

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids = batch.column("ids")[i].values
                row = batch.drop_columns(["ids"]).slice(i, 1).to_pylist()[0]
                block = _Block(row, ends, tokens, n_shards)
                codes = np.zeros(len(block.first), np.uint16)
                codes[block.order] = np.concatenate([unpack(a["codes"]) for a in row["codes"]])
                alone = (block.totals + 1) / (tokens + known + 1)
                both = np.log10(restore(codes) + prior / (block.totals[block.first] + prior) * alone[block.second])
                columns = [
                    ids, block.sizes, np.add.reduceat((block.totals > 0)[block.sequence].astype(np.int64), block.starts),
                    np.full(len(block.sizes), tokens), np.add.reduceat(np.log10(alone)[block.sequence], block.starts), np.add.reduceat(both[block.which], block.starts),
                ]
                yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], names=["id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    scored = placed.join(per_block(answered, ["codes"], "codes"), "block")
    out = f"id {id_type}, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    return scored.mapInArrow(total, out).withColumnRenamed("id", doc_id)
