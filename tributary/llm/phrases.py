"""Find the phrases of each language whose words stand together more often than chance would have it.

The phrases of a corpus are paths in a weighted graph: an edge is a run of
``LONGEST`` words, a node what two such runs share.  Only edges are counted.
A shorter phrase occurs as often as the edges that begin with it, and once
more for every piece that ends with it, so pieces also leave their last,
shorter runs.  A phrase whose whole flow goes on through one longer phrase is
compacted into that.

No phrase is more frequent than its words and neighbouring pairs.  These are
counted first, and rare ones end a piece, so that few edges remain.  Edges
that share their first three words meet in one group.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.llm.common import shared_table
from tributary.llm.wordblocks import pack, pack_words, per_block, unpack, unpack_words

LONGEST = 5
# UTF-8 bytes of text in a task's open blocks (one document more at most).
BLOCK_BYTES = 16_000_000
# Bytes of text whose words and pairs are counted in one group.
GROUP_BYTES = 32_000_000
# Bytes of a long text that are split at a time.
CHUNK = 1 << 22
# Parts of a language that are ranked apart before the last ranking.
RANK_PARTS = 64
# A-Z in lower case, tabs as blanks, and one mark for all that ends a piece.
_LETTERS = bytes(
    ord(".") if c in b".,;:!?\n\x0b\x0c\r" else ord(" ") if c == 9 else c + 32 if 65 <= c <= 90 else c for c in range(256)
)


def _words(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, a mark between pieces, in chunks."""
    at = 0
    while at < len(text):
        end = text.find(b" ", at + CHUNK)
        end = len(text) if end < 0 else end
        yield [w for w in text[at:end].translate(_LETTERS).replace(b".", b" . ").split(b" ") if w]
        at = end


class _Open:
    """A language's block while it is being filled; number 0 stands between pieces."""

    def __init__(self) -> None:
        self.index: dict[bytes, int] = defaultdict(count().__next__)
        self.index[b"."]
        self.numbers: list[np.ndarray] = []

    def add(self, text: bytes) -> None:
        for words in _words(text):
            self.numbers.append(np.fromiter(map(self.index.__getitem__, words), np.uint32, len(words)))
        self.numbers.append(np.zeros(1, np.uint32))

    def row(self, n_groups: int) -> tuple[int, bytes, list[dict]]:
        """Number of words, their numbers, and the dictionary in lists by group, in the order of the numbers."""
        names = list(self.index)[1:]
        groups = np.fromiter((crc32(w) % n_groups for w in names), np.int64, len(names))
        order = np.array(sorted(range(len(names)), key=lambda i: (groups[i], names[i])), np.int64)
        numbers = np.zeros(len(names) + 1, np.uint32)
        numbers[order + 1] = np.arange(1, len(names) + 1)
        text = numbers[np.concatenate(self.numbers)]
        counts = np.bincount(text, minlength=len(names) + 1)[1:].astype(np.uint32)
        present, starts = np.unique(groups[order], return_index=True)
        lists = [
            {"bucket": int(g), "words": pack_words([names[i] for i in order[a:b]]), "counts": pack(counts[a:b])}
            for g, a, b in zip(present, starts, [*starts[1:], len(order)], strict=False)
        ]
        return int(counts.sum()), pack(text), lists


def _split(n_groups: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, blocks, volume = count(TaskContext.get().partitionId() << 32), defaultdict(_Open), 0

        def rows() -> pa.RecordBatch:
            made = [{"block": next(number), "lang": lang, **dict(zip(("n_words", "text", "lists"), b.row(n_groups), strict=True))} for lang, b in blocks.items()]
            lists = pa.list_(pa.struct([("bucket", pa.int32()), ("words", pa.binary()), ("counts", pa.binary())]))
            return pa.RecordBatch.from_pylist(made, pa.schema([("block", pa.int64()), ("lang", pa.string()), ("n_words", pa.int64()), ("text", pa.binary()), ("lists", lists)]))

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                body = text.as_py()
                blocks[lang].add(body)
                volume += len(body)
                if volume >= BLOCK_BYTES:
                    yield rows()
                    blocks, volume = defaultdict(_Open), 0
        if blocks:
            yield rows()

    return run


_COUNTED = "block bigint, lang string, bucket int, ids binary, words binary, counts binary"


def _count_words(n_groups: int, minimum: int):
    """Number a group's frequent words: one row with ids (0: rare) for each list and, without a block, one with the frequent words."""
    def run(group: pa.Table) -> pa.Table:
        lists = [unpack_words(w) for w in group["words"].to_pylist()]
        index = {w: i for i, w in enumerate(sorted(set().union(*lists)))}
        places = [np.fromiter(map(index.__getitem__, words), np.int64, len(words)) for words in lists]
        totals = np.zeros(len(index), np.uint64)
        for at, counts in zip(places, group["counts"].to_pylist(), strict=True):
            totals[at] += unpack(counts)
        often = totals >= minimum
        ids = np.where(often, np.cumsum(often) * n_groups + group["bucket"][0].as_py(), 0).astype(np.uint64)
        rows = [{"block": b, "ids": pack(ids[at])} for b, at in zip(group["block"].to_pylist(), places, strict=True)]
        if often.any():
            frequent = [w for w, o in zip(index, often, strict=True) if o]
            rows.append({"ids": pack(ids[often]), "words": pack_words(frequent), "counts": pack(totals[often])})
        same = {"lang": group["lang"][0].as_py(), "bucket": group["bucket"][0].as_py()}
        fields = [("block", pa.int64()), ("lang", pa.string()), ("bucket", pa.int32()), ("ids", pa.binary()), ("words", pa.binary()), ("counts", pa.binary())]
        return pa.Table.from_pylist([same | r for r in rows], pa.schema(fields))

    return run


def _word_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The frequent words as rows."""
    for batch in batches:
        for lang, ids, words, counts in zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True):
            numbers = unpack(ids).astype(np.int64)
            columns = [pa.array([lang] * len(numbers)), pa.array(numbers), pa.array(unpack_words(words)).cast(pa.string()), pa.array(unpack(counts).astype(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "id", "word", "n"])


def _group_of(words: list[np.ndarray] | np.ndarray, n_groups: int) -> np.ndarray:
    """The group of each run of words, by all of them."""
    mixed = np.zeros(len(words[0]), np.uint64)
    for column in words:
        mixed = (mixed ^ column) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return ((mixed >> np.uint64(32)) % np.uint64(n_groups)).astype(np.int64)


class _Pairs:
    """The neighbouring frequent words of a block and their distinct pairs, in order of group."""

    def __init__(self, text: bytes, answers: list[dict] | None, n_groups: int) -> None:
        self.names = np.concatenate([np.zeros(1, np.uint64), *(unpack(a["ids"]) for a in answers or [])])
        words = unpack(text)
        self.words = np.append(np.where(self.names[words] > 0, words, 0), np.zeros(LONGEST, np.uint32)).astype(np.uint64)
        self.at = np.flatnonzero((self.words[:-1] > 0) & (self.words[1:] > 0))
        pairs, which, self.counts = np.unique(self.words[self.at] << np.uint64(32) | self.words[self.at + 1], return_inverse=True, return_counts=True)
        self.first, self.second = self.names[pairs >> np.uint64(32)], self.names[pairs & np.uint64(0xFFFFFFFF)]
        groups = _group_of([self.first, self.second], n_groups)
        self.order = np.argsort(groups, kind="stable")
        self.groups, self.starts = np.unique(groups[self.order], return_index=True)
        self.which = which


def _list_pairs(n_groups: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block, lang, text, answers = (batch.column(c)[i].as_py() for c in range(4))
                pairs = _Pairs(text, answers, n_groups)
                for group, a, b in zip(pairs.groups, pairs.starts, [*pairs.starts[1:], len(pairs.order)], strict=False):
                    part = pairs.order[a:b]
                    packed = [pa.array([pack(x[part])]) for x in (pairs.first, pairs.second, pairs.counts.astype(np.uint32))]
                    yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([lang]), pa.array([group], pa.int32()), *packed], names=["block", "lang", "bucket", "first", "second", "counts"])

    return run


_PHRASES = "lang string, words array<bigint>, n bigint"


def _phrase_table(lang: str, runs: np.ndarray, totals: np.ndarray) -> pa.Table:
    """Phrases of one length; ``runs`` has a row for each place in the phrase."""
    offsets = pa.array(np.arange(runs.shape[1] + 1) * len(runs), pa.int32())
    words = pa.ListArray.from_arrays(offsets, pa.array(runs.T.ravel().astype(np.int64)))
    return pa.table({"lang": pa.array([lang] * runs.shape[1], pa.string()), "words": words, "n": totals.astype(np.int64)})


def _flag_pairs(minimum: int):
    """For each list of a group one bit per pair, whether it is frequent in all lists together, and a row with the frequent ones."""
    def run(group: pa.Table) -> pa.Table:
        first, second, counts = ([unpack(x) for x in group[c].to_pylist()] for c in ("first", "second", "counts"))
        a, b = np.concatenate(first), np.concatenate(second)
        order = np.lexsort((b, a))
        a, b = a[order], b[order]
        starts = np.flatnonzero(np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])))
        totals = np.add.reduceat(np.concatenate(counts).astype(np.uint64)[order], starts)
        often = np.empty(len(order), bool)
        often[order] = np.repeat(totals >= minimum, np.diff(np.append(starts, len(order))))
        sizes = [len(x) for x in first]
        flags = [np.packbits(often[e - n : e]).tobytes() for e, n in zip(np.cumsum(sizes), sizes, strict=True)]
        frequent = starts[totals >= minimum]
        table = _phrase_table(group["lang"][0].as_py(), np.stack([a[frequent], b[frequent]]), totals[totals >= minimum])
        phrases = table.append_column("block", pa.nulls(len(table), pa.int64())).append_column("bucket", pa.nulls(len(table), pa.int32()))
        phrases = phrases.append_column("size", pa.nulls(len(table), pa.int32())).append_column("flags", pa.nulls(len(table), pa.binary()))
        lists = pa.table({"block": group["block"], "bucket": group["bucket"], "size": pa.array(sizes, pa.int32()), "flags": flags})
        return pa.concat_tables([phrases, lists], promote_options="default")

    return run


def _list_edges(n_groups: int):
    """The runs of 3 to LONGEST words that begin at each place and hold frequent pairs only, counted per block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                lang, text, answers, flags = (batch.column(c)[i].as_py() for c in range(1, 5))
                pairs = _Pairs(text, answers, n_groups)
                often = np.zeros(len(pairs.order), bool)
                bits = [np.unpackbits(np.frombuffer(f["flags"], np.uint8), count=f["size"]) for f in flags or []]
                often[pairs.order] = np.concatenate(bits).astype(bool) if bits else often
                goes_on = np.zeros(len(pairs.words), bool)
                goes_on[pairs.at] = often[pairs.which]
                begin = np.flatnonzero(goes_on[:-1] & goes_on[1:])
                runs, open_ = [pairs.words[begin]], np.ones(len(begin), bool)
                for k in range(1, LONGEST):
                    open_ &= goes_on[begin + k - 1]
                    runs.append(np.where(open_, pairs.words[begin + k], 0))
                key = runs[0]
                for column in runs[1:]:
                    key = np.unique(key << np.uint64(32) | column, return_inverse=True)[1].astype(np.uint64)
                _, at, counts = np.unique(key, return_index=True, return_counts=True)
                edges = np.stack([pairs.names[c[at]] for c in runs])
                groups = _group_of(edges[:3], n_groups)
                order = np.argsort(groups, kind="stable")
                present, starts = np.unique(groups[order], return_index=True)
                for group, a, b in zip(present, starts, [*starts[1:], len(order)], strict=False):
                    part = order[a:b]
                    packed = [pa.array([pack(edges[:, part].ravel())]), pa.array([pack(counts[part].astype(np.uint32))])]
                    yield pa.RecordBatch.from_arrays([pa.array([lang]), pa.array([group], pa.int32()), *packed], names=["lang", "bucket", "edges", "counts"])

    return run


def _sum_flow(minimum: int):
    """The frequent phrases among all edges of a group: what flows through each run of 3 to LONGEST words."""
    def run(group: pa.Table) -> pa.Table:
        edges = np.concatenate([unpack(x).reshape(LONGEST, -1) for x in group["edges"].to_pylist()], axis=1)
        order = np.lexsort(edges[::-1])
        edges, counts = edges[:, order], np.concatenate([unpack(x) for x in group["counts"].to_pylist()]).astype(np.uint64)[order]
        found = []
        for size in range(3, LONGEST + 1):
            inside = edges[size - 1] > 0
            runs = edges[:size, inside]
            if runs.shape[1]:
                starts = np.flatnonzero(np.append(True, (runs[:, 1:] != runs[:, :-1]).any(axis=0)))
                totals = np.add.reduceat(counts[inside], starts)
                often = totals >= minimum
                found.append(_phrase_table(group["lang"][0].as_py(), runs[:, starts[often]], totals[often]))
        return pa.concat_tables(found)

    return run


def phrase_counts(df: DataFrame, minimum: int, text: str = "text", lang: str = "lang") -> tuple[DataFrame, DataFrame, DataFrame]:
    """Phrases of 1 to LONGEST words with at least ``minimum`` occurrences in their language.

    Returns the phrases (lang, words as an array of ids, n), the words behind
    the ids (lang, id, word, n) and all words per language (lang, total).
    """
    source = df.select(F.coalesce(df[lang].cast("string"), F.lit("und")).alias("lang"), F.coalesce(df[text], F.lit("")).cast("binary").alias("text"))
    n_groups = int((source.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // GROUP_BYTES) + 1
    lists = "array<struct<bucket int, words binary, counts binary>>"
    blocks = shared_table(source.mapInArrow(_split(n_groups), f"block bigint, lang string, n_words bigint, text binary, lists {lists}"), "phrase-blocks")

    dictionaries = blocks.select("block", "lang", F.explode("lists").alias("list")).select("block", "lang", "list.*")
    counted = shared_table(dictionaries.groupBy("lang", "bucket").applyInArrow(_count_words(n_groups, minimum), _COUNTED), "phrase-words")
    words = counted.where("block is null").select("lang", "ids", "words", "counts").mapInArrow(_word_rows, "lang string, id bigint, word string, n bigint")
    # What the groups answer grows with the corpus, so it is never broadcast to the blocks.
    numbered = blocks.select("block", "lang", "text").join(per_block(counted.where("block is not null"), ["ids"], "ids").hint("merge"), "block")
    numbered = shared_table(numbered, "phrase-texts")

    pairs = numbered.mapInArrow(_list_pairs(n_groups), "block bigint, lang string, bucket int, first binary, second binary, counts binary")
    flags = pairs.groupBy("lang", "bucket").applyInArrow(_flag_pairs(minimum), f"{_PHRASES}, block bigint, bucket int, size int, flags binary")
    flags = shared_table(flags, "phrase-pairs")
    marked = numbered.join(per_block(flags.where("block is not null"), ["size", "flags"], "flags").hint("merge"), "block")
    edges = marked.mapInArrow(_list_edges(n_groups), "lang string, bucket int, edges binary, counts binary")
    longer = edges.groupBy("lang", "bucket").applyInArrow(_sum_flow(minimum), _PHRASES)

    words = shared_table(words, "phrase-dictionary")
    single = words.select("lang", F.array("id").alias("words"), "n")
    phrases = shared_table(single.union(flags.where("block is null").select("lang", "words", "n")).union(longer), "phrases")
    return phrases, words, blocks.groupBy("lang").agg(F.sum("n_words").alias("total"))


def collocations(df: DataFrame, minimum: int = 100, top: int = 2000, text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``top`` phrases of 2 to LONGEST words of each language by how much they exceed chance.

    Texts are lower-cased (A-Z) and cut into pieces at ``. , ; : ! ?`` and
    line ends; words lie between blanks and tabs.  Of a phrase's cuts into two
    parts the one counts whose score ``1000 * a * total / (l * r)`` (rounded
    down) is lowest, then the first.  Phrases that only occur inside one
    longer phrase are left out.  Columns: lang (null: ``und``), rank, phrase,
    a, l, r, n (all words of the language), score.  A null text is empty;
    repeated rows each count.
    """
    phrases, words, totals = phrase_counts(df, minimum, text, lang)
    longer = phrases.where(F.size("words") > 2)
    ends = F.array(F.slice("words", F.lit(1), F.size("words") - 1), F.slice("words", F.lit(2), F.size("words") - 1))
    through = longer.select("lang", F.explode(ends).alias("words"), "n").groupBy("lang", "words").agg(F.max("n").alias("through"))
    compacted = phrases.where(F.size("words") > 1).join(through, ["lang", "words"], "left").where("through is null or through < n")

    cuts = compacted.select("lang", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.withColumns({"first": F.slice("words", F.lit(1), F.col("k")), "rest": F.slice("words", F.col("k") + 1, F.size("words") - F.col("k"))})
    for part, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("words").alias(part), F.col("n").alias(name)), ["lang", part])
    wide = "cast({} as decimal(38, 0))"
    score = F.expr(f"({wide.format('a')} * 1000 * total) div ({wide.format('l')} * r)")
    scored = cuts.join(totals, "lang").select("lang", "words", "a", "total", F.struct(score.alias("score"), "k", "l", "r").alias("cut"))
    scored = scored.groupBy("lang", "words", "a", "total").agg(F.min("cut").alias("cut"))

    # Each part of a language keeps its own best ones (ties included), so that the last ranking is small.
    order = [F.desc("cut.score"), F.desc("a")]
    part = F.pmod(F.xxhash64("words"), F.lit(RANK_PARTS))
    best = scored.withColumn("place", F.rank().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("place") <= top)
    spelt = best.select("*", F.posexplode("words").alias("at", "id")).join(words.select("lang", "id", "word"), ["lang", "id"])
    spelt = spelt.groupBy("lang", "words", "a", "total", "cut").agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("spelt"))
    named = spelt.withColumn("phrase", F.concat_ws(" ", "spelt.word"))
    ranked = named.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase")).cast("bigint"))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")
