"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

Fingerprints within ``max_bits`` differing bits are linked; linked documents
form a component.

The search is exact.  A fingerprint has two halves, and a link within ``r``
bits has at most ``r // 2`` differing bits in one of them, so each half has a
tree of its own with that smaller radius.  An inner node of a tree holds a
vantage point and a distance: fingerprints nearer than the distance go one
way, the others the other way.  By the triangle inequality a fingerprint can
only have neighbours across the boundary if its own distance lies within the
radius of it; only then does it visit both sides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.common import map_texts, shared_table
from tributary.llm.components import connected_components

SHINGLE = 3
MAX_BITS = 3
# Fingerprints from which the vantage points and distances are taken; every fingerprint is searched.
TREE_SAMPLE = 20_000
# Fingerprints that a leaf should hold, and those compared with each other at a time.
LEAF = 1_000
BLOCK = 4_096

_HALVES = (np.uint64(0xFFFFFFFF00000000), np.uint64(0x00000000FFFFFFFF))


def fingerprint(text: bytes | None, shingle: int = SHINGLE) -> int:
    """The SimHash of a text: each bit is set where over half of the shingles' XXH64 (seed 42) have it set."""
    from xxhash import xxh64_digest

    words = (text or b"").lower().split()
    if not words:
        return 0
    counts, n = np.zeros(64, np.int64), max(1, len(words) - shingle + 1)
    for at in range(0, n, 65536):
        part = words[at : min(at + 65536, n) + shingle - 1]
        parts = map(b" ".join, zip(*(part[i:] for i in range(shingle)), strict=False)) if n > 1 or len(words) >= shingle else [b" ".join(words)]
        digests = b"".join([xxh64_digest(s, 42) for s in parts])
        counts += np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(counts * 2 > n).tobytes(), "big")


def with_fingerprints(df: DataFrame, text: str = "text", keep: list[str] | None = None, shingle: int = SHINGLE) -> DataFrame:
    """Add ``fingerprint`` as a signed 64-bit number."""
    def compute(texts: list[bytes | None]) -> list:
        return [np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64).tolist()]

    return map_texts(df, text, compute, "fingerprint bigint", keep)


def _distance(a: np.ndarray, b: np.ndarray | np.uint64, half: np.uint64) -> np.ndarray:
    return np.bitwise_count((a ^ b) & half)


def build_tree(sample: np.ndarray, half: np.uint64, depth: int, seed: int = 7) -> list:
    """A tree as nested lists [vantage point, distance, nearer, farther]; leaves are numbers."""
    rng = np.random.default_rng(seed)
    leaves = iter(range(1 << 62))

    def grow(points: np.ndarray, left: int) -> list | int:
        if left == 0 or len(points) < 4:
            return next(leaves)
        # Of a few candidates take the one that spreads the distances most.
        trials = [(p, _distance(points, p, half)) for p in rng.choice(points, min(5, len(points)), replace=False)]
        vantage, distances = max(trials, key=lambda t: t[1].var())
        border = int(np.median(distances))
        border = border if (distances < border).any() else border + 1
        near = distances < border
        if near.all() or not near.any():
            return next(leaves)
        return [vantage, border, grow(points[near], left - 1), grow(points[~near], left - 1)]

    return grow(np.unique(sample), depth)


def visits(tree: list | int, points: np.ndarray, half: np.uint64, radius: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every leaf that each point must visit: (index of the point, leaf, whether it is the point's own leaf)."""
    out = []
    stack = [(tree, np.arange(len(points)), np.ones(len(points), bool))]
    while stack:
        node, index, home = stack.pop()
        if not len(index):
            continue
        if not isinstance(node, list):
            out.append((index, np.full(len(index), node), home))
            continue
        vantage, border, nearer, farther = node
        d = _distance(points[index], vantage, half).astype(np.int64)
        to_near, to_far = d - radius < border, d + radius >= border
        stack.append((nearer, index[to_near], (home & (d < border))[to_near]))
        stack.append((farther, index[to_far], (home & (d >= border))[to_far]))
    return tuple(np.concatenate(x) for x in zip(*out, strict=True)) if out else (np.empty(0, int), np.empty(0, int), np.empty(0, bool))


def forest(visitors: np.ndarray, members: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join what lies within ``max_bits``: as few as connect it, not every pair."""
    labels = np.arange(len(members))
    links = []
    for point in visitors:
        found = np.flatnonzero(np.bitwise_count(members ^ point) <= max_bits)
        if not len(found) or (len(found) == 1 and members[found[0]] == point):
            continue
        groups, firsts = np.unique(labels[found], return_index=True)
        links += [(point, members[found[i]]) for i in firsts if members[found[i]] != point]
        if len(groups) > 1:
            labels[np.isin(labels, groups)] = groups[0]
    return links


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS, leaf: int = LEAF, block: int = BLOCK) -> DataFrame:
    """Links (``a``, ``b``) that connect all of the distinct fingerprints ``fingerprint`` within ``max_bits``.

    A leaf with more fingerprints than ``block`` is split, and its parts are
    compared with each other in tasks of their own.
    """
    spark = prints.sparkSession
    n = prints.count()
    rows = prints.where(F.pmod(F.xxhash64("fingerprint"), F.lit(max(1, n // TREE_SAMPLE))) == 0).collect()
    sample = np.array([r["fingerprint"] for r in rows], np.int64).view(np.uint64)
    depth = max(0, int(np.ceil(np.log2(max(1, n / leaf)))))
    halves, radius = _HALVES, max_bits // 2
    trees = [build_tree(sample, half, depth) for half in halves] if len(sample) else []

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            points = batch["fingerprint"].to_numpy(np.int64).view(np.uint64)
            for k, tree in enumerate(trees):
                index, leaves, home = visits(tree, points, halves[k], radius)
                yield pd.DataFrame({"tree": k, "leaf": leaves, "home": home, "point": points[index].view(np.int64)})

    routed = shared_table(prints.select("fingerprint").mapInPandas(route, "tree int, leaf bigint, home boolean, point bigint"), "leaves")
    # Members of a leaf are dealt to parts of at most `block`; every visitor goes to each part, in groups of `block`.
    sizes = routed.groupBy("tree", "leaf").agg(
        F.ceil(F.count_if("home") / block).cast("int").alias("parts"), F.ceil(F.count("*") / block).cast("int").alias("groups")
    )
    dealt = routed.join(sizes.where("parts > 0"), ["tree", "leaf"])
    slot = F.pmod(F.xxhash64("point"), F.col("parts")).cast("int")
    group = F.pmod(F.xxhash64("point", F.lit(1)), F.col("groups")).cast("int")
    members = dealt.where("home").select("tree", "leaf", slot.alias("part"), F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("group"), "point", F.lit(True).alias("member"))
    visitors = dealt.select("tree", "leaf", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), group.alias("group"), "point", F.lit(False).alias("member"))

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        points, member = cell["point"].to_numpy(np.int64).view(np.uint64), cell["member"].to_numpy(bool)
        links = np.array(forest(points[~member], points[member], max_bits), np.uint64).reshape(-1, 2).view(np.int64)
        return pd.DataFrame({"a": links[:, 0], "b": links[:, 1]})

    return members.unionByName(visitors).groupBy("tree", "leaf", "part", "group").applyInPandas(compare, "a bigint, b bigint")


def near_duplicates(df: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id reachable over links of at most
    ``max_bits`` differing bits, the document's own included.  Texts without
    words, null ones too, have fingerprint zero and are linked like any other.
    Null ids never name a component; a component of null ids only has a null
    name.  Repeated rows each come back.
    """
    keyed = shared_table(with_fingerprints(df.select(df[doc_id].alias("doc_id"), df[text].alias("text")), "text", ["doc_id"], shingle), "fingerprints")
    prints = shared_table(keyed.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "prints")
    linked = connected_components(link_fingerprints(prints, max_bits))
    # A component is named by its smallest fingerprint first, then by the smallest id in it.
    placed = prints.join(linked, prints["fingerprint"] == linked["node"]).select("fingerprint", "first", "component")
    named = placed.groupBy("component").agg(F.min("first").alias("name"))
    names = placed.join(named, "component").select("fingerprint", "name")
    every = prints.join(names, "fingerprint", "left").select("fingerprint", F.coalesce("name", "first").alias("component_id"))
    return keyed.join(every, "fingerprint").select(
        F.col("doc_id").alias(doc_id), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
