"""Token counts and token alignment against whole-text encoding by the tokenizers' own libraries."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest

from tributary.llm import alignment, tokencounts
from tributary.llm.perfecthash import PerfectHash

WORDS = "the of and running l'été don't we'll naïve 12345 3.14 ... -- Schifffahrt 東京 🙂🙂 x=y( https://a.b/c?d=e".split()


def vocabulary(name: str) -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def made_up_texts() -> list[tuple]:
    rng = random.Random(5)
    texts = [
        None, "", " ", "  two  blanks ", "\n\n a\t b \r\n", "<|endoftext|> x<|endoftext|>", "<s> </s> <unk> <0x41>", "a▁b", "ﬁ ①  　 x", "\x00\x1c \x85 y",
        "a" * 3_000, " " * 500 + "z", "ab" * 2_000, "՘֋ ꟎ x", "same text", "same text", "the the the",
        " ".join(rng.choice(WORDS) for _ in range(60_000)),
    ]
    texts += ["".join(rng.choice([*" \n\t ", *"abcthe'sll1290.,é東🙂"]) for _ in range(rng.randrange(80))) for _ in range(300)]
    texts += [" ".join(rng.choice(WORDS) for _ in range(rng.randrange(40))) for _ in range(100)]
    return [(i, t) for i, t in enumerate(texts)] + [(3, "repeated id"), (None, "no id")]


def test_token_counts_match_the_library(spark):
    from tokenizers import Tokenizer

    path = vocabulary("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rows = made_up_texts()
    df = spark.createDataFrame([(*r, 7) for r in rows], "doc_id bigint, text string, n_tokens int")
    found = tokencounts.count_tokens(df, path)
    assert found.columns == ["doc_id", "text", "n_bytes", "n_tokens"]
    wanted = [(i, t, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in rows]
    assert Counter(map(tuple, found.collect())) == Counter(wanted)
    assert tokencounts.count_tokens(df.limit(0), path, keep=["doc_id"]).collect() == []


def test_long_texts_are_cut_where_tokens_begin():
    text = " ".join(random.Random(2).choice(WORDS + ["\n", ""]) for _ in range(5_000))
    parts = list(tokencounts.chunks(text, 100))
    assert len(parts) > 50 and "".join(parts) == text
    assert [w for p in parts for w in tokencounts.SPLIT.findall(p)] == tokencounts.SPLIT.findall(text)


def test_perfect_hash_numbers_every_key_once():
    rng = np.random.default_rng(3)
    for size in (0, 1, 2, 1000, 50_000):
        keys = np.unique(rng.integers(0, 1 << 60, size).astype(np.uint64))
        hashed = PerfectHash.build(keys)
        assert sorted(hashed.index(keys)) == list(range(len(keys)))
        assert len(hashed.index(keys + np.uint64(1))) == len(keys)
        assert len(hashed.bits) * 64 <= 4 * len(keys) + 1024


def plain_alignment(texts: list[str | None], first, second, first_bytes, second_bytes) -> list[tuple]:
    """Whole texts encoded at once, all links written out."""
    docs = []
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        whole = (" " + (text or "")).encode()
        if b"".join(first_bytes[i] for i in a) != whole or b"".join(second_bytes[i] for i in b) != whole:
            docs.append([])
            continue
        groups, end_a, end_b, i, j = [([], [])], 0, 0, 0, 0
        while i < len(a) or j < len(b):
            if end_a <= end_b and i < len(a):
                groups[-1][0].append(a[i])
                end_a += len(first_bytes[a[i]])
                i += 1
            else:
                groups[-1][1].append(b[j])
                end_b += len(second_bytes[b[j]])
                j += 1
            if end_a == end_b:
                groups.append(([], []))
        docs.append(groups[:-1])
    held = Counter(p for groups in docs for p in {(x, y) for g in groups for x in g[0] for y in g[1]})
    best: dict[int, int] = defaultdict(int)
    for (x, _), n in held.items():
        best[x] = max(best[x], n)
    out = []
    for groups in docs:
        links = [(x, y) for g in groups for x in g[0] for y in g[1]]
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        out.append((
            sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(links),
            sum(held[p] == best[p[0]] for p in links), sum(held[p] for p in links), sha256(text.encode()).hexdigest() if groups else "",
        ))
    return out


def test_texts_that_are_altered_come_first(spark):
    paths = vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model")
    df = spark.createDataFrame([(1, "▁"), (2, "a▁b"), (3, "unbelievable x")], "doc_id int, text string").coalesce(1)
    found = {r["doc_id"]: r for r in alignment.align(df, *paths).collect()}
    assert found[1]["n_links"] == found[2]["n_links"] == 0
    assert found[3]["n_groups"] > 1 and found[3]["n_best"] == found[3]["count_sum"] == found[3]["n_links"] > 1


@pytest.mark.parametrize("fan", [64, 2])
def test_alignment_matches_whole_texts(spark, monkeypatch, fan):
    monkeypatch.setattr(alignment, "FAN", fan)
    monkeypatch.setattr(alignment, "BLOCK_BYTES", 20_000)
    paths = vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model")
    with open(paths[0], encoding="utf-8") as one, open(paths[1], "rb") as two:
        tools = alignment.Tokenizers(one.read(), two.read())
    rows = made_up_texts()
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, text string, n_a string").repartition(5)
    found = alignment.align(df, *paths)
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    wanted = plain_alignment([t for _, t in rows], tools.first, tools.second, tools.first_bytes, tools.second_bytes)
    assert Counter(map(tuple, found.collect())) == Counter((i, *w) for (i, _), w in zip(rows, wanted, strict=True))
    assert alignment.align(df.limit(0), *paths).collect() == []
