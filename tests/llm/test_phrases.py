"""Phrases and their scores against a version that counts every run of words."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from tributary.llm import phrases


def plain_collocations(rows: list[tuple], minimum: int, top: int) -> list[tuple]:
    runs: dict[str, Counter] = defaultdict(Counter)
    totals: Counter = Counter()
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 6):
                runs[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, counts in runs.items():
        wanted = {p: n for p, n in counts.items() if len(p) > 1 and n >= minimum}
        inner = {p[i:j] for p, n in wanted.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and counts[p[i:j]] == n}
        scored = []
        for phrase, a in wanted.items():
            if phrase not in inner:
                cuts = [(1000 * a * totals[lang] // (counts[phrase[:k]] * counts[phrase[k:]]), k) for k in range(1, len(phrase))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(phrase).encode(), counts[phrase[:k]], counts[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def made_up_rows() -> list[tuple]:
    rng = random.Random(4)
    words = ["The", "of", "état", "x\x01", "x", "a-b", "東京", "\x00", "new", "york", "city", "hall"]
    rows: list[tuple] = [(None, "en"), ("", None), (" \t ", "en"), ("...\r\n", "xx"), ("of", "en"), ("a a a a a a a a", "en")]
    for _ in range(400):
        text = "".join(rng.choice(words) + rng.choice([" "] * 12 + ["\t", "  ", ". ", ",", "\n", " ; "]) for _ in range(rng.randrange(40)))
        rows.append((text, rng.choice(["en", "en", "de", None])))
    rows += [("Passage that stands in many documents word for word", "en")] * 40
    return rows + [("new york city hall " * 3_000, "de")]


@pytest.mark.parametrize(("minimum", "top"), [(8, 2000), (30, 7)])
def test_phrases_match_a_full_count(spark, monkeypatch, minimum, top):
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 9_000)
    monkeypatch.setattr(phrases, "GROUP_BYTES", 20_000)
    monkeypatch.setattr(phrases, "CHUNK", 1_000)
    rows = made_up_rows()
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, n int, words string").repartition(3)
    found = phrases.collocations(df, minimum, top)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    wanted = plain_collocations(rows, minimum, top)
    assert len(wanted) > 10 and sorted(map(tuple, found.collect())) == wanted


def test_no_rows_and_no_frequent_words(spark):
    schema = "text string, lang string"
    assert phrases.collocations(spark.createDataFrame([], schema)).collect() == []
    assert phrases.collocations(spark.createDataFrame([("rare words", "en"), (None, None)], schema)).collect() == []


def test_scores_beyond_64_bits(spark):
    """1000 * a * n passes 64 bits for counts of a very large corpus."""
    a, n, part = 3_000_000_007, 9_000_000_000_000, 4_000_000_011
    row = spark.sql(f"select (cast({a} as decimal(38, 0)) * 1000 * {n}L) div (cast({part} as decimal(38, 0)) * {part}L) as score").first()
    assert row["score"] == 1000 * a * n // (part * part)
