"""Find passages of test sets in documents with Aho-Corasick automata.

Words are runs of ASCII letters and digits (A-Z lower-cased) and of other
Unicode characters.  Every ``WINDOW`` consecutive words of an item are one
pattern; an item with fewer words is one pattern as a whole.
"""

from __future__ import annotations

import re
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.llm.common import map_texts

WINDOW = 10
# Words of test items in one automaton; a larger test set is split over several, each scanned for in turn.
MAX_AUTOMATON_WORDS = 500_000

_BREAKS = bytes(i for i in range(128) if not (48 <= i <= 57 or 65 <= i <= 90 or 97 <= i <= 122))
_TO_WORDS = bytes.maketrans(_BREAKS + bytes(range(65, 91)), b" " * len(_BREAKS) + bytes(range(97, 123)))
_WORD = re.compile("[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+")
_PASSAGES = "array<struct<first:bigint,last:bigint,start:bigint,end:bigint>>"
_OUTPUT = f"n_words bigint, items array<string>, passages {_PASSAGES}"


def words_of(text: bytes) -> list[bytes]:
    """The normalised words of a UTF-8 text."""
    return text.translate(_TO_WORDS).split()


def windows_of(text: bytes, window: int = WINDOW) -> set[bytes]:
    """The patterns of a test item: its windows of words, joined and framed by spaces."""
    words = words_of(text)
    return {b" %s " % b" ".join(words[i : i + window]) for i in range(max(1, len(words) - window + 1))} if words else set()


def _scanner(items: list[tuple[str | None, bytes]], window: int):
    """A function that scans a batch of texts for the windows of ``items``."""
    patterns: dict[bytes, set] = {}
    for item, text in items:
        for pattern in windows_of(text, window):
            patterns.setdefault(pattern, set()).add(item)

    def automaton():
        import ahocorasick

        # Latin-1 maps each byte to one character, so places in the scanned text are byte offsets.
        found = ahocorasick.Automaton()
        for pattern, owners in patterns.items():
            found.add_word(pattern.decode("latin-1"), (len(pattern), pattern.count(b" ") - 1, owners))
        if patterns:
            found.make_automaton()
        return found

    built = []

    def passages(text: bytes, hits: set[tuple[int, int]]) -> list[dict]:
        """Merge hit word ranges and map them to code points of the original text."""
        merged: list[list[int]] = []
        for first, last in sorted(hits):
            if merged and first <= merged[-1][1] + 1:
                merged[-1][1] = max(last, merged[-1][1])
            else:
                merged.append([first, last])
        places = [m.span() for m in _WORD.finditer(text.decode("utf-8", "replace"))]
        return [{"first": a, "last": b, "start": places[a][0], "end": places[b][1]} for a, b in merged]

    def scan(texts: list[bytes | None]) -> list:
        if not built:
            built.append(automaton())
        n_words, found_items, found_passages = [], [], []
        for text in texts:
            words = words_of(text) if text else []
            hits: set[tuple[int, int]] = set()
            owners: set = set()
            if words and patterns:
                ends = None
                joined = " %s " % b" ".join(words).decode("latin-1")
                for end, (_, size, items_hit) in built[0].iter(joined):
                    ends = ends or {e: i for i, e in enumerate(accumulate((len(w) + 1 for w in words)))}
                    last = ends[end]
                    hits.add((last - size + 1, last))
                    owners |= items_hit
            n_words.append(len(words))
            found_items.append(sorted(x for x in owners if x is not None))
            found_passages.append(passages(text, hits) if hits else [])
        return [n_words, found_items, found_passages]

    return scan


def find_test_passages(
    df: DataFrame,
    tests: DataFrame,
    text: str = "text",
    test_id: str = "item_id",
    test_text: str = "text",
    keep: list[str] | None = None,
    window: int = WINDOW,
    max_words: int = MAX_AUTOMATON_WORDS,
) -> DataFrame:
    """Add what each whole text holds of the test items.

    n_words; n_hit (words inside any occurring window); items (ids with an
    occurring window, as sorted distinct strings); passages (merged stretches:
    first and last word, start and end in code points of the original text).  Null and empty texts have no words and
    no hits; null or empty test items match nothing; an item without an id
    makes hits but isn't listed.  Repeated rows on either side are fine.
    """
    tests = tests.select(tests[test_id].cast("string").alias("item"), tests[test_text].cast("binary").alias("body"))
    tests = tests.where("body is not null").distinct()
    size = tests.agg(F.sum(F.octet_length("body") / 4)).first()[0] or 0
    shards = int(size // max_words) + 1
    kept = [c for c in (df.columns if keep is None else keep) if c not in ("n_words", "n_hit", "items", "passages")]
    if shards == 1:
        found = map_texts(df, text, _scanner(_rows(tests), window), _OUTPUT, kept)
    else:
        found = _scan_shards(df, tests, text, kept, window, shards)
    n_hit = F.aggregate("passages", F.lit(0).cast("bigint"), lambda n, p: n + p["last"] - p["first"] + 1)
    return found.withColumn("n_hit", n_hit)


def _rows(tests: DataFrame) -> list[tuple[str | None, bytes]]:
    """The test items of one automaton, whose size is bounded."""
    return [(r["item"], bytes(r["body"])) for r in tests.collect()]


def _scan_shards(df: DataFrame, tests: DataFrame, text: str, keep: list[str], window: int, shards: int) -> DataFrame:
    """One scan for each part of the test set, so that no automaton exceeds its bound, merged row by row."""
    df = df.select(df[text].alias("\0body"), *[df[c] for c in keep])
    for k in range(shards):
        part = tests.where(F.pmod(F.xxhash64("item", "body"), F.lit(shards)) == k)
        df = map_texts(df, "\0body", _scanner(_rows(part), window), _OUTPUT)
        df = df.withColumnsRenamed({"items": f"\0items{k}", "passages": f"\0passages{k}"})

    def together(name: str) -> Column:
        return F.flatten(F.array(*[f"\0{name}{k}" for k in range(shards)]))

    def join(merged: Column, x: Column) -> Column:
        last = F.element_at(merged, -1)
        longer = F.struct(last["first"].alias("first"), F.greatest(last["last"], x["last"]).alias("last"), last["start"].alias("start"), F.greatest(last["end"], x["end"]).alias("end"))
        touches = (F.size(merged) > 0) & (x["first"] <= F.try_element_at(merged, F.lit(-1))["last"] + 1)
        return F.when(touches, F.array_append(F.slice(merged, 1, F.greatest(F.size(merged) - 1, F.lit(0))), longer)).otherwise(F.array_append(merged, x))

    passages = F.aggregate(F.array_sort(together("passages")), F.array().cast(_PASSAGES), join)
    return df.select(*keep, "n_words", F.array_sort(F.array_distinct(together("items"))).alias("items"), passages.alias("passages"))
