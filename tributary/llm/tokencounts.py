"""Count the tokens of texts under a byte-level vocabulary without making them.

Texts are split into pre-tokens as the vocabulary's library does.  The
distinct pre-tokens of a batch lie one after another in one array of symbols,
at first one for each byte.  In every step each sequence joins all places of
its own lowest-ranked pair, all sequences at once; what is left in the end is
the number of tokens.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import regex
from pyspark.sql import DataFrame

from tributary.llm.bytelevel import byte_of_character, piece_bytes
from tributary.llm.common import map_texts

# How byte-level vocabularies split texts.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Characters whose class (letter, number, space) no Unicode version has changed; texts with others are split by the library.
SETTLED = regex.compile(r"[\x00-\u052F\u2000-\u206F\u3040-\u3096\u30A1-\u30FA\u4E00-\u9FA5\uAC00-\uD7A3]*+")
# A blank between two words always begins a pre-token, so long texts are cut there.
CUT = regex.compile(r"(?<=\S) (?=\S)")
CHUNK = 1 << 20
# Pre-tokens remembered by a task.
REMEMBERED = 1_000_000
NEVER = np.iinfo(np.int32).max


class Merges:
    """The merges of a byte-level vocabulary, looked up by pairs of symbols."""

    def __init__(self, vocabulary: str) -> None:
        """``vocabulary`` is the text of a tokenizer file (JSON) with a byte-level model and no normalizer."""
        file = json.loads(vocabulary)
        model, splitter = file["model"], file.get("pre_tokenizer") or {}
        if file.get("normalizer") or splitter.get("type") != "ByteLevel" or splitter.get("add_prefix_space") or not splitter.get("use_regex", True):
            raise ValueError("only byte-level vocabularies without normalizer and added blank are counted")
        self.special = [t["content"] for t in file.get("added_tokens", [])]
        if any(t[k] for t in file.get("added_tokens", []) for k in ("single_word", "lstrip", "rstrip")):
            raise ValueError("special tokens that take in neighbouring text aren't supported")
        table = byte_of_character()
        symbols = {c: b for c, b in table.items()}
        pairs = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        for left, right in pairs:
            # Each merge makes a symbol of its own; so a pair that appears later never ranks before the one that made it.
            if symbols.setdefault(left + right, len(symbols)) != len(symbols) - 1:
                raise ValueError(f"two merges make {left + right!r}")
        self.size = len(symbols)
        keys = np.array([symbols[a] * self.size + symbols[b] for a, b in pairs], np.int64)
        self.ranks = np.argsort(keys, kind="stable").astype(np.int32)
        self.keys = keys[self.ranks]
        # Bytes that stand next to each other in no symbol are never joined.
        self.joined = np.zeros((256, 256), bool)
        for left, right in pairs:
            self.joined[table[left[-1]], table[right[0]]] = True

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, NEVER for pairs that don't merge."""
        if not len(self.keys):
            return np.full(len(left), NEVER, np.int32)
        wanted = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], NEVER)

    def count(self, words: list[bytes]) -> np.ndarray:
        """The number of symbols that are left of each word (one byte at least) after all merges."""
        symbols = np.frombuffer(b"".join(words), np.uint8).astype(np.int32)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        first = np.zeros(len(symbols), bool)
        first[np.cumsum(lengths) - lengths] = True
        word = np.cumsum(first) - 1
        first[1:] |= ~self.joined[symbols[:-1], symbols[1:]]
        counts = np.zeros(len(words), np.int64)
        # ranks[i] belongs to the pair that symbol i begins.
        ranks = np.full(len(symbols), NEVER, np.int32)
        inner = np.flatnonzero(~first[1:])
        ranks[inner] = self.rank(symbols[inner], symbols[inner + 1])
        while len(symbols):
            starts = np.flatnonzero(first)
            sizes = np.diff(np.append(starts, len(symbols)))
            lowest = np.minimum.reduceat(ranks, starts)
            open_ = lowest != NEVER
            np.add.at(counts, word[starts[~open_]], sizes[~open_])
            keep = np.repeat(open_, sizes)
            symbols, word, first, ranks = symbols[keep], word[keep], first[keep], ranks[keep]
            hits = np.flatnonzero(ranks == np.repeat(lowest[open_], sizes[open_]))
            # Of overlapping places (a symbol repeated) every second one counts, from the left.
            new = np.append(True, np.diff(hits) > 1)[: len(hits)]
            hits = hits[(np.arange(len(hits)) - np.flatnonzero(new)[np.cumsum(new) - 1]) % 2 == 0]
            symbols[hits] = 256 + ranks[hits]
            left = np.ones(len(symbols), bool)
            left[hits + 1] = False
            changed = np.zeros(len(symbols), bool)
            changed[hits] = True
            changed[hits[~first[hits]] - 1] = True
            # The symbol before may itself have gone into the one before it.
            gone = np.flatnonzero(changed & ~left)
            changed[gone - 1] = True
            symbols, word, first, ranks, changed = symbols[left], word[left], first[left], ranks[left], changed[left]
            at = np.flatnonzero(changed)
            ranks[at] = NEVER
            at = at[at + 1 < len(symbols)]
            at = at[~first[at + 1]]
            ranks[at] = self.rank(symbols[at], symbols[at + 1])
        return counts


def chunks(text: str, size: int = CHUNK) -> Iterator[str]:
    """A text in parts that are split on their own as they are within it."""
    at = 0
    while len(text) - at > size:
        cut = CUT.search(text, at + size)
        if cut is None:
            break
        yield text[at : cut.start()]
        at = cut.start()
    yield text[at:]


def count_tokens(df: DataFrame, vocabulary: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` of each whole text.

    ``vocabulary`` is the path of a tokenizer file (JSON) that the driver can
    read.  Special strings inside texts are one token each; none are added,
    nothing is truncated or padded.  Null and empty texts have no tokens.
    Repeated rows each come back; ``keep`` names the columns to return, all
    when None, and columns with the names of the new ones are replaced.
    """
    with open(vocabulary, encoding="utf-8") as file:
        content = file.read()
    Merges(content)  # unsuitable files fail here, not in tasks

    state: dict = {}

    def compute(texts: list[bytes | None]) -> list:
        if not state:
            from tokenizers import Tokenizer

            merges = Merges(content)
            special = regex.compile("|".join(map(regex.escape, sorted(merges.special, key=len, reverse=True))) or r"(?!)")
            state.update(merges=merges, special=special, splitter=Tokenizer.from_str(content).pre_tokenizer, known={})
        known, splitter = state["known"], state["splitter"]
        sizes, totals = [], []

        def words_of(part: str) -> list[str]:
            if SETTLED.fullmatch(part):
                return SPLIT.findall(part)
            return [part[a:b] for _, (a, b) in splitter.pre_tokenize_str(part)]

        for raw in texts:
            body = (raw or b"").decode("utf-8", "replace")
            total, at = 0, 0
            ends = [*((m.start(), m.end()) for m in state["special"].finditer(body)), (len(body), None)]
            for start, after in ends:
                for part in chunks(body[at:start]):
                    words = words_of(part)
                    new = list(set(words).difference(known))
                    if new:
                        if len(known) > REMEMBERED:
                            known.clear()
                            new = list(set(words))
                        known.update(zip(new, state["merges"].count([w.encode() for w in new]).tolist(), strict=True))
                    total += sum(map(known.__getitem__, words))
                total += after is not None
                at = after
            sizes.append(len(raw or b""))
            totals.append(total)
        return [sizes, totals]

    return map_texts(df, text, compute, "n_bytes bigint, n_tokens bigint", keep)
