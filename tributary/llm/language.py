"""Language identification in two steps: the family first, then the language within it.

Families are told apart by linear classifiers, each pair of languages in a
family by a linear support vector machine of its own; the pairs vote.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.common import map_texts
from tributary.llm.linear import bounded_sample, fit_svm, margins, sample_features

# Families by ISO 639-1 code; a language that isn't listed is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "is"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca"),
    "slavic": ("ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr"),
}
UNKNOWN = "und"
# Labelled rows per language that the classifiers are fitted on.
SAMPLE_PER_LANGUAGE = 600

_ASCII_LETTER = re.compile(rb"[A-Za-z]")


@dataclass
class Model:
    """Languages by family, and for every pair (of families, or of languages in one) a column of weights."""

    groups: list[list[str]]
    pairs: list[tuple[tuple[str, ...], tuple[str, ...]]]
    weights: np.ndarray
    bias: np.ndarray


def has_letter(text: bytes | None) -> bool:
    """Whether a UTF-8 text holds a letter of any script."""
    return bool(text) and (bool(_ASCII_LETTER.search(text)) or (not text.isascii() and any(map(str.isalpha, text.decode("utf-8", "replace")))))


def fit(df: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", per_language: int = SAMPLE_PER_LANGUAGE) -> Model:
    """Fit on a bounded sample of labelled rows; rows with a null label or text take no part."""
    labelled = df.select(df[key].alias("key"), df[text].alias("text"), df[lang].alias("lang")).dropna(subset=["text", "lang"])
    features, labels = sample_features(bounded_sample(labelled, "lang", F.col("key"), per_language), "text", "lang")
    names = np.array(labels, dtype=object)
    family = {code: name for name, codes in FAMILIES.items() for code in codes}
    groups: dict[str, list[str]] = {}
    for code in sorted(set(labels)):
        groups.setdefault(family.get(code, code), []).append(code)
    members = [tuple(codes) for codes in groups.values()]
    pairs = list(combinations(members, 2))
    for codes in members:
        pairs += [((a,), (b,)) for a, b in combinations(codes, 2)]
    fitted = []
    for first, second in pairs:
        one, rest = np.isin(names, first), np.isin(names, second)
        fitted.append(fit_svm(features[one | rest], one[one | rest]))
    weights = np.array([w for w, _ in fitted]).reshape(len(pairs), features.shape[1]).T
    return Model([list(m) for m in members], pairs, weights, np.array([b for _, b in fitted]))


def _vote(sides: list, pairs: dict, row: np.ndarray) -> tuple:
    """The side that wins most of its duels (ties: by margin), and how clearly: its least certain duel, 0 to 1."""
    votes = {s: [0, 0.0, 1.0] for s in sides}
    for (a, b), column in pairs.items():
        if a in votes and b in votes:
            for side, margin in ((a, row[column]), (b, -row[column])):
                sure = 1 / (1 + np.exp(-2 * np.clip(margin, -20, 20)))
                votes[side] = [votes[side][0] + (margin > 0), votes[side][1] + margin, min(votes[side][2], sure)]
    best = max(sides, key=lambda s: votes[s][:2])
    return best, votes[best][2]


def predict(df: DataFrame, model: Model, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``has_letters`` from each whole text.

    A null text, or one without any letter, is ``und`` with score 0, and so
    is every text if nothing labelled was there to learn from.
    """
    columns = {pair: i for i, pair in enumerate(model.pairs)}
    families = [tuple(g) for g in model.groups]

    def compute(texts: list[bytes | None]) -> list:
        rows = margins(texts, model.weights, model.bias) if model.pairs else np.zeros((len(texts), 0))
        languages, scores, lettered = [], [], [has_letter(t) for t in texts]
        for letters, row in zip(lettered, rows, strict=True):
            if not families or not letters:
                languages.append(UNKNOWN)
                scores.append(0.0)
                continue
            group, sure = _vote(families, columns, row)
            language, surer = _vote([(code,) for code in group], columns, row)
            languages.append(language[0])
            scores.append(float(sure * surer))
        return [languages, scores, lettered]

    return map_texts(df, text, compute, "lang_pred string, score double, has_letters boolean", keep)
