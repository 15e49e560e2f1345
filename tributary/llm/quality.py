"""Document quality from the text and from the company it keeps.

A linear classifier gives each document's own evidence.  Hierarchical
empirical Bayes adds that of its host and of its path on the host: means over
all their documents, shrunk towards the level above the more, the fewer
documents there are.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.llm.common import map_texts, shared_table
from tributary.llm.linear import bounded_sample, fit_svm, margins, sample_features

# Labelled documents per class that the classifier is fitted on.
SAMPLE_PER_CLASS = 1_500
_LEAST, _MOST = 1e-4, 1 - 1e-4


def _logit(p: Column) -> Column:
    bounded = F.least(F.greatest(p, F.lit(_LEAST)), F.lit(_MOST))
    return F.log(bounded / (1 - bounded))


def document_evidence(df: DataFrame, labels: DataFrame, text: str, doc_id: str, label: str, keep: list[str], per_class: int) -> DataFrame:
    """Add ``evidence``, the chance that a document is good by its text alone; a null or empty text has 0."""
    known = labels.select(labels[doc_id].alias("key"), (labels[label] > 0).alias("good")).dropna()
    # The sample is drawn from the labels, so that only its own few rows meet the texts.
    chosen = F.broadcast(bounded_sample(known, "good", F.col("key"), per_class))
    labelled = df.select(df[doc_id].alias("key"), df[text].alias("body")).join(chosen, "key")
    features, good = sample_features(labelled, "body", "good")
    good = np.array(good, bool)
    both = good.any() and not good.all()
    weights, bias = fit_svm(features, good) if both else (np.zeros(features.shape[1]), 0.0)

    def compute(texts: list[bytes | None]) -> list:
        sure = 1 / (1 + np.exp(-3 * np.clip(margins(texts, weights[:, None], np.array([bias]))[:, 0], -10, 10)))
        return [np.where([bool(t) for t in texts], sure, 0.0).tolist()]

    return map_texts(df, text, compute, "evidence double", keep)


def _strength(groups: DataFrame, mean: float) -> float:
    """How many documents the level above is worth, from how far group means spread beyond chance."""
    spread = groups.agg(
        F.sum(F.col("n") * F.pow(F.col("total") / F.col("n") - mean, 2)) / F.sum("n"),
        F.sum(F.col("squares") / F.col("n") - F.pow(F.col("total") / F.col("n"), 2)) / F.count("*"),
        F.count("*") / F.sum("n"),
    ).first()
    between, within, share = (x or 0.0 for x in spread)
    excess = max(between - within * share, 1e-9)
    return float(np.clip(within / excess, 1.0, 1e6))


def score_documents(
    df: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    text: str = "text",
    doc_id: str = "doc_id",
    label: str = "quality",
    per_class: int = SAMPLE_PER_CLASS,
) -> DataFrame:
    """One row per document: its id, evidence, host_mean, path_mean, score (0 to 1) and good (score of 0.5 or more).

    ``labels`` holds ids and a label above 0 for good documents.  A null host
    or path is a group of its own; without labels of both kinds all texts
    count alike; a null or empty text has evidence 0.  Repeated rows each come back.
    """
    rows = df.select(df[doc_id], df[text], F.coalesce(host.cast("string"), F.lit("")).alias("host"), F.coalesce(path.cast("string"), F.lit("")).alias("path"))
    scored = shared_table(document_evidence(rows, labels, text, doc_id, label, [doc_id, "host", "path"], per_class), "evidence")
    sums = (F.count("*").alias("n"), F.sum("evidence").alias("total"), F.sum(F.pow("evidence", F.lit(2))).alias("squares"))
    paths = shared_table(scored.groupBy("host", "path").agg(*sums), "paths")
    hosts = paths.groupBy("host").agg(*[F.sum(c).alias(c) for c in ("n", "total", "squares")])
    mean = hosts.agg(F.sum("total") / F.sum("n")).first()[0] or 0.0
    worth, path_worth = _strength(hosts, mean), _strength(paths, mean)
    host_means = hosts.select("host", ((F.col("total") + worth * mean) / (F.col("n") + worth)).alias("host_mean"))
    path_mean = (F.col("total") + path_worth * F.col("host_mean")) / (F.col("n") + path_worth)
    means = paths.join(host_means, "host").select("host", "path", "host_mean", path_mean.alias("path_mean"))
    odds = _logit(F.col("evidence")) + _logit(F.col("path_mean")) - _logit(F.lit(mean))
    score = 1 / (1 + F.exp(-odds))
    return scored.join(means, ["host", "path"]).select(doc_id, "evidence", "host_mean", "path_mean", score.alias("score"), (score >= 0.5).alias("good"))
