"""Quality classification with hierarchical empirical Bayes.

A logistic model reads surface features of a document: how much of it is
letters, punctuation or capitals, and how often words and lines repeat.  Its
evidence is combined with what is known of the place the document comes
from.  The mean evidence of each host is shrunk toward the overall mean, and
that of each path toward its host, the more so the fewer documents there are;
how much is estimated from the spread between hosts and between paths.

Only sums per path are shuffled, after partial aggregation, so a host with a
third of all documents is no burden.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import stored, text_udf

#: Groups of bytes whose share of a text is a feature: lower case and non-ASCII letters, capitals, digits, white space, other.
GROUPS = np.array([3 if b in (9, 10, 11, 12, 13, 32) else 2 if 48 <= b <= 57 else 1 if 65 <= b <= 90 else 0 if 97 <= b <= 122 or b >= 128 else 4 for b in range(256)])
LEAST_SPREAD = 1e-6


def features(text: str) -> list[float]:
    """Surface features of a text, each between 0 and about 1."""
    raw = text.encode("utf-8", "replace")
    n = max(len(raw), 1)
    share = np.bincount(GROUPS, np.bincount(np.frombuffer(raw, np.uint8), minlength=256), 5) / n
    words, lines = raw.split(), raw.split(b"\n")
    counts, total = Counter(words), max(len(words), 1)
    top = max(counts.values(), default=0) / total if len(words) > 20 else 0.0
    ends = sum(not w[-1:].isalnum() and w[-1] < 128 for w in words) / total
    return [*share, np.sqrt(share[4]), len(counts) / total, top, 1 - len(set(lines)) / max(len(lines), 1), ends, min(np.log1p(len(words)) / 10, 2), min(sum(map(len, counts)) / max(len(counts), 1) / 20, 2)]


@dataclass
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def probability(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.mean) / self.scale, -8, 8)
        return 1 / (1 + np.exp(-np.clip(z @ self.weights[1:] + self.weights[0], -30, 30)))


def fit(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> QualityModel:
    """Logistic regression by Newton's method."""
    model = QualityModel(x.mean(axis=0), x.std(axis=0) + 1e-3, np.zeros(x.shape[1] + 1))
    z = np.column_stack([np.ones(len(x)), np.clip((x - model.mean) / model.scale, -8, 8)])
    penalty = ridge * np.eye(z.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(z @ model.weights, -30, 30)))
        slope = z.T @ (y - p) - penalty @ model.weights
        model.weights = model.weights + np.linalg.solve(z.T @ (z * (p * (1 - p))[:, None]) + penalty, slope)
    return model


def text_features(text: Column) -> Column:
    @text_udf("array<double>")
    def measure(texts: pd.Series) -> pd.Series:
        return pd.Series([features(t or "") for t in texts], dtype=object)

    return measure(text)


def train(rows: DataFrame, sample: int = 20_000) -> QualityModel | None:
    """Fit the document model on about ``sample`` labelled rows (``features``, ``good``); None without any."""
    known = rows.where("good is not null")
    n = known.count()
    if not n:
        return None
    chosen = known.select("features", F.col("good").cast("double")).sample(min(1.0, sample / n), 9).collect()
    return fit(np.array([r[0] for r in chosen]), np.array([r[1] for r in chosen])) if chosen else None


def document_score(measured: Column, model: QualityModel | None) -> Column:
    """The document model's probability of good quality; 0.5 without a model."""
    if model is None:
        return F.lit(0.5)

    @text_udf("double")
    def score(x: pd.Series) -> pd.Series:
        return pd.Series(model.probability(np.stack(x.to_list())) if len(x) else [], dtype="float64")

    return score(measured)


def shrunk(total: Column, n: Column, prior: Column, strength: Column) -> Column:
    """The mean of a group's evidence, drawn toward ``prior`` as by ``strength`` further documents."""
    return (total + prior * strength) / (n + strength)


def strength_of(groups: DataFrame, mean: Column, prior: Column) -> float:
    """How many documents the prior of ``groups`` is worth, by the method of moments.

    Groups that differ no more than chance allows get a strong prior.
    """
    within = F.sum(prior * (1 - prior)) / F.count("*")
    spread = F.sum(F.col("n") * (mean - prior) ** 2) / F.sum("n") - within * F.count("*") / F.sum("n")
    inner, between = groups.agg(within, spread).first()
    return 1.0 if inner is None else float(np.clip(inner / max(between, LEAST_SPREAD), 1.0, 10_000.0))


def site_posteriors(scored: DataFrame) -> DataFrame:
    """``host, path, posterior, overall`` from all documents' evidence ``p``."""
    paths = stored(scored.groupBy("host", "path").agg(F.sum("p").alias("total"), F.count("*").alias("n")), "quality_paths")
    overall = paths.agg(F.sum("total") / F.sum("n")).first()[0] or 0.5
    hosts = paths.groupBy("host").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    mean, prior = F.col("total") / F.col("n"), F.lit(overall)
    hosts = hosts.select("host", shrunk(F.col("total"), F.col("n"), prior, F.lit(strength_of(hosts, mean, prior))).alias("host_posterior"))
    known = paths.join(hosts, paths["host"].eqNullSafe(hosts["host"])).drop(hosts["host"])
    strength = F.lit(strength_of(known, mean, F.col("host_posterior")))
    return known.select("host", "path", shrunk(F.col("total"), F.col("n"), F.col("host_posterior"), strength).alias("posterior"), prior.alias("overall"))


def logit(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(p / (1 - p))


def classify(docs: DataFrame, labels: DataFrame, host: str, path: str, text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id, document_score, site_posterior, quality, good``.

    ``labels`` holds ``doc_id`` and ``quality`` (1 for good).  ``host`` and
    ``path`` are columns of ``docs``; nulls form groups of their own.  The
    result adds the log-odds of the document and of its place, less those of
    the whole corpus, so that what all share does not count twice.
    """
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg((F.avg("quality") >= 0.5).alias("good"))
    rows = docs.select("doc_id", F.col(host).alias("host"), F.col(path).alias("path"), text_features(F.col(text)).alias("features"))
    rows = stored(rows.join(known, "doc_id", "left"), "quality_features")
    scored = rows.select("doc_id", "host", "path", document_score(F.col("features"), train(rows)).alias("p"))
    sites = site_posteriors(scored).withColumnsRenamed({"host": "site", "path": "part"})
    both = scored.join(sites, scored["host"].eqNullSafe(sites["site"]) & scored["path"].eqNullSafe(sites["part"]))
    odds = logit(F.col("p")) + logit(F.col("posterior")) - logit(F.col("overall"))
    quality = 1 / (1 + F.exp(-odds))
    return both.select("doc_id", F.col("p").alias("document_score"), F.col("posterior").alias("site_posterior"), quality.alias("quality"), (quality >= 0.5).alias("good"))
