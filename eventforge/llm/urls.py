"""URL filtering by rules and by the likelihood ratio of two character models.

Rules name a host and a path prefix.  URLs that no rule covers are judged by
how much better a model of accepted URLs predicts them than a model of
rejected ones.  Both are Markov models of variable order: the chance of a
character after its last few is mixed with its chance after fewer (Witten-
Bell), so a rare context leans on a shorter one.  The difference of the two
log-likelihoods is divided by the length, and the threshold is the one that
best separates a fifth of the labelled URLs, judged by models that had not seen
them.  Every labelled URL is counted, and every one of that fifth is scored, on
the cluster.  The counts are kept in a fixed number of slots, found
by a hash of the context, so a model has the same size for any number of URLs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ORDER = 5
#: Slots for the counts of each order; contexts that share one are counted together.
SLOTS = 2**17
VERDICTS = ("allow", "block")
#: Ranges of scores, per unit, within which held-back URLs are put in order.
BINS = 1_000
PAD = b"\n" * ORDER
PRIME = np.uint64(1099511628211)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """Column ``struct<rule, verdict>`` of the longest rule that fits, or null.

    A rule such as ``example.net/en/`` fits its host and all subdomains when the path starts with ``/en/``.
    """
    fits = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule, verdict in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        name, slash, prefix = rule.partition("/")
        fit = ((host == name) | host.endswith("." + name)) & path.startswith(slash + prefix)
        fits = F.when(fit, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fits)
    return fits


def contexts(urls: list[str]) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """The characters of all URLs, a hash of the context of each for every order, and each URL's length."""
    parts = [u.encode("utf-8", "replace") + b"\n" for u in urls]
    b = np.frombuffer(b"".join(PAD + p for p in parts), np.uint8).astype(np.uint64)
    lengths = np.array([len(p) for p in parts])
    real = np.ones(len(b), bool)
    real[(np.cumsum(lengths + ORDER) - lengths - ORDER)[:, None] + np.arange(ORDER)] = False
    at, code, codes = np.flatnonzero(real), np.zeros(int(real.sum()), np.uint64), []
    for order in range(ORDER + 1):
        codes.append(code)
        if order < ORDER:
            code = (code + b[at - order - 1] + np.uint64(1)) * PRIME
    return b[at], codes, lengths


def pair(code: np.ndarray, char: np.ndarray) -> np.ndarray:
    return (code ^ (char + np.uint64(257)) * np.uint64(0x9E3779B97F4A7C15)) * PRIME


def slot(keys: np.ndarray) -> np.ndarray:
    return (keys % np.uint64(SLOTS)).astype(np.int64)


Counts = list[tuple[np.ndarray, np.ndarray, np.ndarray]]


def counted(urls: list[str]) -> Counts:
    """For each order the distinct pairs of context and next character: context, pair and count."""
    char, codes, _ = contexts(urls)
    found = []
    for code in codes:
        keys, first, n = np.unique(pair(code, char), return_index=True, return_counts=True)
        found.append((code[first], keys, n))
    return found


@dataclass
class MarkovModel:
    """For every order and slot how often its pairs and its contexts occur, and how many kinds of pairs its contexts have."""

    pairs: np.ndarray
    totals: np.ndarray
    kinds: np.ndarray

    @classmethod
    def of(cls, counts: Counts) -> MarkovModel:
        tables = [(np.bincount(slot(key), n, SLOTS), np.bincount(slot(code), n, SLOTS), np.bincount(slot(code), minlength=SLOTS)) for code, key, n in counts]
        return cls(*map(np.stack, zip(*tables, strict=True)))

    def log_likelihood(self, char: np.ndarray, codes: list[np.ndarray]) -> np.ndarray:
        p = np.full(len(char), 1 / 256)
        for order, code in enumerate(codes):
            total, kinds = (t[order, slot(code)].astype(float) for t in (self.totals, self.kinds))
            n = np.minimum(self.pairs[order, slot(pair(code, char))], total)
            p = np.where(total > 0, (n + kinds * p) / np.maximum(total + kinds, 1), p)
        return np.log(p)


@dataclass
class UrlModel:
    accepted: MarkovModel
    rejected: MarkovModel
    threshold: float = 0.0

    def scores(self, urls: list[str]) -> np.ndarray:
        """Log-likelihood difference per character; above the threshold a URL looks accepted."""
        if not urls:
            return np.zeros(0)
        char, codes, lengths = contexts(urls)
        gain = self.accepted.log_likelihood(char, codes) - self.rejected.log_likelihood(char, codes)
        return np.add.reduceat(gain, np.cumsum(lengths) - lengths) / lengths


def best_threshold(model: UrlModel, accepted: list[str], rejected: list[str]) -> float:
    """The score that best separates URLs that ``model`` has not seen."""
    good, bad = (np.sort(model.scores(u)) for u in (accepted, rejected))
    tried = np.unique(np.concatenate([good, bad]))
    right = (len(good) - np.searchsorted(good, tried)) / len(good) + np.searchsorted(bad, tried) / len(bad)
    best = tried[right >= right.max() - 1e-12]
    below = tried[tried < best[0]]
    return float((best[0] + below[-1]) / 2 if len(below) else best[0])


def fit(accepted: list[str], rejected: list[str]) -> UrlModel | None:
    """Train on four fifths of the URLs and set the threshold on the rest."""
    if min(len(accepted), len(rejected)) < 5:
        return None
    part = lambda urls, rest: [u for k, u in enumerate(urls) if (k % 5 == 0) == rest]
    model = UrlModel(*(MarkovModel.of(counted(part(u, False))) for u in (accepted, rejected)))
    model.threshold = best_threshold(model, part(accepted, True), part(rejected, True))
    return model


def count_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``counted`` of each batch as rows, apart for each verdict and for URLs held back."""
    for rows in batches:
        for (verdict, held), urls in rows.groupby(["verdict", "held"])["url"]:
            for order, (code, key, n) in enumerate(counted(list(urls))):
                yield pd.DataFrame({"verdict": verdict, "held": held, "order": order, "context": code.view(np.int64), "pair": key.view(np.int64), "n": n})


def corpus_models(urls: DataFrame) -> dict[tuple[str, bool], MarkovModel]:
    """For each verdict a model of all ``urls`` and, under False, one of those that are not ``held`` back.

    The counts are summed on the cluster; what is collected is at most one row per slot.
    """
    found = urls.select("url", "verdict", "held").mapInPandas(count_batches, "verdict string, held boolean, order int, context long, pair long, n long")
    found = found.groupBy("verdict", "order", "context", "pair").agg(F.sum("n").alias("n"), F.sum(F.when(~F.col("held"), F.col("n")).otherwise(0)).alias("seen"))
    place = lambda column, is_pair: F.struct(F.lit(is_pair).alias("is_pair"), F.pmod(F.col(column), F.lit(SLOTS)).cast("int").alias("slot"))
    table = (found.withColumn("at", F.explode(F.array(place("pair", True), place("context", False)))).groupBy("verdict", "order", "at")
             .agg(F.sum("n").alias("n"), F.sum("seen").alias("seen"), F.count("*").alias("kinds"), F.count_if(F.col("seen") > 0).alias("seen_kinds"))
             .select("verdict", "order", "at.*", "n", "seen", "kinds", "seen_kinds").toArrow())
    column = {name: table[name].to_numpy() for name in table.column_names}
    models = {}
    for verdict in VERDICTS:
        for every, n, kinds in ((True, "n", "kinds"), (False, "seen", "seen_kinds")):
            tables = np.zeros((3, ORDER + 1, SLOTS), np.int64)
            for k, is_pair, values in ((0, True, n), (1, False, n), (2, False, kinds)):
                rows = (column["verdict"] == verdict) & (column["is_pair"] == is_pair)
                tables[k, column["order"][rows], column["slot"][rows]] = column[values][rows]
            models[verdict, every] = MarkovModel(*(t.astype(np.min_scalar_type(t.max())) for t in tables))  # small, as every task gets them
    return models


def separating_score(scored: DataFrame) -> float:
    """``best_threshold`` of a table ``verdict, score`` of any size that has both verdicts.

    Scores are put in order within narrow ranges, each of which returns one row: how many URLs
    it holds and the best of its scores, by what lies below it in the same range.
    """
    good, bad = (F.count_if(F.col("verdict") == v) for v in VERDICTS)
    n_good, n_bad = scored.agg(good, bad).first()
    below = Window.partitionBy("bin").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    gain = lambda good, bad: bad * n_good - good * n_bad  # what a threshold gets right, in whole numbers
    ranked = (scored.groupBy("score").agg(good.alias("good"), bad.alias("bad")).withColumn("bin", F.floor(F.col("score") * BINS))
              .withColumns({"gain": gain(*(F.coalesce(F.sum(c).over(below), F.lit(0)) for c in ("good", "bad"))), "last": F.max("score").over(below)}))
    best = F.max_by(F.struct("gain", "score", "last"), F.struct("gain", -F.col("score")))
    bins = ranked.groupBy("bin").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"), F.max("score").alias("top"), best.alias("best")).collect()
    most, threshold, before, top = None, 0.0, 0, None
    for b in sorted(bins):
        if most is None or before + b["best"]["gain"] > most:
            most, score = before + b["best"]["gain"], b["best"]["score"]
            last = top if b["best"]["last"] is None else b["best"]["last"]
            threshold = score if last is None else (score + last) / 2
        before, top = before + gain(b["good"], b["bad"]), b["top"]
    return threshold


def train(labelled: DataFrame) -> UrlModel | None:
    """Fit the models on all distinct URLs of each verdict (columns ``url``, ``verdict``).

    The threshold is set with a fifth of them, by models that leave these out.
    With fewer than five URLs of either verdict there is nothing to learn, and
    the result is None.
    """
    place = F.shiftright(F.xxhash64("url"), 11)  # a double holds it exactly, as the percentile needs
    rows = labelled.select("url", "verdict").where(F.col("url").isNotNull() & F.col("verdict").isin(*VERDICTS)).distinct().withColumn("place", place)
    fifth = {v: (n, end) for v, n, end in rows.groupBy("verdict").agg(F.count("*"), F.percentile_approx("place", 0.2)).collect()}
    if min(fifth.get(v, (0,))[0] for v in VERDICTS) < 5:
        return None
    held = F.lit(False)
    for v in VERDICTS:
        held |= (F.col("verdict") == v) & (F.col("place") <= fifth[v][1])
    rows = rows.withColumn("held", held)
    models = corpus_models(rows)
    unseen = rows.where("held").select("verdict", url_score(F.col("url"), UrlModel(*(models[v, False] for v in VERDICTS))).alias("score"))
    return UrlModel(*(models[v, True] for v in VERDICTS), separating_score(unseen))


def url_score(url: Column, model: UrlModel) -> Column:
    """The model's score of ``url`` relative to its threshold; null for a null URL."""
    @F.pandas_udf("double")
    def score(urls: pd.Series) -> pd.Series:
        known = urls.notna()
        found = pd.Series(np.nan, urls.index)
        found[known] = model.scores(list(urls[known])) - model.threshold
        return found

    return F.nanvl(score(url), F.lit(None).cast("double"))


def judge(pages: DataFrame, rules: list[tuple[str, str]], url: str = "url") -> DataFrame:
    """``pages`` reduced to ``page_id, url`` with ``host, path, rule, verdict, score``.

    The longest fitting rule decides.  Other URLs are allowed if their score
    is 0 or more; a null URL is blocked.  The models learn from the URLs that
    rules decide, and if those are of one kind only, the rest are allowed.
    """
    rows = pages.select("page_id", F.col(url).alias("url"))
    rows = rows.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))}).withColumn("by", longest_rule(F.col("host"), F.col("path"), rules))
    model = train(rows.select("url", F.col("by.verdict")))
    rows = rows.withColumn("score", url_score(F.col("url"), model) if model else F.when(F.col("url").isNotNull(), F.lit(0.0)))
    own = F.when(F.col("score") >= 0, "allow").otherwise("block")
    return rows.select("page_id", "url", "host", "path", F.col("by.rule"), F.coalesce("by.verdict", own).alias("verdict"), "score")
