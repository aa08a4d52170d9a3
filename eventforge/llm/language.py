"""Language identification with a byte convolutional network.

The network looks at fixed-length windows of bytes.  Filters of two, three
and four bytes slide over a window, each filter keeps its largest response,
and a softmax over those responses gives a probability per language.  A
document's probabilities are the mean over all its windows, weighted by the
letters in them, so the whole text counts however long it is.

Training is plain numpy on the driver, from a sample of labelled texts whose
size is a parameter.  Prediction is a column expression and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import text_udf

WINDOW = 256
TRAIN_WINDOW = 128
PER_WIDTH = 16
WIDTHS = (2, 3, 4)
UNKNOWN = "und"
SPACE = 32

#: Upper-case ASCII letters fold to lower case; other ASCII bytes count as space.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else SPACE for b in range(256))


@dataclass
class LanguageModel:
    """``taps[o, b]``: what byte ``b`` at offset ``o`` adds to each filter."""

    langs: list[str]
    taps: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray


def windows_of(texts: list[str], length: int) -> tuple[np.ndarray, np.ndarray]:
    """The folded bytes of all texts in rows of ``length``, and each text's first row."""
    rows, starts, n = [], [], 0
    for text in texts:
        b = text.encode("utf-8", "replace").translate(FOLD)
        full = max(1, -(-len(b) // length))
        rows.append(b.ljust(full * length, b" "))
        starts.append(n)
        n += full
    return np.frombuffer(b"".join(rows), np.uint8).reshape(-1, length), np.array(starts)


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


class Predictor:
    """Applies a model; the taps of neighbouring bytes are added up once per byte pair."""

    def __init__(self, model: LanguageModel):
        t = model.taps
        self.model = model
        self.front = (t[0][:, None] + t[1][None]).reshape(65536, -1)
        self.back = (t[2][:, None] + t[3][None])[:, :, PER_WIDTH:].reshape(65536, -1)

    def windows(self, x: np.ndarray) -> np.ndarray:
        parts = []
        for i in range(0, len(x), 64):
            pairs = x[i:i + 64, :-1].astype(np.intp) << 8 | x[i:i + 64, 1:]
            seen = self.front[pairs[:, :-2]]
            seen[:, :, PER_WIDTH:] += self.back[pairs[:, 2:]]
            parts.append(seen.max(axis=1))
        pooled = np.maximum(np.concatenate(parts) + self.model.bias, 0)
        return softmax(pooled @ self.model.out + self.model.out_bias)

    def documents(self, texts: list[str]) -> np.ndarray:
        x, starts = windows_of(texts, WINDOW)
        weight = (x != SPACE).sum(axis=1, keepdims=True) + 1e-6
        total = np.add.reduceat(self.windows(x) * weight, starts)
        return total / np.add.reduceat(weight, starts)


def fit(pieces: list[str], langs: list[str], epochs: int = 4, seed: int = 7) -> LanguageModel:
    """Train the network on labelled text pieces with Adam."""
    names = sorted(set(langs))
    rng = np.random.default_rng(seed)
    n_filters = PER_WIDTH * len(WIDTHS)
    x, starts = windows_of(pieces, TRAIN_WINDOW)
    x = x[starts].copy()
    y = np.searchsorted(names, langs)
    for i in range(0, len(x), 3):  # every third piece is cut short, as short texts must work too
        x[i, rng.integers(8, TRAIN_WINDOW):] = SPACE
    width = np.repeat(WIDTHS, PER_WIDTH)
    live = (np.arange(4)[:, None] < width[None]).astype(np.float32)
    p = [rng.normal(0, 0.3, (4, 256, n_filters)).astype(np.float32) * live[:, None], np.zeros(n_filters, np.float32),
         rng.normal(0, 0.2, (n_filters, len(names))).astype(np.float32), np.zeros(len(names), np.float32)]
    m, v, step = [np.zeros_like(a) for a in p], [np.zeros_like(a) for a in p], 0
    span = TRAIN_WINDOW - 3
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for i in range(0, len(x), 64):
            xb, yb = x[order[i:i + 64]], y[order[i:i + 64]]
            seen = sum(p[0][o][xb[:, o:o + span]] for o in range(4))
            at = seen.argmax(axis=1)
            pooled = np.take_along_axis(seen, at[:, None], 1)[:, 0] + p[1]
            hidden = np.maximum(pooled, 0)
            dz = softmax(hidden @ p[2] + p[3])
            dz[np.arange(len(yb)), yb] -= 1
            dz /= len(yb)
            dh = dz @ p[2].T * (pooled > 0)
            taps = np.zeros_like(p[0])
            for o in range(4):
                np.add.at(taps[o], (np.take_along_axis(xb, at + o, 1), np.arange(n_filters)[None]), dh * live[o])
            step += 1
            for a, g, ma, va in zip(p, (taps, dh.sum(0), hidden.T @ dz, dz.sum(0)), m, v, strict=True):
                ma += 0.1 * (g - ma)
                va += 0.001 * (g * g - va)
                a -= 0.01 * (ma / (1 - 0.9**step)) / (np.sqrt(va / (1 - 0.999**step)) + 1e-8)
    return LanguageModel(names, *p)


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", pieces: int = 8000) -> LanguageModel | None:
    """Fit a model on about ``pieces`` text pieces, spread evenly over the languages.

    Rows without text or language are left out.  One piece of at most
    ``TRAIN_WINDOW`` characters is taken from a random place of each sampled
    text.  Without labelled rows the result is None.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    counts = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return None
    share = {k: min(1.0, pieces / len(counts) / n) for k, n in counts.items()}
    start = F.floor(F.rand(11) * F.greatest(F.length("text") - TRAIN_WINDOW, F.lit(1))).cast("int") + 1
    sample = (rows.sampleBy("lang", share, 5)
              .select("lang", F.substring("text", start, F.lit(TRAIN_WINDOW)).alias("piece")).collect())
    return fit([r["piece"] for r in sample], [r["lang"] for r in sample]) if sample else None


def identify(text: Column, model: LanguageModel | None) -> Column:
    """Column ``struct<lang string, score double>`` with the language of ``text``.

    The language is ``und`` with score 0 when the text is null, has no letter
    or no model could be trained.
    """
    @text_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        net = Predictor(model) if model else None
        for texts in batches:
            known = np.array([net is not None and t is not None and any(map(str.isalpha, t)) for t in texts], bool)
            lang, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            if known.any():
                p = net.documents(list(texts[known]))
                lang[known], score[known] = np.array(model.langs, object)[p.argmax(axis=1)], np.clip(p.max(axis=1), 0, 1)
            yield pd.DataFrame({"lang": lang, "score": score})

    return predict(text)
