import hashlib
import math
import re
import zlib

import numpy as np
import pytest

from eventforge.llm import importance

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
FOLD = {c: c + 32 for c in range(65, 91)}


def plain_features(text, runs):
    words = WORD.findall((text or "").translate(FOLD))
    return words, [" ".join(words[i:i + n]).encode() for n in range(runs[0], runs[1] + 1) for i in range(len(words) - n + 1)]


def plain_result(docs, target, percent, runs, buckets, least_words, seed):
    """What ``resampled`` returns, one text at a time."""
    def count(texts):
        found = [0] * buckets
        for t in texts:
            for f in plain_features(t, runs)[1]:
                found[zlib.crc32(f) % buckets] += 1
        return found

    s, t = count(text for _, text in docs), count(target)
    gain = [math.floor(1000 * math.log((b + 1) * (sum(s) + buckets) / ((a + 1) * (sum(t) + buckets)))) for a, b in zip(s, t)]
    rows = {}
    for i, text in docs:
        words, found = plain_features(text, runs)
        u = (int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        weight = sum(gain[zlib.crc32(f) % buckets] for f in found)
        rows[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log(u))), None, len(words)]
    able = sorted((i for i in rows if rows[i][4] >= least_words), key=lambda i: (-rows[i][2], i))
    for k, i in enumerate(able[:len(able) * percent // 100]):
        rows[i][3] = k + 1
    return {i: tuple(r[:4]) for i, r in rows.items()}


def test_checksums_of_spans_of_any_length():
    text = np.random.default_rng(1).integers(0, 256, 5000, np.uint8)
    spans = [(0, 1), (0, 64), (3, 68), (100, 228), (50, 50 + 64 * 3 + 7), (0, 5000), (4999, 5000)]
    found = importance.span_checksums(text, *map(np.array, zip(*spans)))
    assert found.tolist() == [zlib.crc32(text[a:b].tobytes()) for a, b in spans]


@pytest.mark.parametrize("runs", [(1, 1), (1, 3), (2, 2)])
def test_same_as_one_text_at_a_time(spark, runs):
    # Made-up texts with odd spacing, letters outside ASCII, digits, repeats and a very long word.
    docs = [(i, " ".join(f"w{(i * k) % 23}" for k in range(i % 40))) for i in range(60)]
    docs += [(100, None), (101, ""), (102, "Ärger--mit Ümlauten 12 & mehr"), (103, "x" * 5000 + " y"), (104, docs[30][1]), (105, "...")]
    target = ["w1 w2 w3 w4 W5", None, "Ärger mit", "w1"]
    settings = {"percent": 30, "runs": runs, "buckets": 97, "least_words": 5, "seed": 7}
    found = importance.resampled(spark.createDataFrame(docs, "doc_id long, text string").repartition(5),
                                 spark.createDataFrame([(t,) for t in target], "text string"), **settings)
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == plain_result(docs, target, **settings)


def test_odd_rows(odd_docs, no_docs):
    found = importance.resampled(odd_docs, odd_docs, least_words=1, percent=100).collect()
    assert len(found) == odd_docs.count() and {r["weight"] for r in found} == {0}
    assert sorted(r["rank"] for r in found if r["rank"]) == list(range(1, sum(r["rank"] is not None for r in found) + 1))
    assert importance.resampled(no_docs, no_docs).collect() == []
    assert importance.resampled(odd_docs, no_docs).count() == odd_docs.count()
