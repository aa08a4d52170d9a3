import math
import random
import re
from collections import Counter

import pytest

from eventforge.llm import lexical_search
from eventforge.llm.lexical_search import top_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


def plain_ranking(docs, items, top):
    """Score every document for every item."""
    held = [(i, Counter(terms_of(t))) for i, t in docs if terms_of(t)]
    n, total = len(held), sum(c.total() for _, c in held)
    found = []
    for item, text in items:
        scores = []
        for doc, counts in held:
            m, score = 10 + 90 * counts.total() * n // total, 0
            for t in set(terms_of(text)) & counts.keys():
                df = sum(t in c for _, c in held)
                score += math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * m))
            scores += [(-score, doc)] if score else []
        found += [(item, k + 1, doc, -score) for k, (score, doc) in enumerate(sorted(scores)[:top])]
    return sorted(found)


@pytest.mark.parametrize("block", [100_000, 1500])
def test_same_as_scoring_every_pair(spark, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "BLOCK_CHARS", block)
    draw = random.Random(5)
    text = lambda n: " ".join(f"T{int(draw.paretovariate(0.7)) % 200}" for _ in range(n))
    # Made-up texts: of any length, many copies with equal scores, and some without words.
    docs = [(i, text(draw.randrange(1, 60))) for i in range(900)] + [(1000 + i, "t7 t9 t11") for i in range(200)] + [(2000, None), (2001, "--"), (2002, "Zürich t1")]
    items = [(i, text(draw.randrange(1, 20))) for i in range(70)] + [(100, None), (101, ""), (102, "zürich"), (103, "unheard"), (104, "T9, T7; T11")]
    draw.shuffle(docs)
    found = top_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(4),
                          spark.createDataFrame(items + items[:3], "item_id long, text string"), 10)
    assert sorted(map(tuple, found.collect())) == plain_ranking(docs, items, 10)


def test_odd_rows(odd_docs, no_docs):
    items = odd_docs.selectExpr("cast(doc_id as string) item_id", "text", "1 rank", "2 score")
    found = top_documents(odd_docs, items, 3).collect()
    assert {r["item_id"] for r in found} >= {"5", "8", "9"} and {r["rank"] for r in found} == {1, 2, 3}
    assert top_documents(no_docs, items).collect() == top_documents(odd_docs, items.where("false")).collect() == []
