import hashlib
import random
from collections import defaultdict

from eventforge.llm import exact_dedup as E


def expected(rows):
    groups = defaultdict(list)
    for i, t in rows:
        groups[hashlib.sha256((t or "").encode()).digest()].append(i)
    return sorted(((i, max((x for x in ids if x is not None), default=None), len(ids), d) for d, ids in groups.items() for i in ids), key=str)


def test_equals_grouping_by_text(spark, odd_docs, data):
    for docs in (odd_docs, spark.read.parquet(data("odd/documents.parquet"))):
        got = E.exact_duplicates(docs).collect()
        assert sorted(((r[0], r[1], r[2], bytes(r[4])) for r in got), key=str) == expected(docs.select("doc_id", "text").collect())
        assert all(r["kept"] == (r["doc_id"] == r["keep_id"]) for r in got)


def test_no_documents(no_docs):
    assert E.exact_duplicates(no_docs).count() == 0


def test_index_over_several_changes(spark):
    docs = lambda *rows: spark.createDataFrame(rows, "doc_id long, text string")
    live = E.update_index(E.arrivals(docs((1, "a"), (2, "b"), (3, "b"))))
    live = E.update_index(E.arrivals(docs((9, "a"), (4, "c"))), live, removed=docs((0, "b"), (0, "never")).select(E.digest_of().alias("digest")))
    assert sorted((r["keep_id"], r["copies"]) for r in live.collect()) == [(4, 1), (9, 2)]


def test_filter_grows_and_deletes():
    index, rng = E.LiveDigests(buckets=2), random.Random(1)
    digests = [rng.randbytes(32) for _ in range(5000)]
    for k, d in enumerate(digests):
        assert index.find(d) < 0
        index.insert(d, [k, 1])
    assert all(index.stored[index.find(d)][1] == [k, 1] for k, d in enumerate(digests))
    assert all(index.delete(d) for d in digests[::2]) and not index.delete(digests[0])
    assert sorted(d for d, _ in index.live()) == sorted(digests[1::2])
