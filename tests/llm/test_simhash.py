import random

import xxhash
from pyspark.sql import functions as F

from eventforge.llm import simhash
from eventforge.llm.components import components


def slow_fingerprint(text):
    words = [w for w in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else " " if c in "\t\n\v\f\r" else c for c in text or "").split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def least_reachable(nodes, near):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in near:
            if root[a] != root[b]:
                root[a] = root[b] = min(root[a], root[b])
                changed = True
    return root


def test_equals_brute_force(spark, odd_docs, data):
    docs = odd_docs.select("doc_id", "text").where("doc_id is not null").union(spark.read.parquet(data("sf0.001/documents.parquet")).selectExpr("doc_id + 100", "text"))
    prints = {i: slow_fingerprint(t) for i, t in docs.collect()}
    near = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    got = simhash.near_duplicates(docs).collect()
    assert {r["doc_id"]: r["fp"] % 2**64 for r in got} == prints
    assert {r["doc_id"]: r["component_id"] for r in got} == least_reachable(prints, near)


def test_links_connect_what_is_near(spark):
    rng = random.Random(3)
    seeds = [rng.getrandbits(64) for _ in range(6)]
    values = sorted({s ^ sum({1 << rng.randrange(64) for _ in range(rng.randrange(5))}) for s in seeds for _ in range(60)})
    signed = {v: v - 2**64 if v >= 2**63 else v for v in values}
    table = spark.createDataFrame([(v,) for v in signed.values()], "fp long")
    for most in range(4):
        links = {tuple(r) for r in simhash.near_links(table, most).collect()}
        assert all(((a ^ b) % 2**64).bit_count() <= most for a, b in links)
        near = [(signed[a], signed[b]) for a in values for b in values if a < b and (a ^ b).bit_count() <= most]
        assert least_reachable(signed.values(), links) == least_reachable(signed.values(), near)


def test_no_documents(no_docs):
    assert simhash.near_duplicates(no_docs).count() == 0


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 180)] + [(7, i) for i in range(1000, 1500)] + [(3, 3)]
    got = dict(components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {i: 100 for i in range(100, 181)} | {i: 7 for i in [7, *range(1000, 1500)]}
