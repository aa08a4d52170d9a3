import random

import numpy as np

from eventforge.llm import decontaminate as D


def words(rng, n):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 9))) for _ in range(n))


def edited(rng, text, edits):
    """The text with single characters replaced, removed or added, evenly spread."""
    chars = list(text)
    for k in range(edits):
        at = (2 * k + 1) * len(text) // (2 * edits)
        chars[at] = rng.choice(["", "x", chars[at] + "y"])
    return "".join(chars)


def test_finds_edited_passages_and_leaves_others(spark):
    rng = random.Random(5)
    items = [(k, words(rng, 40)) for k in range(30)] + [(30, None), (31, "short"), (32, words(rng, 8))]
    docs, want = [], set()
    for k, text in items[:30] + items[32:]:
        docs.append((k, words(rng, 300) + ", " + edited(rng, text, len(text) // 30).upper().replace(" ", " ** ") + "! " + words(rng, 200)))
        want.add((k, str(k)))
    docs += [(100 + k, words(rng, 400)) for k in range(50)] + [(200, None), (201, ""), (202, "short"), (203, items[3][1])]
    want.add((203, "3"))
    table, bench = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    got = D.contaminated(table, bench).collect()
    assert {(r["doc_id"], r["item"]) for r in got} == want
    texts, plain = dict(docs), dict(items)
    for r in got:
        found, item = D.plain(texts[r["doc_id"]][r["start"]:r["end"]]), D.plain(plain[int(r["item"])])
        assert abs(len(found) - len(item)) <= 2 * len(item) // 15
    assert {r["doc_id"] for r in D.without_leaks(table, bench).collect()} == {i for i, _ in docs} - {i for i, _ in want}


def test_finds_excerpts_at_every_offset():
    rng = random.Random(7)
    item, short = words(rng, 80)[:360].strip(), words(rng, 12)[:60].strip()
    index = D.PassageIndex([("other", words(rng, 60)), ("long", item), ("short", short)])
    starts = range(len(item) - D.PASSAGE + 1)
    for edits in (0, 5):
        docs = [f"{words(rng, 30)} xx{edited(rng, item[s:s + D.PASSAGE], edits)}xx {words(rng, 30)}" for s in starts]
        for s, text, found in zip(starts, docs, index.search(docs), strict=True):
            assert [f["item"] for f in found] == ["long"], (s, edits)
            assert abs(found[0]["start"] - text.index(" xx") - 3) <= 2 * D.EDITS and found[0]["edits"] <= edits
    assert index.search([item[:70] + " " + words(rng, 30), short[:40], item[-D.PASSAGE:]])[:2] == [[], []]


def test_repetitive_texts():
    rng = random.Random(9)
    tail = words(rng, 60)
    index = D.PassageIndex([("zeros", "0" * 300), ("pairs", "ab" * 5000), ("mixed", "0" * 60 + tail[:60]), ("words", words(rng, 40))])
    head = words(rng, 20) + " "
    ((zeros,), (mixed, more), none, (pairs,)) = index.search([head + "0" * 200_000 + " end", head + "0" * 100_000 + tail, "xyz" * 100_000, "ba" * 100_000])
    assert zeros["item"] == "zeros" and zeros["edits"] == 0 and abs(zeros["start"] - len(head)) <= D.EDITS and abs(zeros["end"] - len(head) - 200_000) <= D.EDITS
    assert {mixed["item"], more["item"]} == {"zeros", "mixed"} and none == []
    assert (pairs["item"], pairs["start"], pairs["end"]) == ("pairs", 0, 200_000)


def test_shortened_repeats_change_no_result(monkeypatch):
    rng = random.Random(11)
    part = lambda: (rng.choice(["0", "ab", "abc ", "x1y2z"]) * 700)[:rng.randrange(50, 500)] + words(rng, 12)
    items, texts = [(str(k), part() + part()) for k in range(2)], [part() + part() for _ in range(4)]
    short = D.PassageIndex(items)
    monkeypatch.setattr(D, "PAIRS", 20_000)
    found = short.search(texts)
    monkeypatch.setattr(D, "PAIRS", 10**12)
    monkeypatch.setattr(D, "without_repeats", lambda b: np.arange(len(b)))
    whole = D.PassageIndex(items).search(texts)
    near = lambda a, b: a["item"] == b["item"] and a["edits"] == b["edits"] and max(abs(a["start"] - b["start"]), abs(a["end"] - b["end"])) <= 2 * D.EDITS
    assert sum(map(len, whole)) > 2
    for a, b in zip(found, whole, strict=True):
        assert len(a) == len(b) and all(map(near, a, b))


def test_typographic_marks_do_not_hide_a_copy():
    item = "\"It's late,\" said the miller's son - \"we'll leave at dawn!\" \"Don't wait,\" she said, \"I'd rather stay; it's warm here, isn't it?\""
    text = item.replace("'", "\u2019").replace(' "', " \u201c").replace('"', "\u201d").replace("!", "\u00a0!").replace(" - ", " \u2013 ")
    ((found,),) = D.PassageIndex([("talk", item)]).search(["Früher – " + text + " …"])
    assert found["item"] == "talk" and (found["start"], found["end"]) == (10, 9 + len(text) - 2)
    assert len(D.plain_positions(text)) == len(D.plain(text))


def test_counts_equal_verbatim_search(spark, data):
    docs, bench = (spark.read.parquet(data(f"odd/{t}.parquet")) for t in ("documents", "benchmark"))
    texts = bench.select("item_id", "text").collect()
    whole = {(d, str(i)) for d, t in docs.select("doc_id", "text").collect() for i, b in texts if t and b and D.plain(b) in D.plain(t)}
    assert whole <= {(r["doc_id"], r["item"]) for r in D.contaminated(docs, bench).collect()}


def test_empty_tables(spark, no_docs, odd_docs):
    bench = spark.createDataFrame([(1, "x" * 200)], "item_id long, text string")
    assert D.contaminated(no_docs, bench).count() == 0 and D.contaminated(odd_docs, bench.where("false")).count() == 0
    assert D.without_leaks(odd_docs, bench).count() == odd_docs.count()
