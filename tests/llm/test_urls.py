import math
from collections import Counter, defaultdict
from types import SimpleNamespace
from urllib.parse import urlsplit

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventforge.llm import urls
from eventforge.llm.queries import URL_RULES


def slow_rule(host, path):
    fits = [(len(r), r, v) for r, v in URL_RULES if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0])) and path.startswith(r[r.index("/"):])]
    return max(fits)[1:] if fits else (None, None)


def test_rules_on_all_pages(spark, data):
    pages = spark.read.parquet(data("odd/pages.parquet"))
    given = pages.select("page_id", "url").collect()
    got = urls.judge(pages, URL_RULES).collect()
    assert len(got) == len(given)
    for r in got:
        parts = urlsplit(r["url"]) if r["url"] else None
        assert (r["host"], r["path"]) == ((parts.netloc.lower(), parts.path) if parts else ("", ""))
        rule, verdict = slow_rule(r["host"], r["path"])
        assert r["rule"] == rule and r["verdict"] in ([verdict] if rule else ["allow", "block"])


def test_odd_urls(spark):
    rows = [(1, None), (2, ""), (3, "no scheme/en/"), (4, "http://A.ÉxAmple.NET?x/en/"), (5, "x://y://z/a#b"), (6, "http://example.net/en/x?y"), (7, "http://badexample.net/en/"), (8, "http://a.org/fr"), (None, "http://net/")]
    got = {r["page_id"]: tuple(r)[2:6] for r in urls.judge(spark.createDataFrame(rows, "page_id long, url string"), URL_RULES).collect()}
    assert got[1] == ("", "", None, "block") and got[2][:3] == ("", "", None) and got[3][:3] == ("", "", None)
    assert got[4][:3] == ("a.ÉxAmple.net".replace("ÉxA", "Éxa"), "", None)
    assert got[5][:3] == ("y:", "//z/a", None) and got[6] == ("example.net", "/en/x", "example.net/en/", "allow")
    assert got[7] == ("badexample.net", "/en/", "net/", "block") and got[8][2] is None and got[None][2:] == ("net/", "block")


def test_models_separate_held_out_urls():
    good = [f"http://www.site{k}.example/articles/{k * 7}/story.html" for k in range(400)]
    bad = [f"http://cheap-pills{k}.example/buy?ref={k * 7}&win=prize" for k in range(400)]
    model = urls.fit(good[:300], bad[:300])
    assert (model.scores(good[300:]) > model.threshold).all() and (model.scores(bad[300:]) < model.threshold).all()
    assert urls.fit(good, []) is None


def test_models_count_all_urls(spark):
    rows = spark.range(60_000).selectExpr("concat('http://h', id % 30000, if(id < 30000, '.example/a', '.example/b')) url", "if(id < 30000, 'allow', 'block') verdict")
    model = urls.train(rows.union(rows.limit(50)))
    chars = sum(len(f"http://h{k}.example/a\n") for k in range(30_000))
    assert [t[k].sum() for m in (model.accepted, model.rejected) for t in (m.totals, m.pairs) for k in (0, urls.ORDER)] == [chars] * 8
    good, bad = model.scores(["http://new.example/a", "http://new.example/b"])
    assert good > model.threshold > bad


def test_threshold_of_all_held_back_urls(spark):
    """Most URLs of either verdict decide, also those beyond the first thousands of the fifth held back."""
    for kinds, seed in ((7, 1), (400, 2), (90_000, 3)):
        rows = spark.range(60_000).selectExpr("if(id % 3 = 0, 'allow', 'block') verdict", f"floor(rand({seed}) * {kinds}) / {kinds} * 4 - 2 + if(id % 3 = 0, 0.7, 0.0) score").cache()
        scores = {v: [r["score"] for r in rows.where(F.col("verdict") == v).collect()] for v in urls.VERDICTS}
        known = SimpleNamespace(scores=np.array)
        assert urls.separating_score(rows) == urls.best_threshold(known, scores["allow"], scores["block"])


def test_every_url_held_back_is_scored(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(urls, "separating_score", lambda scored: seen.append(dict(scored.groupBy("verdict").count().collect())) or 0.0)
    urls.train(spark.range(80_000).selectExpr("concat('http://h', id, '.example/') url", "if(id < 30000, 'allow', 'block') verdict"))
    assert seen[0] == {"allow": pytest.approx(6_000, rel=0.01), "block": pytest.approx(10_000, rel=0.01)}


def plain_score(url, accepted, rejected):
    """The log-likelihood difference per character, from plain dictionaries of counts."""
    def likelihood(known):
        total = 0.0
        for k, char in enumerate(url + "\n"):
            p = 1 / 256
            for order in range(urls.ORDER + 1):
                before = ("\n" * urls.ORDER + url)[k + urls.ORDER - order:k + urls.ORDER]
                if after := known.get(before):
                    p = (after[char] + len(after) * p) / (after.total() + len(after))
            total += math.log(p)
        return total

    def count(texts):
        known = defaultdict(Counter)
        for t in texts:
            for k, char in enumerate(t + "\n"):
                for order in range(urls.ORDER + 1):
                    known[("\n" * urls.ORDER + t)[k + urls.ORDER - order:k + urls.ORDER]][char] += 1
        return known

    return (likelihood(count(accepted)) - likelihood(count(rejected))) / (len(url) + 1)


def test_scores_of_plain_dictionaries(spark):
    good, bad = ([f"http://{w}{k}.example/{w}" for k in range(30)] for w in ("good", "bad"))
    model = urls.train(spark.createDataFrame([(u, v) for us, v in ((good, "allow"), (bad, "block")) for u in us], "url string, verdict string"))
    seen = ["http://good7.example/bad", "ftp://new.example/", "", "x" * 50]
    assert model.scores(seen).tolist() == pytest.approx([plain_score(u, good, bad) for u in seen], abs=1e-3)


def test_no_pages(spark):
    assert urls.judge(spark.createDataFrame([], "page_id long, url string"), URL_RULES).count() == 0
