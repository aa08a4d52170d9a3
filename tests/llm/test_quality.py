import random

from pyspark.sql import functions as F

from eventforge.llm import quality


def test_held_out_accuracy(spark, data):
    docs, labels = (spark.read.parquet(data(f"sf0.1/{t}.parquet")) for t in ("documents", "labels"))
    rest = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    got = quality.classify(docs, labels.where(~rest), "source", "lang").join(labels.where(rest).select("doc_id", "quality").withColumnRenamed("quality", "label"), "doc_id")
    rates = dict(got.groupBy("label").agg(F.avg((F.col("good") == (F.col("label") == 1)).cast("double"))).collect())
    assert rates[1] > 0.97 and rates[0] > 0.8


def test_sparse_sites_shrink_toward_the_mean(spark):
    rng = random.Random(2)
    rows = [(h, p, min(max(rng.gauss(m, 0.05), 0.0), 1.0)) for h, m in (("good", 0.9), ("bad", 0.2)) for p in "ab" for _ in range(300)] + [("new", "a", 0.0), (None, None, 1.0)]
    got = {(r["host"], r["path"]): r for r in quality.site_posteriors(spark.createDataFrame(rows, "host string, path string, p double")).collect()}
    assert len(got) == 6 and abs(got["good", "a"]["posterior"] - 0.9) < 0.02 and abs(got["bad", "b"]["posterior"] - 0.2) < 0.02
    assert 0.05 < got["new", "a"]["posterior"] < got["new", "a"]["overall"] < got[None, None]["posterior"] < 0.95


def test_odd_rows_and_missing_labels(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(5, 1), (7, 0), (5, 1), (None, 1), (8, None)], "doc_id long, quality long")
    assert quality.classify(odd_docs, labels, "source", "lang").count() == odd_docs.count()
    assert quality.classify(odd_docs, labels.where("false"), "source", "lang").where("quality between 0 and 1").count() == odd_docs.count()
    assert quality.classify(no_docs, labels, "source", "lang").count() == 0
