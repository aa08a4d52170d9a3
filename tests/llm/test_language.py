from pyspark.sql import functions as F

from eventforge.llm import language, queries


def test_held_out_accuracy(spark, data):
    docs = spark.read.parquet(data("sf0.01/documents.parquet")).select("doc_id", "lang")
    got = queries.predicted_languages(spark, data("sf0.01")).join(docs, "doc_id").where("held_out")
    right, n = got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double")), F.count("*")).first()
    assert n > 150 and right > 0.95


def test_odd_rows(odd_docs):
    labelled = odd_docs.sparkSession.createDataFrame([("the and of that with this " * 3, "en"), ("der die und nicht mit ein " * 3, "de"), (None, "en"), ("x", None)] * 40, "text string, lang string")
    model = language.train(labelled)
    seen = odd_docs.sparkSession.createDataFrame([(20, "That of the with and this."), (21, "Mit ein und der nicht die")], "doc_id long, text string")
    docs = odd_docs.select("doc_id", "text").union(seen)
    got = {r["doc_id"]: r for r in docs.select("doc_id", language.identify(F.col("text"), model).alias("r")).select("doc_id", "r.*").collect()}
    assert [got[i]["lang"] for i in (1, 2, 3, 8)] == ["und"] * 4
    assert (got[20]["lang"], got[21]["lang"]) == ("en", "de")
    assert all(0 <= r["score"] <= 1 for r in got.values())


def test_no_labels_means_unknown(odd_docs, no_docs):
    assert language.train(no_docs) is None
    assert {r[0] for r in odd_docs.select(language.identify(F.col("text"), None)["lang"]).collect()} == {"und"}
