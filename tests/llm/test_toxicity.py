from pyspark.sql import functions as F

from reelhouse.llm import toxicity


def test_held_out_labels_are_predicted(spark, sf001):
    got = toxicity.score_corpus(spark, sf001)
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "toxic")
    rows = got.join(labels, "doc_id").where("held_out").collect()
    assert got.count() == spark.read.parquet(f"{sf001}/documents.parquet").count()
    assert sum(r.predicted == r.toxic for r in rows) >= 0.93 * len(rows)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None, 1), (2, "", "en", 1), (3, "fine words", "en", 1), (3, "fine words", "en", 1),
                                  (None, "x " * 5000, "en", 1)], "doc_id long, text string, lang string, score int")
    labels = spark.createDataFrame([(3, 0), (3, 0), (2, 1), (9, None)], "doc_id long, toxic int")
    got = toxicity.score_documents(docs, labels, F.col("doc_id") == 1).collect()
    assert len(got) == 5 and all(0 <= r.score <= 1 for r in got)
    assert toxicity.score_documents(docs.limit(0), labels, F.lit(False)).count() == 0
    assert toxicity.score_documents(docs, labels.limit(0), F.lit(False)).count() == 5


def test_rare_languages_get_a_threshold_from_all_labels(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "PER_CLASS", 50)
    # Made-up texts: one document in ten is toxic, 60 of them in the rare language.
    rows = [(i, f"w{i % 97} {'vile' if i % 10 == 0 else 'kind'} w{i % 89}", "fo" if i < 600 else "en", int(i % 10 == 0))
            for i in range(4_000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    got = toxicity.score_documents(table.drop("toxic"), table.select("doc_id", "toxic"), F.lit(False)).collect()
    assert all(r.threshold != 0.5 for r in got if r.doc_id < 600)
    assert sum(r.predicted == (r.doc_id % 10 == 0) for r in got) > 0.99 * len(got)
