import pytest
from pyspark.sql import functions as F
from reelhouse.plans import modeling as M
from tests.conftest import assert_same_rows, rows_of_duck

CASES = [
    (M.training_frame, M.TRAINING_FRAME_SQL),
    (M.class_distribution, M.CLASS_DISTRIBUTION_SQL),
    (M.describe_features, M.DESCRIBE_FEATURES_SQL),
    (M.ml_fact_preview, M.ML_FACT_PREVIEW_SQL),
    (M.standardize_features, M.STANDARDIZE_FEATURES_SQL),
    (M.stratified_split, M.STRATIFIED_SPLIT_SQL),
    (M.knn_rating, M.KNN_RATING_SQL),
    (M.classification_report, M.CLASSIFICATION_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_at_scale(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), odd, sql)


def test_approx_quartiles_within_rank_error(spark, sf001):
    features = M.ml_fact_from_source(spark, sf001).toPandas()
    found = M.approx_feature_quartiles(spark, sf001).collect()
    assert len(found) == len(M.MODEL_FEATURES)
    for r in found:
        values = features[r.feature].dropna().astype(float)
        for share, value in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            below, upto = (values < value).mean(), (values <= value).mean()
            assert below - 0.01 <= share <= upto + 0.01


def test_a_feature_without_values_is_listed(spark, sf001):
    first = M.MODEL_FEATURES[0]
    features = M.ml_fact_from_source(spark, sf001)
    empty = features.withColumn(first, F.lit(None).cast(features.schema[first].dataType))
    described = {r.feature: r for r in M.build_describe_features(empty).collect()}
    assert len(described) == len(M.MODEL_FEATURES)
    assert described[first]["count"] == 0 and described[first].p50 is None
    quartiles = {r.feature: r for r in M.build_approx_feature_quartiles(empty).collect()}
    assert len(quartiles) == len(M.MODEL_FEATURES) and quartiles[first].p50 is None


def test_kernel_model_without_training_rows_of_a_class(spark):
    M.ensure_checkpoint_dir(spark)
    # Made-up films; nothing is rated with the class numbered 1.
    rows = [(i, "G" if i % 2 else "R", 0 if i % 2 else 2, *[float(i % 2) + i / 100] * len(M.MODEL_FEATURES))
            for i in range(40)]
    columns = ["film_id long", "rating string", "label_index int", *[f"{c} double" for c in M.MODEL_FEATURES]]
    train = spark.createDataFrame(rows, ", ".join(columns))
    fourier, model = M.fit_rbf_svm(train)
    got = M.predict_with(model, fourier.transform(train), M.trained_labels(train)).collect()
    assert len(got) == 40 and {r.prediction for r in got} <= {"G", "R"}


def test_approx_knn_agrees_with_exact(spark, sf001):
    exact = {r.film_id: r.prediction for r in M.knn_rating(spark, sf001).collect()}
    approx = M.approx_knn_rating(spark, sf001).collect()
    assert len(approx) == len(exact)
    same = sum(exact[r.film_id] == r.prediction for r in approx)
    assert same >= 0.9 * len(exact)


def _majority_share(pred):
    rows = pred.groupBy("rating").count().collect()
    return max(r["count"] for r in rows) / sum(r["count"] for r in rows)


def _accuracy(pred):
    return pred.where(F.col("rating") == F.col("prediction")).count() / pred.count()


def test_forest_beats_majority(spark, sf001):
    pred = M.random_forest_rating(spark, sf001)
    assert _accuracy(pred) > _majority_share(pred)


def test_kernel_svm_beats_majority(spark, sf001):
    pred = M.rbf_svm_rating(spark, sf001)
    assert _accuracy(pred) > _majority_share(pred)


def test_reloaded_models_predict_as_before(spark, sf001):
    rows = M.persist_models(spark, sf001).collect()
    n_test = M.stratified_split(spark, sf001).where("is_test").count()
    assert len(rows) == 3 * n_test
    assert {r.model for r in rows} == {"random_forest", "knn", "rbf_svm"}
    assert all(r.prediction == r.reloaded_prediction for r in rows)


def test_training_job_reports_each_model(spark, sf001):
    rows = M.train_rating_classifiers(spark, sf001).collect()
    by_model = {}
    for r in rows:
        by_model.setdefault(r.model, {})[r.label] = r
    assert set(by_model) == {"random_forest", "knn", "rbf_svm"}
    supports = {m: {k: v.support for k, v in labels.items()} for m, labels in by_model.items()}
    assert supports["knn"] == supports["random_forest"] == supports["rbf_svm"]
    knn = {r.label: r for r in M.classification_report(spark, sf001).collect()}
    for label, r in by_model["knn"].items():
        assert r.f1 == pytest.approx(knn[label].f1)


def test_split_quota_example(spark):
    # Classes of 50, 30 and 20 rows give 10, 6 and 4 test rows.
    rows = [(i, "A" if i < 50 else ("B" if i < 80 else "C")) for i in range(100)]
    frame = spark.createDataFrame(rows, "film_id long, rating string")
    got = {r.rating: r["count"] for r in
           M.build_stratified_split(frame).where("is_test").groupBy("rating").count().collect()}
    assert got == {"A": 10, "B": 6, "C": 4}


def test_scaler_examples(spark):
    frame = spark.createDataFrame([(1, "G", 1.0, 5.0), (2, "G", 3.0, 5.0)],
                                  "film_id long, rating string, a double, b double")
    stats = M.fit_scaler(frame, ["a", "b"])
    rows = sorted(M.apply_scaler(frame, stats).collect())
    assert [(r.a, r.b) for r in rows] == [(-1.0, 0.0), (1.0, 0.0)]


def test_scaler_can_leave_out_test_rows(spark, sf001):
    work = M.RatingWorkflow(spark, sf001, fit_on="train")
    means = work.train.agg(*[F.avg(c).alias(c) for c in M.MODEL_FEATURES]).first()
    assert all(abs(m) < 1e-9 for m in means)
    assert any(abs(m) > 1e-3 for m in work.test.agg(*[F.avg(c) for c in M.MODEL_FEATURES]).first())


def test_kernel_model_is_fitted_in_few_jobs(spark):
    M.ensure_checkpoint_dir(spark)
    # Made-up films of three ratings that overlap.
    train = spark.range(600).selectExpr("id AS film_id", "element_at(array('G', 'PG', 'R'), int(id % 3) + 1) AS rating",
                                        "int(id % 3) AS label_index",
                                        *[f"sin(id * {i + 1}) + id % 3 AS {c}" for i, c in enumerate(M.MODEL_FEATURES)])
    spark.sparkContext.setJobGroup("kernel model", "fit")
    M.fit_rbf_svm(train)
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("kernel model"))
    spark.sparkContext.setJobGroup("other", "other")
    assert 0 < jobs < 200
