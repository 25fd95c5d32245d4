"""Rating classification on the per-film feature table, end to end on Spark.

Scaling statistics, class counts and model parameters are the only things that reach
the driver; rows never do. Quantiles and split ranks are exact and range-bucketed, the
nearest-neighbour search visits leaves of bounded size rather than a cross product, the
forest's subtrees are finished in tasks of bounded size, and the RBF-kernel classifier uses random Fourier
features (Rahimi and Recht, 2007) feeding linear SVMs that are fitted for all ratings at once.
"""

from __future__ import annotations

import math
from multiprocessing.pool import ThreadPool

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.operators.forest import BINS, RandomForest, fit_forest
from reelhouse.operators.margins import VectorMachines, fit_machines
from reelhouse.operators.neighbours import NeighbourSearch
from reelhouse.operators.ranking import rank_within
from reelhouse.plans.features import ML_FACT_SQL as _ML_FACT_SQL
from reelhouse.plans.features import ml_fact_from_source
from reelhouse.schema import MODEL_FEATURES, RATINGS
from reelhouse.session import ensure_checkpoint_dir, fresh_location

LABEL = "rating"
KEY = "film_id"


# ---------------------------------------------------------------- model input

def build_training_frame(ml_fact: DataFrame) -> DataFrame:
    """film_id, rating, label_index and the nine features as doubles, complete rows only.

    label_index is the rating's position among the distinct ratings present, in binary
    order; the label table has one row per class.
    """
    complete = ml_fact.dropna(subset=[LABEL, *MODEL_FEATURES]).select(
        KEY, LABEL, *[F.col(c).cast("double").alias(c) for c in MODEL_FEATURES])
    labels = complete.select(LABEL).distinct()
    # The label table holds one row per class, so an ordered window over it is small.
    indexed = labels.withColumn("label_index",
                                (F.row_number().over(Window.orderBy(LABEL)) - 1).cast("int"))
    return complete.join(indexed, LABEL).select(KEY, LABEL, "label_index", *MODEL_FEATURES)


def long_features(frame: DataFrame, features: list[str] = MODEL_FEATURES) -> DataFrame:
    """Unpivot to (film_id, feature, value), dropping NULL values."""
    return (frame.unpivot([KEY], features, "feature", "value")
            .where(F.col("value").isNotNull())
            .select(KEY, "feature", F.col("value").cast("double").alias("value")))


def exact_quantiles(long: DataFrame, qs: list[float]) -> DataFrame:
    """Per feature, quantiles by linear interpolation between order statistics.

    Values are ranked per feature with range-bucketed ranks, so no feature is sorted in
    one task; only the order statistics around each quantile survive the filter.
    """
    counts = long.groupBy("feature").agg(F.count("*").alias("n"))
    ranked = rank_within(long, ["feature"], ["value", KEY], out="pos").join(counts, "feature")
    spots = {}
    for q in qs:
        h = (F.col("n") - 1) * F.lit(q)
        spots[q] = (h - F.floor(h), F.floor(h) + 1, F.ceil(h) + 1)
    wanted = None
    for _, lo, hi in spots.values():
        cond = (F.col("pos") == lo) | (F.col("pos") == hi)
        wanted = cond if wanted is None else wanted | cond
    aggs = []
    for q, (frac, lo, hi) in spots.items():
        v_lo = F.max(F.when(F.col("pos") == lo, F.col("value")))
        v_hi = F.max(F.when(F.col("pos") == hi, F.col("value")))
        aggs.append((v_lo + F.first(frac) * (v_hi - v_lo)).alias(f"p{int(round(q * 100))}"))
    return ranked.where(wanted).groupBy("feature").agg(*aggs)


def feature_names(spark: SparkSession) -> DataFrame:
    """One row per model feature, so that statistics also list a feature without values."""
    return spark.range(1).select(F.explode(F.lit(list(MODEL_FEATURES))).alias("feature"))


def build_describe_features(ml_fact: DataFrame) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max of each feature.

    A feature that is NULL in every row has a count of 0 and NULL statistics.
    """
    long = long_features(ml_fact)
    moments = long.groupBy("feature").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        F.max("value").alias("max"))
    quart = exact_quantiles(long, [0.25, 0.5, 0.75])
    return (feature_names(ml_fact.sparkSession).join(moments, "feature", "left")
            .join(quart, "feature", "left")
            .select("feature", F.coalesce("count", F.lit(0)).alias("count"), "mean", "std", "min", "p25", "p50", "p75", "max"))


def build_approx_feature_quartiles(ml_fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles (rank error at most n / accuracy) from mergeable summaries."""
    qs = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    found = long_features(ml_fact).groupBy("feature").agg(qs.alias("q"))
    return (feature_names(ml_fact.sparkSession).join(found, "feature", "left")
            .select("feature", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p75")))


def build_class_distribution(training_frame: DataFrame) -> DataFrame:
    """Model rows per rating class."""
    return training_frame.groupBy(LABEL).agg(F.count("*").alias("rows"))


def build_ml_fact_preview(ml_fact: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows of the model input by film_id (a top-n, so the limit is the point)."""
    return (ml_fact.select(KEY, *MODEL_FEATURES, LABEL)
            .orderBy(KEY).limit(n))


# ---------------------------------------------------------------- scaling

def fit_scaler(frame: DataFrame, features: list[str] = MODEL_FEATURES) -> dict[str, tuple[float, float]]:
    """Mean and population deviation of each feature: one aggregate row of statistics."""
    aggs = []
    for c in features:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    row = frame.agg(*aggs).first()
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in features}


def apply_scaler(frame: DataFrame, stats: dict[str, tuple[float, float]]) -> DataFrame:
    """Z-score each feature with fitted statistics; a constant feature becomes 0."""
    scaled = []
    for c, (mean, dev) in stats.items():
        if dev is None or dev == 0 or mean is None:
            scaled.append(F.lit(0.0).alias(c))
        else:
            scaled.append(((F.col(c) - F.lit(mean)) / F.lit(dev)).alias(c))
    keep = [c for c in frame.columns if c not in stats]
    return frame.select(*keep, *scaled)


def build_standardize_features(training_frame: DataFrame) -> DataFrame:
    """film_id, rating and the nine features standardized on the whole training frame."""
    stats = fit_scaler(training_frame)
    return apply_scaler(training_frame.select(KEY, LABEL, *MODEL_FEATURES), stats)


# ---------------------------------------------------------------- split

def build_stratified_split(training_frame: DataFrame, test_share_fifths: int = 1,
                           seed: int = 38) -> DataFrame:
    """Deterministic 80/20 split that keeps each rating's share.

    The test set has ceil(n / 5) rows; each class gets floor(count / 5), and the rows still
    missing go to the classes with the largest remainder (ties to the smaller rating).
    Within a class the test rows have the smallest MD5 of ``'{seed}:{film_id}'``.
    """
    counts = build_class_distribution(training_frame).withColumnRenamed("rows", "c")
    parts = 5
    # The class table has one row per rating, so these windows are small.
    everything = Window.partitionBy()
    quota = (counts.withColumn("base", F.floor(F.col("c") * test_share_fifths / parts))
             .withColumn("rem", F.col("c") * test_share_fifths % parts)
             .withColumn("want", F.ceil(F.sum("c").over(everything) * test_share_fifths / parts))
             .withColumn("missing", F.col("want") - F.sum("base").over(everything))
             .withColumn("order", F.row_number().over(Window.orderBy(F.desc("rem"), LABEL)))
             .select(LABEL, (F.col("base") + F.when(F.col("order") <= F.col("missing"), 1)
                             .otherwise(0)).alias("quota")))
    hashed = training_frame.select(KEY, LABEL,
                                   F.md5(F.concat(F.lit(f"{seed}:"), F.col(KEY).cast("string")))
                                   .alias("h"))
    ranked = rank_within(hashed, [LABEL], ["h", KEY], out="pos")
    return (ranked.join(quota, LABEL)
            .select(KEY, LABEL, (F.col("pos") <= F.col("quota")).alias("is_test")))


# ---------------------------------------------------------------- nearest neighbours

def vote(neighbours: DataFrame) -> DataFrame:
    """Unweighted vote per test row; a tie goes to the smallest rating."""
    tally = neighbours.groupBy(KEY, "n_label").agg(F.count("*").alias("votes"))
    return tally.groupBy(KEY).agg(
        F.min(F.struct((-F.col("votes")).alias("nv"), F.col("n_label").alias("r")))["r"]
        .alias("prediction"))


def knn_predict(train: DataFrame, test: DataFrame, k: int = 5) -> DataFrame:
    """film_id, rating, prediction for every test row, by exact k-nearest-neighbour vote."""
    search = NeighbourSearch(train, KEY, LABEL, MODEL_FEATURES, k)
    return (test.select(KEY, LABEL).join(vote(search.nearest_neighbours(test)), KEY)
            .select(KEY, LABEL, "prediction"))


def approx_knn_predict(train: DataFrame, test: DataFrame, k: int = 5) -> DataFrame:
    """As ``knn_predict``, but a test row is compared only with the training rows of the
    leaves nearest to it, so its cost does not grow with the training set."""
    search = NeighbourSearch(train, KEY, LABEL, MODEL_FEATURES, k)
    return (test.select(KEY, LABEL).join(vote(search.near_neighbours(test)), KEY)
            .select(KEY, LABEL, "prediction"))


# ---------------------------------------------------------------- forest and kernel SVM

# Rows per partition of a model's training input: enough work per task that iterative
# fits are not dominated by task scheduling, small enough to spread large inputs. Inputs of
# fewer rows are still spread over some tasks.
ROWS_PER_FIT_PARTITION = 200_000
LEAST_ROWS_PER_FIT_PARTITION = 3_000
FEW_FIT_PARTITIONS = 8


def in_fixed_order(frame: DataFrame, rows: int) -> DataFrame:
    """Rows hash-partitioned by film_id into a number of partitions fixed by the row
    count, and sorted in each, so seeded sampling inside a fit sees the same rows in the
    same order on every run, whatever order a shuffle delivered them in."""
    parts = max(1, -(-rows // ROWS_PER_FIT_PARTITION),
                min(FEW_FIT_PARTITIONS, rows // LEAST_ROWS_PER_FIT_PARTITION))
    return frame.repartition(parts, KEY).sortWithinPartitions(KEY)


def fit_random_forest(train: DataFrame, seed: int = 38, num_trees: int = 100,
                      max_depth: int = 30) -> RandomForest:
    """100 trees, Gini impurity, sqrt(p) features per split, bootstrap samples, deep trees.

    Features are split at their exact quantiles, in steps of one bin.
    """
    train = in_fixed_order(train, train.count())    # small tables come in one partition, which one task would deal out
    steps = exact_quantiles(long_features(train), [i / BINS for i in range(1, BINS)]).collect()
    bounds = {feature: sorted(set(values)) for feature, *values in steps}
    return fit_forest(train, KEY, MODEL_FEATURES, [bounds.get(f, []) for f in MODEL_FEATURES],
                      num_trees, max_depth, seed)


class FourierFeatures:
    """Random Fourier features approximating the RBF kernel exp(-gamma |x - y|^2).

    z(x) = sqrt(2 / D) cos(W x + b), W ~ N(0, 2 gamma I), b ~ U(0, 2 pi). The map is
    a fixed set of column expressions, so it runs inside whole-stage code generation.
    """

    def __init__(self, weights: np.ndarray, phases: np.ndarray):
        self.weights = weights
        self.phases = phases

    @classmethod
    def draw(cls, gamma: float, n_features: int, dims: int = 128, seed: int = 42) -> "FourierFeatures":
        rng = np.random.default_rng(seed)
        w = rng.normal(0.0, math.sqrt(2.0 * gamma), size=(dims, n_features))
        b = rng.uniform(0.0, 2.0 * math.pi, size=dims)
        return cls(w, b)

    def transform(self, frame: DataFrame, features: list[str] = MODEL_FEATURES) -> DataFrame:
        """Add the ``features`` array: one compact expression per row, so the plan
        stays small however many Fourier components are drawn."""
        scale = math.sqrt(2.0 / len(self.phases))
        weights = F.lit([[float(x) for x in w] for w in self.weights])
        phases = F.lit([float(b) for b in self.phases])
        x = F.array(*[F.col(c).cast("double") for c in features])
        comps = F.transform(weights, lambda w, i: F.cos(F.aggregate(
            F.zip_with(w, x, lambda a, b: a * b), F.get(phases, i), lambda acc, v: acc + v))
            * F.lit(scale))
        return frame.withColumn("features", comps)

    def of(self, x: np.ndarray) -> np.ndarray:
        """The same features for the rows of a matrix."""
        return math.sqrt(2.0 / len(self.phases)) * np.cos(x @ self.weights.T + self.phases)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(i, [float(x) for x in w], float(b)) for i, (w, b) in enumerate(zip(self.weights, self.phases))]
        return spark.createDataFrame(rows, "i int, w array<double>, b double")

    @classmethod
    def from_frame(cls, frame: DataFrame) -> "FourierFeatures":
        rows = sorted(frame.collect(), key=lambda r: r.i)
        return cls(np.array([r.w for r in rows]), np.array([r.b for r in rows]))


def kernel_gamma(train: DataFrame, features: list[str] = MODEL_FEATURES) -> float:
    """gamma = 1 / (p * variance of all feature values of the training matrix)."""
    long = train.select(F.explode(F.array(*[F.col(c) for c in features])).alias("v"))
    var = long.agg(F.var_pop("v")).first()[0] or 0.0
    return 1.0 / (len(features) * var) if var > 0 else 1.0


def trained_labels(train: DataFrame) -> DataFrame:
    """The ratings that have training rows, numbered without gaps."""
    return train.select(LABEL).distinct().withColumn(
        "label_index", (F.row_number().over(Window.orderBy(LABEL)) - 1).cast("int"))


def fit_rbf_svm(train: DataFrame, c: float = 1.0, seed: int = 42,
                dims: int = 128) -> tuple[FourierFeatures, VectorMachines]:
    """One-vs-rest linear SVMs on random Fourier features with the penalty ``c``.

    Predictions are numbers of ``trained_labels``: a rating that only the test rows have
    is neither fitted nor predicted.
    """
    train = train.drop("label_index").join(trained_labels(train), LABEL)
    n = train.count()
    fourier = FourierFeatures.draw(kernel_gamma(train), len(MODEL_FEATURES), dims, seed)
    rows = in_fixed_order(train.select(KEY, *MODEL_FEATURES, "label_index"), n).checkpoint()
    model = fit_machines(rows, MODEL_FEATURES, fourier.of, c)
    return fourier, model


def label_table(training_frame: DataFrame) -> DataFrame:
    return training_frame.select(LABEL, "label_index").distinct()


def predict_with(model, frame: DataFrame, labels: DataFrame) -> DataFrame:
    """Score ``frame`` (which already has the ``features`` array) and map indexes back to ratings."""
    scored = model.transform(frame).select(KEY, LABEL, F.col("prediction").cast("int").alias("pi"))
    names = labels.select(F.col("label_index").alias("pi"), F.col(LABEL).alias("prediction"))
    return scored.join(names, "pi").select(KEY, LABEL, "prediction")


def predict_forest(forest: RandomForest, frame: DataFrame, labels: DataFrame) -> DataFrame:
    """The forest's rating of each row."""
    names = labels.select("label_index", F.col(LABEL).alias("prediction"))
    return (frame.select(KEY, LABEL).join(forest.predict(frame, KEY), KEY).join(names, "label_index")
            .select(KEY, LABEL, "prediction"))


# ---------------------------------------------------------------- evaluation

def build_classification_report(scored: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per label, plus accuracy, macro and weighted rows.

    Computed from the confusion counts; a denominator of 0 gives 0.
    """
    pairs = scored.groupBy(LABEL, "prediction").agg(F.count("*").alias("n"))
    truth = pairs.groupBy(F.col(LABEL).alias("label")).agg(F.sum("n").alias("support"))
    predicted = pairs.groupBy(F.col("prediction").alias("label")).agg(F.sum("n").alias("pred"))
    hits = (pairs.where(F.col(LABEL) == F.col("prediction"))
            .select(F.col(LABEL).alias("label"), F.col("n").alias("tp")))
    per = (truth.join(predicted, "label", "full").join(hits, "label", "left")
           .select("label", F.coalesce("tp", F.lit(0)).alias("tp"),
                   F.coalesce("support", F.lit(0)).alias("support"),
                   F.coalesce("pred", F.lit(0)).alias("pred")))
    zero = F.lit(0.0)
    per = per.select(
        "label",
        F.when(F.col("pred") > 0, F.col("tp") / F.col("pred")).otherwise(zero).alias("precision"),
        F.when(F.col("support") > 0, F.col("tp") / F.col("support")).otherwise(zero).alias("recall"),
        "support", "tp")
    per = per.withColumn("f1", F.when((F.col("precision") + F.col("recall")) > 0,
                                      2 * F.col("precision") * F.col("recall")
                                      / (F.col("precision") + F.col("recall"))).otherwise(zero))
    totals = per.agg(F.sum("support").alias("total"), F.sum("tp").alias("correct"),
                     F.avg("precision").alias("mp"), F.avg("recall").alias("mr"),
                     F.avg("f1").alias("mf"),
                     F.sum(F.col("precision") * F.col("support")).alias("wp"),
                     F.sum(F.col("recall") * F.col("support")).alias("wr"),
                     F.sum(F.col("f1") * F.col("support")).alias("wf"))
    total = F.col("total")
    summary = totals.select(F.explode(F.array(
        F.struct(F.lit("accuracy").alias("label"), F.lit(None).cast("double").alias("precision"),
                 F.lit(None).cast("double").alias("recall"),
                 F.when(total > 0, F.col("correct") / total).otherwise(zero).alias("f1"),
                 total.cast("long").alias("support")),
        F.struct(F.lit("macro avg").alias("label"), F.col("mp").alias("precision"),
                 F.col("mr").alias("recall"), F.col("mf").alias("f1"),
                 total.cast("long").alias("support")),
        F.struct(F.lit("weighted avg").alias("label"),
                 F.when(total > 0, F.col("wp") / total).otherwise(zero).alias("precision"),
                 F.when(total > 0, F.col("wr") / total).otherwise(zero).alias("recall"),
                 F.when(total > 0, F.col("wf") / total).otherwise(zero).alias("f1"),
                 total.cast("long").alias("support")),
    )).alias("s")).select("s.*")
    return (per.select("label", "precision", "recall", "f1", F.col("support").cast("long"))
            .unionByName(summary))


# ---------------------------------------------------------------- workflow

class RatingModels:
    """The forest, nearest-neighbour and kernel models for one set of training and test rows.

    ``train`` has film_id, rating, label_index and the unscaled features; ``test`` needs no
    label_index. Features are scaled by the statistics of ``scale_by``, by default those of
    the training rows. Both sets are cut from their lineage with ``checkpoint()`` (written
    below ``spark.checkpoint.dir``), so a lost executor never recomputes the feature joins
    and every model sees the same rows.
    """

    def __init__(self, train: DataFrame, test: DataFrame, scale_by: DataFrame | None = None):
        self.stats = fit_scaler(train if scale_by is None else scale_by)
        self.train = apply_scaler(train, self.stats).checkpoint()
        self.test = apply_scaler(test, self.stats).checkpoint()
        self.labels = label_table(self.train)

    def knn(self) -> DataFrame:
        return knn_predict(self.train, self.test)

    def approx_knn(self) -> DataFrame:
        return approx_knn_predict(self.train, self.test)

    def forest(self, seed: int = 38) -> tuple[RandomForest, DataFrame]:
        model = fit_random_forest(self.train, seed=seed)
        return model, predict_forest(model, self.test, self.labels)

    def svm(self) -> tuple[tuple[FourierFeatures, VectorMachines], DataFrame]:
        fourier, model = fit_rbf_svm(self.train)
        mapped = fourier.transform(self.test).checkpoint()
        return (fourier, model), predict_with(model, mapped, trained_labels(self.train))

    def forest_and_svm(self) -> tuple:
        """What ``forest`` and ``svm`` return, fitted at the same time: neither fills a cluster."""
        with ThreadPool(2) as pool:
            return tuple(pool.map(inheritable_thread_target(self.train.sparkSession)(lambda fit: fit()),
                                  (self.forest, self.svm), chunksize=1))


class RatingWorkflow(RatingModels):
    """The modelling job over one source: training frame, split, scaled rows and models.

    With ``ml_fact``, the feature table that a refresh has stored, no source table is read.
    Features are scaled by the statistics of all rows, or with ``fit_on="train"`` by those
    of the training rows only.
    """

    def __init__(self, spark: SparkSession, source: str | None = None,
                 ml_fact: DataFrame | None = None, fit_on: str = "all"):
        if fit_on not in ("all", "train"):
            raise ValueError(f"fit_on must be 'all' or 'train', not {fit_on!r}")
        ensure_checkpoint_dir(spark)
        features = ml_fact if ml_fact is not None else ml_fact_from_source(spark, source)
        self.frame = build_training_frame(features).checkpoint()
        self.split = build_stratified_split(self.frame).checkpoint()
        both = self.frame.join(self.split.select(KEY, "is_test"), KEY)
        super().__init__(both.where(~F.col("is_test")).drop("is_test"),
                         both.where(F.col("is_test")).drop("is_test"),
                         scale_by=self.frame if fit_on == "all" else None)


def save_models(spark: SparkSession, models: RatingModels, forest: RandomForest,
                svm: tuple[FourierFeatures, VectorMachines], location: str) -> None:
    """Write the three models and the scaling statistics they need below ``location``."""
    forest.save(f"{location}/random_forest")
    fourier, machines = svm
    machines.save(spark, f"{location}/rbf_svm/model")
    fourier.to_frame(spark).write.mode("overwrite").parquet(f"{location}/rbf_svm/fourier")
    trained_labels(models.train).write.mode("overwrite").parquet(f"{location}/rbf_svm/labels")
    # The nearest-neighbour model is its scaled training rows.
    models.train.write.mode("overwrite").parquet(f"{location}/knn/train")
    stats = [(c, m, s) for c, (m, s) in models.stats.items()]
    spark.createDataFrame(stats, "feature string, mean double, dev double").write.mode(
        "overwrite").parquet(f"{location}/scaler")
    models.labels.write.mode("overwrite").parquet(f"{location}/labels")


def load_and_score(spark: SparkSession, location: str, raw_test: DataFrame) -> dict[str, DataFrame]:
    """Reload the saved models from ``location`` alone and score unscaled test rows."""
    stats = {r.feature: (r.mean, r.dev) for r in spark.read.parquet(f"{location}/scaler").collect()}
    stats = {c: stats[c] for c in MODEL_FEATURES}
    ensure_checkpoint_dir(spark)
    test = apply_scaler(raw_test, stats).checkpoint()
    labels = spark.read.parquet(f"{location}/labels")
    forest = RandomForest.load(spark, f"{location}/random_forest")
    machines = VectorMachines.load(spark, f"{location}/rbf_svm/model")
    fourier = FourierFeatures.from_frame(spark.read.parquet(f"{location}/rbf_svm/fourier"))
    train = spark.read.parquet(f"{location}/knn/train")
    return {
        "random_forest": predict_forest(forest, test, labels),
        "knn": knn_predict(train, test),
        # Stored, as after fitting: the machines of all ratings read these rows.
        "rbf_svm": predict_with(machines, fourier.transform(test).checkpoint(),
                                spark.read.parquet(f"{location}/rbf_svm/labels")),
    }


# ---------------------------------------------------------------- runners

def training_frame(spark: SparkSession, source: str) -> DataFrame:
    return build_training_frame(ml_fact_from_source(spark, source))


def describe_features(spark: SparkSession, source: str) -> DataFrame:
    return build_describe_features(ml_fact_from_source(spark, source))


def approx_feature_quartiles(spark: SparkSession, source: str) -> DataFrame:
    return build_approx_feature_quartiles(ml_fact_from_source(spark, source))


def ml_fact_preview(spark: SparkSession, source: str) -> DataFrame:
    return build_ml_fact_preview(ml_fact_from_source(spark, source))


def standardize_features(spark: SparkSession, source: str) -> DataFrame:
    return build_standardize_features(training_frame(spark, source))


def class_distribution(spark: SparkSession, source: str) -> DataFrame:
    return build_class_distribution(training_frame(spark, source))


def stratified_split(spark: SparkSession, source: str) -> DataFrame:
    return build_stratified_split(training_frame(spark, source))


def knn_rating(spark: SparkSession, source: str) -> DataFrame:
    return RatingWorkflow(spark, source).knn()


def approx_knn_rating(spark: SparkSession, source: str) -> DataFrame:
    return RatingWorkflow(spark, source).approx_knn()


def random_forest_rating(spark: SparkSession, source: str) -> DataFrame:
    return RatingWorkflow(spark, source).forest()[1]


def rbf_svm_rating(spark: SparkSession, source: str) -> DataFrame:
    return RatingWorkflow(spark, source).svm()[1]


def classification_report(spark: SparkSession, source: str) -> DataFrame:
    return build_classification_report(knn_rating(spark, source))


def train_rating_classifiers(spark: SparkSession, source: str,
                             model_location: str | None = None) -> DataFrame:
    """Scale, split, fit the three models, save them and report each on the test split."""
    wf = RatingWorkflow(spark, source)
    (forest, forest_pred), (svm, svm_pred) = wf.forest_and_svm()
    location = model_location or fresh_location(spark, "rating-models")
    save_models(spark, wf, forest, svm, location)
    reports = [build_classification_report(pred).select(F.lit(name).alias("model"), "*")
               for name, pred in (("random_forest", forest_pred), ("knn", wf.knn()),
                                  ("rbf_svm", svm_pred))]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    out.write.mode("overwrite").parquet(f"{location}/reports")
    return spark.read.parquet(f"{location}/reports")


def persist_models(spark: SparkSession, source: str, model_location: str | None = None) -> DataFrame:
    """Save the three fitted models, reload them and score the test rows both ways."""
    location = model_location or fresh_location(spark, "rating-models")
    wf = RatingWorkflow(spark, source)
    (forest, forest_pred), (svm, svm_pred) = wf.forest_and_svm()
    save_models(spark, wf, forest, svm, location)
    before = {"random_forest": forest_pred, "knn": wf.knn(), "rbf_svm": svm_pred}
    raw_test = wf.frame.join(wf.split.where("is_test").select(KEY), KEY)
    after = load_and_score(spark, location, raw_test)
    out = None
    for name in ("random_forest", "knn", "rbf_svm"):
        pair = (before[name].select(KEY, "prediction")
                .join(after[name].select(KEY, F.col("prediction").alias("reloaded_prediction")), KEY)
                .select(F.lit(name).alias("model"), KEY, "prediction", "reloaded_prediction"))
        out = pair if out is None else out.unionByName(pair)
    return out


# ---------------------------------------------------------------- reference SQL (DuckDB)

_FEATURE_LIST = ", ".join(MODEL_FEATURES)

TRAINING_FRAME_SQL = f"""
WITH m AS (SELECT * FROM ({_ML_FACT_SQL}) x
           WHERE rating IS NOT NULL AND {' AND '.join(f'{c} IS NOT NULL' for c in MODEL_FEATURES)}),
l AS (SELECT rating, CAST(row_number() OVER (ORDER BY rating) - 1 AS INTEGER) AS label_index
      FROM (SELECT DISTINCT rating FROM m))
SELECT m.film_id, m.rating, l.label_index,
       {', '.join(f'CAST(m.{c} AS DOUBLE) AS {c}' for c in MODEL_FEATURES)}
FROM m JOIN l ON l.rating = m.rating
"""

CLASS_DISTRIBUTION_SQL = f"""
SELECT rating, COUNT(*) AS rows FROM ({TRAINING_FRAME_SQL}) t GROUP BY rating
"""

DESCRIBE_FEATURES_SQL = f"""
WITH m AS (SELECT {', '.join(f'CAST({c} AS DOUBLE) AS {c}' for c in MODEL_FEATURES)}
           FROM ({_ML_FACT_SQL}) x),
l AS (UNPIVOT m ON {_FEATURE_LIST} INTO NAME feature VALUE value)
SELECT feature, COUNT(value) AS count, avg(CAST(value AS DOUBLE)) AS mean,
       stddev_samp(CAST(value AS DOUBLE)) AS std, min(CAST(value AS DOUBLE)) AS min,
       quantile_cont(CAST(value AS DOUBLE), 0.25) AS p25,
       quantile_cont(CAST(value AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(value AS DOUBLE), 0.75) AS p75,
       max(CAST(value AS DOUBLE)) AS max
FROM l WHERE value IS NOT NULL GROUP BY feature
"""

ML_FACT_PREVIEW_SQL = f"""
SELECT film_id, {_FEATURE_LIST}, rating FROM ({_ML_FACT_SQL}) x ORDER BY film_id LIMIT 5
"""

STANDARDIZE_FEATURES_SQL = f"""
WITH t AS ({TRAINING_FRAME_SQL}),
s AS (SELECT {', '.join(f'avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}' for c in MODEL_FEATURES)}
      FROM t)
SELECT t.film_id, t.rating,
       {', '.join(f'CASE WHEN s.s_{c} = 0 THEN 0.0 ELSE (t.{c} - s.m_{c}) / s.s_{c} END AS {c}'
                  for c in MODEL_FEATURES)}
FROM t, s
"""

STRATIFIED_SPLIT_SQL = f"""
WITH t AS ({TRAINING_FRAME_SQL}),
c AS (SELECT rating, COUNT(*) AS c FROM t GROUP BY rating),
q AS (SELECT rating, c // 5 AS base, c % 5 AS rem,
             (SUM(c) OVER () + 4) // 5 - SUM(c // 5) OVER () AS missing,
             row_number() OVER (ORDER BY c % 5 DESC, rating) AS ord FROM c),
quota AS (SELECT rating, base + CASE WHEN ord <= missing THEN 1 ELSE 0 END AS quota FROM q),
r AS (SELECT film_id, rating,
             row_number() OVER (PARTITION BY rating ORDER BY md5('38:' || film_id), film_id) AS pos
      FROM t)
SELECT r.film_id, r.rating, r.pos <= quota.quota AS is_test
FROM r JOIN quota ON quota.rating = r.rating
"""

KNN_RATING_SQL = f"""
WITH s AS ({STANDARDIZE_FEATURES_SQL}),
sp AS ({STRATIFIED_SPLIT_SQL}),
tr AS (SELECT s.* FROM s JOIN sp USING (film_id) WHERE NOT sp.is_test),
te AS (SELECT s.* FROM s JOIN sp USING (film_id) WHERE sp.is_test),
d AS (SELECT te.film_id, te.rating, tr.film_id AS n_id, tr.rating AS n_rating,
             sqrt({' + '.join(f'(te.{c} - tr.{c}) * (te.{c} - tr.{c})' for c in MODEL_FEATURES)})
               AS dist
      FROM te, tr),
k AS (SELECT *, row_number() OVER (PARTITION BY film_id ORDER BY dist, n_id) AS rk FROM d),
v AS (SELECT film_id, rating, n_rating, COUNT(*) AS votes FROM k WHERE rk <= 5
      GROUP BY film_id, rating, n_rating)
SELECT film_id, rating, arg_min(n_rating, (-votes, n_rating)) AS prediction
FROM v GROUP BY film_id, rating
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH s AS ({KNN_RATING_SQL}),
labels AS (SELECT rating AS label FROM s UNION SELECT prediction FROM s),
per AS (SELECT l.label,
               (SELECT COUNT(*) FROM s WHERE s.rating = l.label AND s.prediction = l.label) AS tp,
               (SELECT COUNT(*) FROM s WHERE s.rating = l.label) AS support,
               (SELECT COUNT(*) FROM s WHERE s.prediction = l.label) AS pred
        FROM labels l),
m AS (SELECT label, support,
             CASE WHEN pred > 0 THEN tp / pred ELSE 0 END AS precision,
             CASE WHEN support > 0 THEN tp / support ELSE 0 END AS recall FROM per),
f AS (SELECT *, CASE WHEN precision + recall > 0
                     THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1 FROM m),
tot AS (SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE rating = prediction) AS correct FROM s)
SELECT label, precision, recall, f1, support FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, correct / n, n FROM tot
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), (SELECT n FROM tot) FROM f
UNION ALL SELECT 'weighted avg', SUM(precision * support) / SUM(support),
                 SUM(recall * support) / SUM(support), SUM(f1 * support) / SUM(support),
                 (SELECT n FROM tot) FROM f
"""
