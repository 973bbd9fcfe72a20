"""Training, evaluation, explanation and scoring jobs of the stacked default model.

Training rows are the point-in-time labelled rows of labels dated 2024-03-01 to
2024-06-01; a stable hash of ``customer_id|event_date`` sends 80% to training
and the rest to test. The fitted stack is kept in a model registry folder
(under the output root, keyed by the data folder and the parameters) so that
the evaluation, explanation and scoring jobs reuse one fit instead of
retraining.
"""

from __future__ import annotations

import hashlib
import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from riskloom.functions.columns import confidence, hash_bucket_100, risk_level, sha256_hex
from riskloom.operators import explain, metrics, prepare
from riskloom.operators.boosting import Forest, probability
from riskloom.operators.model import (LEARNER_A, N_FOLDS, StackedModel, StackParams, cross_validated_auc, fit_base_learners,
                                      fit_neural, fit_stack)
from riskloom.session import job_path, output_root, stored
from riskloom.sources import feature_store as fs
from riskloom.sources.tables import DEFAULT_EVENTS, FEATURE_ROWS, read_table

log = logging.getLogger(__name__)

MODEL_VERSION = "v1.1.0"
TRAIN_START, TRAIN_END = "2024-03-01", "2024-06-01"
BACK_TEST_AS_OF = "2024-06-15 00:00:00"
FEATURES = fs.MODEL_FEATURES
TUNING_TREES = 150


def _registry_key(labelled: DataFrame, params: StackParams) -> str:
    """Changes with the parameters and with any labelled row, wherever the rows are stored."""
    row_hash = F.xxhash64(*[F.col(c) for c in sorted(labelled.columns)])
    seen = labelled.agg(F.count(F.lit(1)), F.bit_xor(row_hash)).first()
    return hashlib.sha256(f"{params.key()}|{seen[0]}|{seen[1]}".encode()).hexdigest()[:16]


class ModelRun:
    """Labelled rows, their split and the fitted stack for one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str, params: StackParams | None = None,
                 version: str = MODEL_VERSION):
        self.spark, self.data_dir = spark, data_dir
        self.params = params or StackParams()
        self.version = version
        rows = prepare.training_rows(read_table(spark, data_dir, DEFAULT_EVENTS),
                                     read_table(spark, data_dir, FEATURE_ROWS),
                                     TRAIN_START, TRAIN_END)
        split = prepare.holdout_split(rows)
        self.labelled = stored(prepare.as_double_features(split, FEATURES), "labelled_rows")
        self.registry = f"{output_root(spark)}/models/{_registry_key(self.labelled, self.params)}"
        self.train = self.labelled.filter(F.col("split") == "train").drop("split")
        self.test = self.labelled.filter(F.col("split") == "test").drop("split")
        self._model: StackedModel | None = None

    @property
    def model_root(self) -> str:
        return f"{self.registry}/{self.version}"

    def model(self) -> StackedModel:
        """Load the registered stack, fitting and registering it on first use.

        The fitted stack scores the test rows before it is saved, so that a loaded
        copy can be held against it.
        """
        if self._model is None:
            try:
                self._model = StackedModel.load(self.spark, self.registry, self.version)
            except FileNotFoundError:
                prepare.require_rows(self.train, "training rows")
                fit = fit_stack(self.train, FEATURES, self.params, self.version)
                fit.oof.write.mode("overwrite").parquet(f"{self.model_root}/oof")
                (fit.model.predict(self.test).select("customer_id", "event_date", "risk_score")
                 .write.mode("overwrite").parquet(f"{self.model_root}/fitted_scores"))
                fit.model.save(self.spark, self.registry, self.version)
                self._model = StackedModel.load(self.spark, self.registry, self.version)
        return self._model

    def base_nodes(self) -> DataFrame:
        """Node table of both base learners fitted on all training rows, registered on first use."""
        path = f"{self.registry}/learners"
        try:
            return self.spark.read.parquet(path)
        except AnalysisException:
            prepare.require_rows(self.train, "training rows")
            fit_base_learners(self.train, FEATURES, self.params).write.mode("overwrite").parquet(path)
            return self.spark.read.parquet(path)

    def base_learner(self, name: str) -> Forest:
        return Forest(self.base_nodes().where(F.col("learner") == name).toPandas())

    def oof(self) -> DataFrame:
        self.model()
        return self.spark.read.parquet(f"{self.model_root}/oof")

    def test_scores(self) -> DataFrame:
        return self.model().predict(self.test)

    def filled_test(self) -> DataFrame:
        return prepare.apply_fill(self.test, prepare.fit_medians(self.train, FEATURES))


def _pairs(scored: DataFrame) -> DataFrame:
    return scored.select(F.col("risk_score").alias("s"), F.col("label").alias("y"))


def evaluate(scored: DataFrame) -> dict:
    """AUC, KS, Gini and precision at the top decile of scored test rows (scalars)."""
    pairs = stored(_pairs(scored), "scored_pairs")
    m = metrics._one_row(pairs).collect()[0]
    p10 = metrics.precision_at(pairs, 0.9).collect()[0]
    auc = m["auc_roc"]
    return {"auc_roc": auc, "ks_statistic": m["ks_statistic"],
            "gini": None if auc is None else 2 * auc - 1,
            "precision_at_10": p10["precision_at_10"]}


def train_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole training job: profile, impute, fit the stack, evaluate on test rows, save, gate.

    The profile and the metrics row are written beside the registered model.
    A failed gate is reported in ``passed``, not raised.
    """
    run = ModelRun(spark, data_dir)
    profile = prepare.dataset_profile(run.train, FEATURES)
    profile.write.mode("overwrite").parquet(f"{run.model_root}/profile")
    model = run.model()
    m = evaluate(model.predict(run.test))
    n_train, n_test = run.train.count(), run.test.count()
    passed = all(m[k] is not None and m[k] >= t for k, t in metrics.QUALITY_GATES.items())
    if not passed:
        log.warning("model %s misses a quality gate: %s", run.version, m)
    row = spark.createDataFrame(
        [(run.version, n_train, n_test, m["auc_roc"], m["ks_statistic"], m["gini"],
          m["precision_at_10"], passed)],
        "model_version string, n_train long, n_test long, auc_roc double, ks_statistic double, "
        "gini double, precision_at_10 double, passed boolean")
    row.write.mode("overwrite").parquet(f"{run.model_root}/metrics")
    return spark.read.parquet(f"{run.model_root}/metrics")


def tune_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated AUC of boosters of several depths and rates on the training rows; the best is marked and saved.

    All rows of a customer are in one fold, so that no learner is judged on customers it knows.
    """
    run = ModelRun(spark, data_dir)
    prepare.require_rows(run.train, "training rows")
    rows = stored(run.train.withColumn("fold", (hash_bucket_100("customer_id") % N_FOLDS).cast("int")), "tuning_rows")
    settings = [(depth, rate) for depth in (4, 6, 8) for rate in (0.05, 0.1)]
    candidates = {str(i): replace(LEARNER_A, trees=TUNING_TREES, depth=depth, rate=rate) for i, (depth, rate) in enumerate(settings)}
    by_fold = cross_validated_auc(rows, FEATURES, candidates)
    named = spark.createDataFrame([(str(i), *own) for i, own in enumerate(settings)],
                                  "learner string, max_depth int, learning_rate double")
    best_first = Window.orderBy(F.col("mean_auc").desc_nulls_last(), "max_depth", "learning_rate")
    found = (named.join(by_fold, "learner").groupBy("max_depth", "learning_rate")
             .agg(F.lit(rows.count()).alias("n_rows"), F.avg("auc_roc").alias("mean_auc"), F.min("auc_roc").alias("min_auc"))
             .withColumn("is_best", F.row_number().over(best_first) == 1))
    found = stored(found, "tuning_report")
    found.where("is_best").write.mode("overwrite").parquet(f"{run.registry}/tuned_settings")
    return found


def base_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows with both base learners' default probabilities."""
    run = ModelRun(spark, data_dir)
    return run.filled_test().select(
        "customer_id", "event_date", F.col("label").cast("int").alias("label"),
        *[probability(run.base_learner(f"base_{name}"), FEATURES).alias(f"p_{name}") for name in "ab"])


def out_of_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each training row scored by base learners fit without its fold."""
    run = ModelRun(spark, data_dir)
    return run.oof().select("customer_id", "event_date", F.col("label").cast("int").alias("label"),
                            F.col("fold").cast("int").alias("fold"), "oof_a", "oof_b")


def meta_learner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intercept and coefficients of the logistic meta-learner."""
    m = ModelRun(spark, data_dir).model()
    return spark.createDataFrame([(m.intercept, m.coef_a, m.coef_b)],
                                 "intercept double, coef_a double, coef_b double")


def ensemble_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stacked default probability of each test row."""
    run = ModelRun(spark, data_dir)
    return run.test_scores().select("customer_id", "event_date",
                                    F.col("label").cast("int").alias("label"), "risk_score")


def model_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores that the stack gave right after fitting and those of its saved copy, side by side."""
    run = ModelRun(spark, data_dir)
    run.model()
    loaded = StackedModel.load(spark, run.registry, run.version)
    before = spark.read.parquet(f"{run.model_root}/fitted_scores").withColumnRenamed("risk_score", "score_before")
    after = loaded.predict(run.test).select("customer_id", "event_date",
                                            F.col("risk_score").alias("score_after"))
    return before.join(after, ["customer_id", "event_date"])


def neural_base_learner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed-forward network on standardised features, scored on test rows."""
    run = ModelRun(spark, data_dir)
    score = fit_neural(run.train, FEATURES)
    return score(run.test).select("customer_id", "event_date",
                                  F.col("label").cast("int").alias("label"), "p_nn")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features ranked by the first booster's share of split gain."""
    nodes = ModelRun(spark, data_dir).base_nodes()
    return explain.split_importance(nodes.where("learner = 'base_a'"), FEATURES)


def shap_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tree Shapley values of the first booster's log-odds for each test row and feature."""
    run = ModelRun(spark, data_dir)
    return explain.shap_long(run.filled_test(), FEATURES, run.base_learner("base_a"))


def top_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five features moving each test row's log-odds most, with direction."""
    contrib = shap_contributions(spark, data_dir)
    return explain.top_reasons(contrib, 5).drop("contribution")


def latest_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = fs.latest_features(read_table(spark, data_dir, FEATURE_ROWS))
    return prepare.as_double_features(latest, FEATURES)


def score_latest(run: ModelRun, latest: DataFrame) -> DataFrame:
    """Latest feature rows through the registered stack with band, confidence and version."""
    scored = run.model().predict(latest)
    return scored.select(
        "customer_id", "feature_timestamp", "feature_version", "risk_score",
        risk_level("risk_score").alias("risk_level"), confidence("risk_score").alias("confidence"),
        F.lit(run.version).alias("model_version"),
        F.current_timestamp().alias("prediction_timestamp"))


def score_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole batch scoring job over every customer's newest feature row."""
    run = ModelRun(spark, data_dir)
    return score_latest(run, latest_model_inputs(spark, data_dir)).select(
        "customer_id", "risk_score", "risk_level", "confidence", "model_version",
        "prediction_timestamp")


def score_as_of(run: ModelRun, rows: DataFrame, events: DataFrame, as_of: str) -> DataFrame:
    """Every customer's score from the feature rows known at ``as_of``, and the outcome that followed.

    A row is known once it is both dated and written, so later restatements
    are not used. The outcome is the customer's earliest label dated after that
    day, null if there is none.
    """
    until = F.lit(as_of).cast("timestamp_ntz")
    known = rows.where((F.col("feature_timestamp") <= until) & (F.col("created_at") <= until))
    scored = score_latest(run, prepare.as_double_features(fs.latest_features(known), FEATURES))
    outcomes = (fs.labels_once(events).where(F.col("event_date") > F.to_date(until)).groupBy("customer_id")
                .agg(F.min("event_date").alias("outcome_date"), F.min_by("is_default", "event_date").alias("is_default")))
    return scored.join(outcomes, "customer_id", "left").select(
        "customer_id", "feature_timestamp", "risk_score", "risk_level", "confidence", "model_version",
        "outcome_date", "is_default")


def score_customers_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-test of the default model as of 2024-06-15; logs AUC, KS and Gini of the known outcomes."""
    scored = stored(score_as_of(ModelRun(spark, data_dir), read_table(spark, data_dir, FEATURE_ROWS),
                                read_table(spark, data_dir, DEFAULT_EVENTS), BACK_TEST_AS_OF), "back_test")
    with_outcome = scored.where("is_default IS NOT NULL").withColumn("label", F.col("is_default").cast("int"))
    log.info("back-test as of %s: %s", BACK_TEST_AS_OF, evaluate(with_outcome))
    return scored


PREDICTION_LOG_COLUMNS = (["prediction_id", "customer_id", "prediction_timestamp", "risk_score",
                           "risk_level", "model_version", "feature_version"]
                          + [c for k in range(1, 6)
                             for c in (f"top_feature_{k}", f"top_feature_{k}_contribution")])


def prediction_log_rows(run: ModelRun, latest: DataFrame) -> DataFrame:
    """Scored rows with deterministic ids and the top five reasons as columns."""
    model = run.model()
    scored = score_latest(run, latest)
    filled = prepare.apply_fill(latest, {f: model.medians.get(f) for f in FEATURES})
    contrib = explain.shap_long(filled.select("customer_id", "feature_timestamp", *FEATURES),
                                FEATURES, model.base_a, keys=("customer_id", "feature_timestamp"))
    top = explain.top_reasons(contrib, 5, keys=("customer_id", "feature_timestamp"))
    wide = top.groupBy("customer_id", "feature_timestamp").agg(
        *[F.max(F.when(F.col("rank") == k, F.col("feature_name"))).alias(f"top_feature_{k}")
          for k in range(1, 6)],
        *[F.max(F.when(F.col("rank") == k, F.col("contribution"))).alias(f"top_feature_{k}_contribution")
          for k in range(1, 6)])
    out = scored.join(wide, ["customer_id", "feature_timestamp"], "left")
    pid = sha256_hex(F.col("customer_id"), F.col("model_version"),
                     F.date_format("feature_timestamp", "yyyy-MM-dd HH:mm:ss"))
    return out.withColumn("prediction_id", pid).select(*PREDICTION_LOG_COLUMNS)


def append_prediction_log(spark: SparkSession, rows: DataFrame, log_path: str) -> DataFrame:
    """Append rows whose prediction id is not yet in the log; rerunning adds nothing."""
    try:
        existing = spark.read.parquet(log_path).select("prediction_id")
        new = rows.join(existing, "prediction_id", "left_anti")
    except AnalysisException:
        new = rows
    new.dropDuplicates(["prediction_id"]).write.mode("append").parquet(log_path)
    return spark.read.parquet(log_path)


def log_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every customer's newest row and append it to the prediction log."""
    run = ModelRun(spark, data_dir)
    rows = prediction_log_rows(run, latest_model_inputs(spark, data_dir))
    return append_prediction_log(spark, rows, job_path(spark, data_dir, "prediction_log")).select(
        *PREDICTION_LOG_COLUMNS)
