"""The stacked default-risk model.

Two boosted-tree learners are the base. Their out-of-fold probabilities (5 folds,
dealt in turn within each label class) train a logistic meta-learner with an L2
penalty; the base learners are also fit on all training rows. Missing features are
filled with training medians, which are saved with the model together with the feature
order.

All twelve learners are fit in one job on the cluster (``operators/boosting``); only
their trees, the medians and a handful of scalars reach the driver.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

import pandas as pd
from pyspark.ml.classification import LogisticRegression, MultilayerPerceptronClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from riskloom.operators.boosting import BoosterParams, Forest, fit_boosters, probability, without_fold
from riskloom.operators.metrics import rank_metrics
from riskloom.operators.prepare import apply_fill, fit_medians
from riskloom.session import stored

# Defaults are rare and the features weak, so leaves are large and each tree sees few features. These values gave the
# best out-of-fold AUC on the training rows; held-out rows played no part.
LEARNER_A = BoosterParams(trees=500, rate=0.05, depth=6, row_share=0.8, feature_share=0.4, min_rows=40, l2=10.0)
LEARNER_B = BoosterParams(trees=500, rate=0.05, depth=8, feature_share=0.4, min_rows=40, l2=10.0)
# Meta-learner: logistic regression, L2 with inverse strength C = 1, intercept not penalised.
META_C = 1.0
N_FOLDS = 5
# Optional neural base learner: hidden layers of 128, 64 and 32 units.
NEURAL_HIDDEN = [128, 64, 32]
NEURAL_ROUNDS = (5, 10, 20, 40, 80)


@dataclass(frozen=True)
class StackParams:
    learner_a: BoosterParams = LEARNER_A
    learner_b: BoosterParams = LEARNER_B
    meta_c: float = META_C
    folds: int = N_FOLDS

    def key(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)


def assemble(df: DataFrame, features: Sequence[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol=out).transform(df)


def positive_probability(col: str = "probability") -> F.Column:
    return vector_to_array(F.col(col))[1]


def positions_within(df: DataFrame, group_col: str, order_cols: Sequence[str],
                     n_parts: int | None = None) -> DataFrame:
    """0-based position of each row within its group in ``order_cols`` order, as ``_pos``.

    Rows are range-partitioned on (group, order); each partition numbers its
    rows locally and adds the count of its group's rows in earlier partitions,
    taken from a table with one row per (partition, group). No task ever
    holds a whole group.
    """
    parts = n_parts or max(1, df.sparkSession.sparkContext.defaultParallelism)
    ranged = stored(df.repartitionByRange(parts, group_col, *order_cols)
                    .withColumn("_part", F.spark_partition_id()), "ranged_rows")
    local = ranged.withColumn("_local", F.row_number().over(
        Window.partitionBy("_part", group_col).orderBy(*order_cols)) - 1)
    counts = ranged.groupBy("_part", group_col).agg(F.count(F.lit(1)).alias("_n"))
    ow = Window.partitionBy(group_col).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(ow), F.lit(0))).drop("_n")
    out = local.join(F.broadcast(offsets), ["_part", group_col])
    return out.withColumn("_pos", (F.col("_local") + F.col("_off")).cast("long")).drop(
        "_part", "_local", "_off")


def assign_folds(train: DataFrame, folds: int = N_FOLDS, label_col: str = "label",
                 order_cols: Sequence[str] = ("customer_id", "event_date")) -> DataFrame:
    """Within each label class, rows in key order are dealt to folds 0, 1, ..., k-1 in turn."""
    pos = positions_within(train, label_col, list(order_cols))
    return pos.withColumn("fold", F.pmod(F.col("_pos"), F.lit(folds)).cast("int")).drop("_pos")


def meta_regression(n_rows: int, c: float = META_C) -> LogisticRegression:
    """L2 logistic regression equal to minimising ``0.5 |w|^2 + C sum(logloss)``.

    Spark minimises ``mean(logloss) + regParam / 2 |w|^2`` (elastic net 0);
    dividing the first objective by ``C n`` gives ``regParam = 1 / (C n)``.
    Features are not standardised and the intercept is not penalised.
    """
    return LogisticRegression(featuresCol="meta_features", labelCol="label",
                              regParam=1.0 / (c * max(n_rows, 1)), elasticNetParam=0.0,
                              standardization=False, fitIntercept=True, maxIter=200, tol=1e-10)


@dataclass
class StackedModel:
    """Fitted stack: base learners, meta-learner coefficients, feature order and medians."""
    features: list[str]
    medians: dict[str, float | None]
    base_a: Forest
    base_b: Forest
    intercept: float
    coef_a: float
    coef_b: float
    version: str = "v0"

    def prepare(self, rows: DataFrame) -> DataFrame:
        """Fill missing features with the saved medians."""
        missing = [f for f in self.features if f not in rows.columns]
        if missing:
            raise ValueError(f"feature columns missing: {missing}")
        return apply_fill(rows, {f: self.medians.get(f) for f in self.features})

    def predict(self, rows: DataFrame) -> DataFrame:
        """Adds ``p_a``, ``p_b`` and ``risk_score``, the meta-learner's default probability."""
        filled = self.prepare(rows)
        scored = filled.withColumns({"p_a": probability(self.base_a, self.features),
                                     "p_b": probability(self.base_b, self.features)})
        z = F.lit(self.intercept) + F.lit(self.coef_a) * F.col("p_a") + F.lit(self.coef_b) * F.col("p_b")
        return scored.withColumn("risk_score", F.lit(1.0) / (F.lit(1.0) + F.exp(-z)))

    # persistence ------------------------------------------------------------
    def save(self, spark: SparkSession, model_dir: str, version: str | None = None) -> str:
        """Write the stack under ``model_dir/version``; the metadata file is written last."""
        v = version or self.version
        root = f"{model_dir.rstrip('/')}/{v}"
        nodes = pd.concat([self.base_a.nodes.assign(learner="base_a"), self.base_b.nodes.assign(learner="base_b")])
        spark.createDataFrame(nodes).coalesce(1).write.mode("overwrite").parquet(f"{root}/learners")
        meta = {"version": v, "features": self.features, "medians": self.medians,
                "intercept": self.intercept, "coef_a": self.coef_a, "coef_b": self.coef_b}
        (spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1)
         .write.mode("overwrite").text(f"{root}/metadata"))
        return root

    @staticmethod
    def load(spark: SparkSession, model_dir: str, version: str) -> "StackedModel":
        """Load a saved version; ``FileNotFoundError`` when it was never saved."""
        root = f"{model_dir.rstrip('/')}/{version}"
        try:
            meta = json.loads(spark.read.text(f"{root}/metadata").collect()[0][0])
        except (AnalysisException, IndexError) as err:
            raise FileNotFoundError(f"no saved model version {version!r} in {model_dir}") from err
        return StackedModel(features=list(meta["features"]), medians=meta["medians"],
                            base_a=Forest.load(spark, f"{root}/learners", "base_a"),
                            base_b=Forest.load(spark, f"{root}/learners", "base_b"),
                            intercept=float(meta["intercept"]), coef_a=float(meta["coef_a"]),
                            coef_b=float(meta["coef_b"]), version=meta["version"])


@dataclass
class StackFit:
    model: StackedModel
    oof: DataFrame


def fit_base_learners(train_rows: DataFrame, features: Sequence[str], params: StackParams) -> DataFrame:
    """Node table of the learners ``base_a`` and ``base_b``, fit on all training rows."""
    filled = apply_fill(train_rows, fit_medians(train_rows, features))
    return fit_boosters(filled, features, {"base_a": params.learner_a, "base_b": params.learner_b})


def fit_stack(train_rows: DataFrame, features: Sequence[str], params: StackParams | None = None,
              version: str = "v0") -> StackFit:
    """Fit the stack on training rows ``(customer_id, event_date, label, *features)``.

    Medians come from these rows. Out-of-fold probabilities come from learners fit on
    the other folds, and the meta-learner is fit on them.
    """
    p = params or StackParams()
    feats = list(features)
    medians = fit_medians(train_rows, feats)
    filled = apply_fill(train_rows.select("customer_id", "event_date", "label", *feats), medians)
    data = stored(assign_folds(filled, p.folds), "stack_rows")

    base = {"base_a": p.learner_a, "base_b": p.learner_b}
    learners = base | {f"{name}_without_{k}": without_fold(own, k) for name, own in base.items() for k in range(p.folds)}
    nodes = fit_boosters(data, feats, learners).toPandas()
    forests = {name: Forest(own) for name, own in nodes.groupby("learner")}

    oof = None
    for k in range(p.folds):
        part = data.filter(F.col("fold") == k).select(
            "customer_id", "event_date", "label", "fold", probability(forests[f"base_a_without_{k}"], feats).alias("oof_a"),
            probability(forests[f"base_b_without_{k}"], feats).alias("oof_b"))
        oof = part if oof is None else oof.unionByName(part)
    oof = stored(oof, "out_of_fold")
    meta_in = VectorAssembler(inputCols=["oof_a", "oof_b"], outputCol="meta_features").transform(oof)
    lr = meta_regression(oof.count(), p.meta_c).fit(meta_in)
    coef = lr.coefficients.toArray()
    model = StackedModel(feats, medians, forests["base_a"], forests["base_b"],
                         float(lr.intercept), float(coef[0]), float(coef[1]), version)
    return StackFit(model, oof)


def cross_validated_auc(rows: DataFrame, features: Sequence[str], candidates: Mapping[str, BoosterParams],
                        folds: int = N_FOLDS) -> DataFrame:
    """AUC of each candidate on each fold when fit on the others: (learner, fold, n_pos, n_neg, auc_roc, ...).

    ``rows`` has keys, ``label``, ``fold`` and features. Missing features take the median
    of the rows that the learner is fit on.
    """
    def scores_of(k: int) -> DataFrame:
        others, held = rows.filter(F.col("fold") != k), rows.filter(F.col("fold") == k)
        medians = fit_medians(others, features)
        nodes = fit_boosters(apply_fill(others, medians), features, candidates).toPandas()
        scores = [F.struct(F.lit(name).alias("learner"), probability(Forest(own), features).alias("s"))
                  for name, own in nodes.groupby("learner")]
        return apply_fill(held, medians).select("fold", F.col("label").alias("y"), F.inline(F.array(*scores)))

    # Folds do not need one another, and the many short jobs of one leave room for those of others.
    with ThreadPoolExecutor(folds) as pool:
        scored = reduce(DataFrame.unionByName, pool.map(scores_of, range(folds)))
    return rank_metrics(stored(scored, "candidate_scores"), ["learner", "fold"])


def fit_neural(train: DataFrame, features: Sequence[str], hidden: Sequence[int] = NEURAL_HIDDEN,
               seed: int = 42, rounds: Sequence[int] = NEURAL_ROUNDS) -> Callable[[DataFrame], DataFrame]:
    """Feed-forward network on standardised features (train means and std devs).

    The number of optimiser rounds is the one with the best AUC on a fifth of the
    training rows when fit on the others; more rounds fit noise. Returns a function that
    scores rows with ``p_nn``.
    """
    medians = fit_medians(train, list(features))

    def assembled(rows: DataFrame) -> DataFrame:
        return assemble(apply_fill(rows, medians), features, "raw_features")

    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True,
                            withStd=True).fit(assembled(train))
    data = stored(scaler.transform(assembled(train)).select(
        "features", F.col("label").cast("double").alias("label"),
        (F.pmod(F.xxhash64("customer_id"), F.lit(5)) == 0).alias("validation")), "neural_rows")

    def fit(rows: DataFrame, n: int):
        return MultilayerPerceptronClassifier(featuresCol="features", labelCol="label", layers=[len(features), *hidden, 2],
                                              seed=seed, maxIter=n, blockSize=128).fit(rows)

    auc = BinaryClassificationEvaluator(labelCol="label")
    found = {n: auc.evaluate(fit(data.where("not validation"), n).transform(data.where("validation"))) for n in rounds}
    net = fit(data, max(found, key=found.get))

    def score(rows: DataFrame) -> DataFrame:
        return net.transform(scaler.transform(assembled(rows))).withColumn("p_nn", positive_probability()).drop(
            "rawPrediction", "probability", "prediction", "features", "raw_features")

    return score
