"""Survival classifiers: training rows, holdout split, metrics, MLlib models,
a model store with a runs table, and batch scoring.

Everything that touches rows runs on Spark; only per-run metric rows (one
row each) and fitted models reach the driver.
"""

from __future__ import annotations

import datetime as dt
import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce
from itertools import pairwise

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LinearSVC, RandomForestClassifier
from pyspark.ml.feature import Bucketizer, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from concierge.functions.contents import first_char, is_one_json_value, STRICT_JSON
from concierge.operators.rows import where_computed
from concierge.operators.sketches import seeded_uniform
from concierge.schemas import TRAINING_FEATURES, TRAINING_LABEL
from concierge.sources.files import exists
from concierge.workspace import checkpointed

# Fixed codes for the sex column: exact, case- and space-sensitive.
SEX_CODES = {"male": 0, "female": 1}


def encode_category(c: Column, mapping: dict[str, int]) -> Column:
    """Exact lookup; any other value becomes null."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), c)


def training_set(passengers: DataFrame) -> DataFrame:
    """Complete, encoded training rows: the four features and the label, one
    row per usable input row (repeats kept)."""
    encoded = passengers.select(
        F.col("PassengerId").cast("bigint").alias("PassengerId"),
        F.col("Pclass").cast("int").alias("Pclass"),
        F.col("Age").cast("double").alias("Age"),
        F.col("Fare").cast("double").alias("Fare"),
        encode_category(F.col("Sex"), SEX_CODES).cast("int").alias("Sex"),
        F.col("Survived").cast("int").alias("Survived"),
    )
    # Drop after encoding too, so unknown categories do not slip through.
    return drop_incomplete_rows(encoded, ["Age", "Fare", "Pclass", "Sex", "Survived"])


def holdout_split(rows: DataFrame, key: str = "PassengerId", test: float = 0.2, seed: int = 42) -> DataFrame:
    """Adds ``is_test``: a row is held out when a seeded hash of its key falls
    below ``test``. Repeats of a key land on the same side; partitioning and
    row order do not matter; the label is not used."""
    return rows.withColumn("is_test", seeded_uniform(seed, F.col(key)) < test)


def drop_incomplete_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows with every one of ``cols`` present."""
    return df.dropna(subset=list(cols))


def binary_metrics(predictions: DataFrame, by: list[str] | None = None, label: str = TRAINING_LABEL,
                   prediction: str = "prediction") -> DataFrame:
    """Accuracy, precision, recall and F1 with positive class 1; a zero
    denominator gives 0. One aggregate of four conditional counts."""
    y = F.col(label) == 1
    p = F.col(prediction) == 1
    counts = [
        F.count(F.lit(1)).alias("n"),
        F.count_if(y & p).alias("tp"),
        F.count_if(~y & p).alias("fp"),
        F.count_if(y & ~p).alias("fn"),
        F.count_if(~y & ~p).alias("tn"),
    ]
    agg = predictions.groupBy(*by).agg(*counts) if by else predictions.agg(*counts)

    def ratio(num: Column, den: Column) -> Column:
        return F.when(den > 0, num.cast("double") / den).otherwise(F.lit(0.0))

    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return agg.select(
        *(by or []),
        "n",
        ratio(tp + tn, F.col("n")).alias("accuracy"),
        ratio(tp, tp + fp).alias("precision"),
        ratio(tp, tp + fn).alias("recall"),
        ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
    )


def baseline_metrics(rows: DataFrame) -> DataFrame:
    """Metrics of the rule 'women survive', overall (Pclass null) and per
    ticket class."""
    predicted = rows.withColumn("prediction", (F.col("Sex") == 1).cast("int"))
    per_class = binary_metrics(predicted, ["Pclass"])
    overall = binary_metrics(predicted).select(F.lit(None).cast("int").alias("Pclass"), "*")
    return per_class.unionByName(overall)


def survival_rate_by_class_sex(rows: DataFrame) -> DataFrame:
    """Per ticket class and sex code: passengers, survivors, rate, mean age
    and mean fare."""
    return rows.groupBy("Pclass", "Sex").agg(
        F.count(F.lit(1)).alias("passengers"),
        F.sum("Survived").cast("bigint").alias("survived"),
        (F.sum("Survived") / F.count(F.lit(1))).alias("rate"),
        F.avg("Age").alias("mean_age"),
        F.avg("Fare").alias("mean_fare"),
    )


# ----------------------------------------------------------------- requests

_NUMBER = r"^-?\d+(\.\d+)?([eE][+-]?\d+)?$"
_REQUEST_FIELDS = "pclass string, age string, fare string, sex string"


def _as_double(v: Column) -> Column:
    return F.when(v.rlike(_NUMBER), v.try_cast("double"))


def _as_whole(v: Column) -> Column:
    d = _as_double(v)
    return F.when(d == F.floor(d), d.try_cast("int"))


def conform_requests(requests: DataFrame, body: str = "body") -> DataFrame:
    """Validate and type scoring requests. The body must be one JSON object
    with pclass, age, fare and sex (case-sensitive), none null; pclass and
    sex take whole numbers (also as text), age and fare any number (also as
    text). Rejected rows carry null features and ``error``: the first
    failing field, or 'body'."""
    text = F.col(body)
    is_object = is_one_json_value(text) & (first_char(text) == "{")
    fields = F.from_json(text, _REQUEST_FIELDS, STRICT_JSON)
    parsed = requests.select(
        "request_id",
        "received_at",
        is_object.alias("_ok"),
        _as_whole(fields["pclass"]).alias("_pclass"),
        _as_double(fields["age"]).alias("_age"),
        _as_double(fields["fare"]).alias("_fare"),
        _as_whole(fields["sex"]).alias("_sex"),
    )
    error = (
        F.when(~F.col("_ok"), "body")
        .when(F.col("_pclass").isNull(), "pclass")
        .when(F.col("_age").isNull(), "age")
        .when(F.col("_fare").isNull(), "fare")
        .when(F.col("_sex").isNull(), "sex")
    )
    ok = error.isNull()
    return parsed.select(
        "request_id",
        "received_at",
        F.when(ok, F.col("_pclass")).alias("Pclass"),
        F.when(ok, F.col("_age")).alias("Age"),
        F.when(ok, F.col("_fare")).alias("Fare"),
        F.when(ok, F.col("_sex")).alias("Sex"),
        error.alias("error"),
    )


# ------------------------------------------------------------------- models

@dataclass(frozen=True)
class RunSpec:
    """One entry of the training grid: a family, its parameters as named in
    run names, and a builder of the MLlib stages."""

    family: str
    params: tuple[tuple[str, str], ...]
    kind: str
    options: dict = field(default_factory=dict, hash=False, compare=False)

    @property
    def run_name(self) -> str:
        return "_".join([self.family, *[f"{k}={v}" for k, v in self.params]])


# The six runs, in order: family, parameters as recorded, and model settings.
DEFAULT_GRID = (
    RunSpec("randomforest", (("n_estimators", "100"), ("max_depth", "10")), "rf", {"trees": 100, "depth": 10}),
    RunSpec("randomforest", (("n_estimators", "200"), ("max_depth", "15")), "rf", {"trees": 200, "depth": 15}),
    RunSpec("gradient_boosting", (("n_estimators", "100"), ("learning_rate", "0.1")), "gbt", {"rounds": 100, "rate": 0.1}),
    RunSpec("gradient_boosting", (("n_estimators", "200"), ("learning_rate", "0.05")), "gbt", {"rounds": 200, "rate": 0.05}),
    RunSpec("svm", (("C", "1"), ("kernel", "rbf")), "svm_rbf", {"C": 1.0}),
    RunSpec("svm", (("C", "2"), ("kernel", "linear")), "svm_linear", {"C": 2.0}),
)

SEED = 42
#: A small file is read by one task, whatever it holds. Fits pass over their rows
#: hundreds of times, so more rows than this are dealt to more tasks.
ROWS_PER_TASK = 20_000
#: Linear models need little time for a row, but a job for each of their many steps.
LINEAR_ROWS_PER_TASK = 200_000
#: Tree learners see a number only as one of at most this many bins.
TREE_BINS = 32
#: Equal rows reach a forest in up to this many shares, drawn apart for each tree.
FOREST_SHARES = 16
TREE_KINDS = ("rf", "gbt")
METRICS = ("accuracy", "precision", "recall", "f1")


def _assembler(cols: list[str], out: str = "features") -> VectorAssembler:
    return VectorAssembler(inputCols=cols, outputCol=out, handleInvalid="keep")


def kernel_width(train: DataFrame, features: list[str]) -> float:
    """gamma of the RBF kernel exp(-gamma |x - y|^2): one over the number of
    features times the variance of all their values."""
    values = train.select(F.explode(F.array(*[F.col(c).cast("double") for c in features])).alias("v"))
    var = values.agg(F.var_pop("v")).first()[0] or 1.0
    return 1.0 / (len(features) * var)


def landmark_features(train: DataFrame, features: list[str], dims: int = 50, seed: int = SEED) -> list[SQLTransformer]:
    """Features whose products approximate the RBF kernel (Nystroem's method):
    the kernel between a row and up to ``dims`` landmarks drawn from the training
    rows, multiplied by the inverse root of the landmarks' own kernel matrix. Both
    steps are SQL projections, so they run in codegen and save with the pipeline."""
    gamma = kernel_width(train, features)
    points = train.select(*(F.col(c).cast("double").alias(c) for c in features)).dropna().distinct()
    drawn = points.orderBy(F.xxhash64(F.lit(seed), *features), *features).limit(dims).collect()
    landmarks = np.array(drawn, dtype=float).reshape(-1, len(features))
    kernel = np.exp(-gamma * ((landmarks[:, None] - landmarks[None]) ** 2).sum(axis=2))
    values, vectors = np.linalg.eigh(kernel)
    kept = values > 1e-10 * max(values.max(initial=0.0), 1.0)
    root = vectors[:, kept] / np.sqrt(values[kept])

    def near(point: np.ndarray) -> str:
        distance = " + ".join(f"(`{c}` - ({float(p)!r}D)) * (`{c}` - ({float(p)!r}D))" for c, p in zip(features, point, strict=True))
        return f"EXP({-gamma!r}D * ({distance}))"

    kernels = ", ".join(f"{near(point)} AS _near_{i}" for i, point in enumerate(landmarks))
    sums = ", ".join(
        " + ".join(f"({float(w)!r}D) * _near_{i}" for i, w in enumerate(column)) + f" AS kernel_{j}" for j, column in enumerate(root.T)
    )
    dropped = ", ".join(f"_near_{i}" for i in range(len(landmarks)))
    return [
        SQLTransformer(statement=f"SELECT *, {kernels} FROM __THIS__"),
        SQLTransformer(statement=f"SELECT * EXCEPT ({dropped}), {sums} FROM __THIS__"),
        _assembler([f"kernel_{j}" for j in range(root.shape[1])]),
    ]


def tree_bins(train: DataFrame, features: list[str]) -> Bucketizer:
    """Cuts each feature into at most ``TREE_BINS`` bins: between all its values if
    they are so few, else at its quantiles."""
    splits = []
    for c in features:
        values = train.select(F.col(c).cast("double"))
        few = sorted(v for (v,) in values.distinct().limit(TREE_BINS + 1).collect())
        if len(few) > TREE_BINS:
            cuts = values.approxQuantile(c, [i / TREE_BINS for i in range(1, TREE_BINS)], 0.001)
        else:
            cuts = [a / 2 + b / 2 for a, b in pairwise(few)]
        inner = sorted({cut for cut in cuts if math.isfinite(cut)}) or [0.0]
        splits.append([-math.inf, *inner, math.inf])
    return Bucketizer(splitsArray=splits, inputCols=features, outputCols=[f"{c}_bin" for c in features], handleInvalid="keep")


def counted_rows(train: DataFrame, bins: Bucketizer, label: str) -> DataFrame:
    """One row for all training rows that agree in every bin and the label, with
    their number as ``weight``. Trees learn the same from these, and their
    number depends on the bins, not on the training rows."""
    same = bins.transform(train).groupBy(*bins.getOutputCols(), label)
    return same.agg(*(F.min(c).alias(c) for c in bins.getInputCols()), F.count(F.lit(1)).cast("double").alias("weight")).select(
        *bins.getInputCols(), label, "weight"
    )


def forest_shares(counted: DataFrame) -> DataFrame:
    """Counted rows in up to ``FOREST_SHARES`` equal shares each, one for every
    training row if there are no more. Each tree of a forest draws its own sample,
    and a row drawn or left out with its whole weight would make the trees differ
    too much."""
    shares = F.least("weight", F.lit(FOREST_SHARES)).cast("int")
    weight = (F.col("weight") / shares).alias("weight")
    return counted.select(*(c for c in counted.columns if c != "weight"), weight, F.explode(F.sequence(F.lit(1), shares)).alias("share")).drop("share")


def build_pipeline(spec: RunSpec, train: DataFrame, features: list[str], label: str, n_train: int,
                   bins: Bucketizer | None = None) -> Pipeline:
    """MLlib pipeline for one grid entry, to be fitted by ``fit_pipeline``. ``bins``
    are the ``tree_bins`` of these rows, if they are known already."""
    o = spec.options
    if spec.kind == "rf":
        # Without cached node ids, every task of every level receives all trees.
        clf = RandomForestClassifier(numTrees=o["trees"], maxDepth=o["depth"], featureSubsetStrategy="sqrt",
                                     seed=SEED, labelCol=label, weightCol="weight", cacheNodeIds=True)
    if spec.kind == "gbt":
        clf = GBTClassifier(maxIter=o["rounds"], stepSize=o["rate"], maxDepth=3, seed=SEED, labelCol=label,
                            weightCol="weight")
    if spec.kind in TREE_KINDS:
        bins = bins or tree_bins(train, features)
        return Pipeline(stages=[bins, _assembler(bins.getOutputCols()), clf])
    reg = 1.0 / (o["C"] * max(n_train, 1))
    svm = LinearSVC(regParam=reg, standardization=False, maxIter=200, labelCol=label)
    if spec.kind == "svm_linear":
        return Pipeline(stages=[_assembler(features), svm])
    return Pipeline(stages=[*landmark_features(train, features, o.get("dims", 50)), svm])


def fit_pipeline(spec: RunSpec, pipeline: Pipeline, train: DataFrame, label: str, n_train: int) -> PipelineModel:
    """Fit on all training rows, laid out as the kind of model needs them. The
    learner's features are stored first: it takes hundreds of steps over them, and
    with each one its tasks would receive the whole plan that computes them."""
    *steps, learner = pipeline.getStages()
    columns = ["features", label]
    if spec.kind in TREE_KINDS:
        columns.append("weight")
        train = checkpointed(counted_rows(train, steps[0], label))
        train = forest_shares(train) if spec.kind == "rf" else train
        train = train.repartition(math.ceil(max(train.count(), 1) / ROWS_PER_TASK))
    ready = checkpointed(PipelineModel(steps).transform(train).select(*columns))
    if spec.kind not in TREE_KINDS:
        ready = ready.coalesce(math.ceil(max(n_train, 1) / LINEAR_ROWS_PER_TASK))
    return PipelineModel([*steps, learner.fit(ready)])


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Adds ``prediction`` (int) and ``survival_probability``: the class-1
    probability, or the prediction itself for models without one."""
    out = model.transform(rows)
    if "probability" in out.columns:
        prob = vector_to_array("probability")[1]
    else:
        prob = F.col("prediction").cast("double")
    return out.withColumn("survival_probability", prob.cast("double")).withColumn(
        "prediction", F.col("prediction").cast("int")
    )


RUNS_SCHEMA = T.StructType([
    T.StructField("experiment", T.StringType()),
    T.StructField("run_index", T.IntegerType()),
    T.StructField("family", T.StringType()),
    T.StructField("run_name", T.StringType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("model_path", T.StringType()),
    T.StructField("params", T.MapType(T.StringType(), T.StringType())),
    T.StructField("features", T.ArrayType(T.StringType())),
    T.StructField("accuracy", T.DoubleType()),
    T.StructField("precision", T.DoubleType()),
    T.StructField("recall", T.DoubleType()),
    T.StructField("f1", T.DoubleType()),
    T.StructField("best_metric", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("promoted_at", T.TimestampNTZType()),
    T.StructField("promoted_value", T.DoubleType()),
])


class ModelStore:
    """Fitted models and a runs table under one root folder.

    ``<root>/runs`` is an append-only Parquet table, one row per run; models
    live under ``<root>/models/<model_name>/<version>``. The production
    version of a model is its row with the latest ``promoted_at``; earlier
    promoted versions count as archived."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.runs_path = f"{self.root}/runs"

    def runs(self) -> DataFrame:
        if not exists(self.spark, self.runs_path):  # no run recorded yet
            return self.spark.range(0).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in RUNS_SCHEMA))
        return self.spark.read.schema(RUNS_SCHEMA).parquet(self.runs_path)

    def newest_versions(self) -> dict[str, int]:
        rows = self.runs().groupBy("model_name").agg(F.max("version").alias("v")).collect()
        return {r["model_name"]: r["v"] for r in rows}

    def model_path(self, model_name: str, version: int) -> str:
        return f"{self.root}/models/{model_name}/{version}"

    def append_runs(self, rows: list[dict]) -> None:
        self.spark.createDataFrame(rows, RUNS_SCHEMA).write.mode("append").parquet(self.runs_path)

    def serving_version(self, model_name: str) -> tuple[int, str]:
        """(version, chosen_by): production, else the highest version."""
        runs = self.runs().where(F.col("model_name") == model_name)
        row = runs.agg(
            F.max_by("version", F.struct("promoted_at", "version")).alias("prod"),
            F.max("promoted_at").alias("promoted"),
            F.max("version").alias("latest"),
        ).first()
        if row is None or row["latest"] is None:
            raise LookupError(f"no version of model {model_name}")
        if row["promoted"] is not None:
            return row["prod"], "production"
        return row["latest"], "latest"

    def load(self, model_name: str, version: int) -> PipelineModel:
        return PipelineModel.load(self.model_path(model_name, version))


def train_runs(spark: SparkSession, split: DataFrame, store: ModelStore, experiment: str, grid=DEFAULT_GRID,
               metric: str = "f1", features=TRAINING_FEATURES, label: str = TRAINING_LABEL,
               parallelism: int = 6) -> list[dict]:
    """Fit every grid entry on the training side of ``split``, score it on
    the test side, save each model as a new version of its family, append
    the runs, and promote the best run by ``metric`` (it must exceed 0; the
    earlier run wins ties) as its family's production version. Returns the
    recorded runs, in grid order; the promoted one has a ``promoted_at``."""
    if metric not in METRICS:
        raise ValueError(f"metric must be one of {', '.join(METRICS)}")
    split = checkpointed(split)
    train = split.where(~F.col("is_test")).persist()
    test = split.where(F.col("is_test")).persist()
    n_train = train.count()
    tasks = math.ceil(n_train / ROWS_PER_TASK)
    if tasks > train.rdd.getNumPartitions():
        whole, train = train, train.repartition(tasks).persist()
        train.count()
        whole.unpersist()
    versions = store.newest_versions()
    now = dt.datetime.now().replace(microsecond=0)
    planned = []
    for i, spec in enumerate(grid, start=1):
        model_name = f"{experiment}-{spec.family}"
        version = versions.get(model_name, 0) + 1
        versions[model_name] = version
        planned.append((i, spec, model_name, version))

    # All tree learners see the same bins.
    bins = tree_bins(train, list(features)) if any(spec.kind in TREE_KINDS for spec in grid) else None

    def fit_one(item):
        i, spec, model_name, version = item
        path = store.model_path(model_name, version)
        pipeline = build_pipeline(spec, train, list(features), label, n_train, bins)
        fit_pipeline(spec, pipeline, train, label, n_train).write().overwrite().save(path)
        # The saved model is scored: a freshly fitted one holds on to the session, and
        # a session that has observed a query cannot be sent to tasks.
        m = binary_metrics(predict(store.load(model_name, version), test), label=label).first()
        return {
            "experiment": experiment, "run_index": i, "family": spec.family, "run_name": spec.run_name,
            "model_name": model_name, "version": version, "model_path": path, "params": dict(spec.params),
            "features": list(features), "accuracy": m["accuracy"], "precision": m["precision"],
            "recall": m["recall"], "f1": m["f1"], "best_metric": metric, "created_at": now,
            "promoted_at": None, "promoted_value": None,
        }

    # Runs are independent: submit their Spark jobs from parallel threads so
    # the cluster trains several models at once (as MLlib's tuners do).
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(planned)))) as pool:
        results = list(pool.map(fit_one, planned))
    train.unpersist()
    test.unpersist()
    best = None
    for r in results:
        if r[metric] > 0 and (best is None or r[metric] > best[metric]):
            best = r
    if best is not None:
        best["promoted_at"] = now
        best["promoted_value"] = best[metric]
    store.append_runs(results)
    return results


def train_and_promote(spark: SparkSession, split: DataFrame, store: ModelStore, experiment: str,
                      grid=DEFAULT_GRID, metric: str = "f1") -> DataFrame:
    """``train_runs``, as one row per run with its metrics."""
    columns = ["run_index", "family", "run_name", *METRICS]
    return spark.createDataFrame(
        [(*(r[c] for c in columns), r["promoted_at"] is not None) for r in train_runs(spark, split, store, experiment, grid, metric)],
        "run_index int, family string, run_name string, accuracy double, precision double, recall double, "
        "f1 double, promoted boolean",
    )


def run_predictions(rows: DataFrame, store: ModelStore, runs: list[dict]) -> DataFrame:
    """What the saved model of every recorded run predicts for every row."""
    scored = [
        predict(store.load(r["model_name"], r["version"]), rows).select(
            F.lit(r["run_index"]).alias("run_index"), F.lit(r["family"]).alias("family"), *rows.columns,
            "prediction", F.lit(r["promoted_at"] is not None).alias("promoted"),
        )
        for r in runs
    ]
    return reduce(DataFrame.unionByName, scored)


def score_requests(conformed: DataFrame, store: ModelStore, model_name: str) -> DataFrame:
    """Score valid requests with the model's serving version, chosen and
    loaded once; a narrow transform, no shuffle."""
    version, _ = store.serving_version(model_name)
    model = store.load(model_name, version)
    valid = where_computed(conformed, F.col("error").isNull())
    scored = predict(model, valid)
    return scored.select(
        "request_id",
        "received_at",
        "survival_probability",
        "prediction",
        F.lit(f"{model_name}@{version}").alias("version"),
    )


def compare_versions(conformed: DataFrame, store: ModelStore, model_name: str, serving: int, candidate: int) -> DataFrame:
    """Where two saved versions answer differently, by ticket class and sex:
    requests that would change sides, both mean probabilities and the largest
    shift of one request. Repeated requests count once. Both models score the same
    rows in one pass; neither is promoted."""
    scored = where_computed(conformed, F.col("error").isNull()).distinct()
    for name, version in (("serving", serving), ("candidate", candidate)):
        scored = predict(store.load(model_name, version), scored).select(
            *scored.columns, F.col("prediction").alias(f"{name}_survives"), F.col("survival_probability").alias(f"{name}_probability")
        )
    before, after = F.col("serving_survives"), F.col("candidate_survives")
    return scored.groupBy("Pclass", "Sex").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(after > before).alias("to_survived"),
        F.count_if(after < before).alias("to_died"),
        F.avg("serving_probability").alias("serving_probability"),
        F.avg("candidate_probability").alias("candidate_probability"),
        F.max(F.abs(F.col("serving_probability") - F.col("candidate_probability"))).alias("largest_shift"),
    )
