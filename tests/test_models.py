"""Metrics, training rows, holdout split and request validation."""

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Observation, functions as F

from concierge.operators import ml
from concierge.plans import models
from concierge.sources.files import read_training_csv


def test_metrics_golden(spark):
    rows = [(1, 1)] * 2 + [(0, 1)] + [(1, 0)] * 2 + [(0, 0)] * 5
    df = spark.createDataFrame(rows, "Survived int, prediction int")
    m = ml.binary_metrics(df).first()
    assert abs(m.accuracy - 0.7) < 1e-12 and abs(m.precision - 2 / 3) < 1e-12
    assert abs(m.recall - 0.5) < 1e-12 and abs(m.f1 - 4 / 7) < 1e-12


def test_no_positive_prediction_gives_zero(spark):
    df = spark.createDataFrame([(1, 0), (0, 0)], "Survived int, prediction int")
    m = ml.binary_metrics(df).first()
    assert (m.precision, m.recall, m.f1) == (0.0, 0.0, 0.0)


def test_training_set_encoding(spark):
    rows = [(1, 1, "male", 30.0, 10.0, 0), (2, 2, "female", 20.0, 5.0, 1), (3, 3, "Male", 1.0, 1.0, 1),
            (4, 3, " female", 1.0, 1.0, 1), (5, 1, "female", None, 1.0, 1), (6, None, "male", 1.0, 1.0, 0),
            (2, 2, "female", 20.0, 5.0, 1)]
    df = spark.createDataFrame(rows, "PassengerId bigint, Pclass int, Sex string, Age double, Fare double, Survived int")
    out = ml.training_set(df).orderBy("PassengerId").collect()
    assert [(r.PassengerId, r.Sex) for r in out] == [(1, 0), (2, 1), (2, 1)]


def test_holdout_ignores_partitioning(spark):
    rows = spark.range(0, 20000).selectExpr("id as PassengerId", "cast(id % 2 as int) as Survived")
    a = ml.holdout_split(rows).where("is_test").select("PassengerId")
    b = ml.holdout_split(rows.repartition(7).orderBy("Survived")).where("is_test").select("PassengerId")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    share = a.count() / 20000
    assert abs(share - 0.2) <= 0.01


def test_conform_requests(spark):
    # Made-up request bodies, one per validation rule.
    bodies = [
        '{"pclass":3,"age":47.5,"fare":12.25,"sex":1}',
        '{"pclass":"2","age":"31.5","fare":7,"sex":0.0}',
        '{"pclass":2.5,"age":1,"fare":1,"sex":0}',
        '{"Pclass":1,"age":1,"fare":1,"sex":0}',
        '{"pclass":1,"age":null,"fare":1,"sex":0}',
        '{"pclass":1,"age":1,"fare":"abc","sex":0}',
        '{"pclass":1,"age":1,"fare":1,"sex":"female"}',
        '{"pclass":1,"age":1,"fare":1,"sex":1} trailing',
        "[1,2]",
        "",
        None,
        '{"pclass":1,"age":1,"fare":1,"sex":1,"note":{"x":[1,2]}}',
    ]
    df = spark.createDataFrame([(i, None, b) for i, b in enumerate(bodies)],
                               "request_id bigint, received_at timestamp_ntz, body string")
    out = {r.request_id: r for r in ml.conform_requests(df).collect()}
    assert (out[0].Pclass, out[0].Age, out[0].Fare, out[0].Sex, out[0].error) == (3, 47.5, 12.25, 1, None)
    assert (out[1].Pclass, out[1].Age, out[1].Sex, out[1].error) == (2, 31.5, 0, None)
    assert [out[i].error for i in range(2, 12)] == [
        "pclass", "pclass", "age", "fare", "sex", "body", "body", "body", "body", None
    ]
    assert out[2].Pclass is None and out[2].Age is None


def test_best_run_choice_and_promotion(spark, tmp_path):
    # A tiny grid on planted data: the promoted run beats the majority class.
    rows = spark.range(0, 600).selectExpr(
        "id as PassengerId", "cast(id % 3 + 1 as int) as Pclass", "cast(id % 70 as double) as Age",
        "cast(id % 50 as double) as Fare", "cast(id % 2 as int) as Sex",
        "cast(case when id % 2 = 1 or id % 3 = 0 then 1 else 0 end as int) as Survived",
    )
    split = ml.holdout_split(rows)
    grid = (
        ml.RunSpec("randomforest", (("n_estimators", "5"), ("max_depth", "3")), "rf", {"trees": 5, "depth": 3}),
        ml.RunSpec("svm", (("C", "2"), ("kernel", "linear")), "svm_linear", {"C": 2.0}),
        ml.RunSpec("svm", (("C", "1"), ("kernel", "rbf")), "svm_rbf", {"C": 1.0, "dims": 20}),
    )
    store = ml.ModelStore(spark, str(tmp_path / "store"))
    runs = ml.train_and_promote(spark, split, store, "exp", grid=grid).orderBy("run_index").collect()
    assert [r.run_name for r in runs] == ["randomforest_n_estimators=5_max_depth=3", "svm_C=2_kernel=linear",
                                          "svm_C=1_kernel=rbf"]
    assert sum(r.promoted for r in runs) == 1
    best = max(runs, key=lambda r: (r.f1, -r.run_index))
    assert best.promoted
    test = split.where("is_test")
    majority = max(test.where("Survived = 1").count(), test.where("Survived = 0").count()) / test.count()
    assert best.accuracy > majority
    for r in runs:
        assert 0 <= r.f1 <= 1 and 0 <= r.accuracy <= 1
    version, how = store.serving_version("exp-randomforest")
    assert version == 1 and how in ("production", "latest")
    reqs = spark.createDataFrame([(1, None, 3, 22.5, 9.75, 0, None), (2, None, 3, 22.5, 9.75, 0, None)],
                                 "request_id bigint, received_at timestamp_ntz, Pclass int, Age double, "
                                 "Fare double, Sex int, error string")
    scored = ml.score_requests(reqs, store, "exp-randomforest").collect()
    assert scored[0].survival_probability == scored[1].survival_probability
    assert all(0 <= r.survival_probability <= 1 for r in scored)
    assert all(r.version == "exp-randomforest@1" for r in scored)


SMALL_GRID = (
    ml.RunSpec("randomforest", (("n_estimators", "5"), ("max_depth", "3")), "rf", {"trees": 5, "depth": 3}),
    ml.RunSpec("gradient_boosting", (("n_estimators", "5"), ("learning_rate", "0.3")), "gbt", {"rounds": 5, "rate": 0.3}),
    ml.RunSpec("svm", (("C", "2"), ("kernel", "linear")), "svm_linear", {"C": 2.0}),
)


def labelled_file(folder, rows=800):
    """A made-up file: women and first-class passengers survive. Every 50th sex
    has a blank before it, every 40th age is missing, and one row is damaged."""
    lines = ["Name,PassengerId,Survived,Pclass,Sex,Age,Fare"]
    for i in range(rows):
        female, first = i % 2, i % 3 == 0
        sex = (" " if i % 50 == 7 else "") + ("female" if female else "male")
        age = "" if i % 40 == 3 else i % 70 + 0.5
        lines.append(f'"Doe, ""J"" {i}",{i},{int(female or first)},{1 if first else 3},{sex},{age},{i % 90}')
    lines.append("Nobody,x1,1,1,female,30,5")
    path = folder / "labelled.csv"
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    return str(path)


def test_training_from_a_labelled_file(spark, tmp_path):
    store = ml.ModelStore(spark, str(tmp_path / "store"))
    path = labelled_file(tmp_path)
    found = models.train_from_labelled_csv(spark, path, store, "accuracy", SMALL_GRID).persist()
    rows = {r["PassengerId"] for r in found.select("PassengerId").distinct().collect()}
    # The damaged key is null; such a row still trains, as elsewhere.
    assert rows == {i for i in range(800) if i % 50 != 7 and i % 40 != 3} | {None}
    assert found.count() == len(SMALL_GRID) * len(rows)

    recorded = {r["run_index"]: r for r in store.runs().collect()}
    metrics = ml.binary_metrics(found.where("is_test"), ["run_index"]).collect()
    for m in metrics:
        run = recorded[m["run_index"]]
        assert [m[c] for c in ml.METRICS] == [run[c] for c in ml.METRICS]
    best = max(metrics, key=lambda m: (m["accuracy"], -m["run_index"]))
    assert {r["run_index"] for r in found.where("promoted").select("run_index").distinct().collect()} == {best["run_index"]}
    assert recorded[best["run_index"]]["best_metric"] == "accuracy" and best["accuracy"] > 0.9
    # A second command adds versions and leaves the first ones in place.
    models.train_from_labelled_csv(spark, path, store, grid=SMALL_GRID)
    assert store.runs().count() == 2 * len(SMALL_GRID)
    assert store.serving_version(f"{models.EXPERIMENT}-svm")[0] in (1, 2)
    found.unpersist()


def test_training_after_an_observed_query(spark, tmp_path):
    """Fitted models keep the session, which tasks cannot receive from then on."""
    seen = Observation("seen")
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get["n"] == 3
    rows = spark.range(200).selectExpr("id as PassengerId", "int(id % 3) as Pclass", "double(id % 70) as Age",
                                       "double(id) as Fare", "int(id % 2) as Sex", "int(id % 2) as Survived")
    store = ml.ModelStore(spark, str(tmp_path / "store"))
    runs = ml.train_and_promote(spark, ml.holdout_split(rows), store, "observed", SMALL_GRID)
    assert runs.where("f1 > 0.9").count() >= 2


def test_rows_of_a_small_file_train_in_many_tasks(spark, tmp_path, monkeypatch):
    path, store = labelled_file(tmp_path), ml.ModelStore(spark, str(tmp_path / "store"))
    build, tasks = ml.build_pipeline, []
    monkeypatch.setattr(ml, "build_pipeline", lambda spec, train, *rest: tasks.append((train.rdd.getNumPartitions(), train.count())) or build(spec, train, *rest))
    monkeypatch.setattr(ml, "ROWS_PER_TASK", 100)
    models.train_from_labelled_csv(spark, path, store, grid=SMALL_GRID[:1])
    ((parts, rows),) = tasks
    assert parts == -(-rows // 100) > 1


def test_boosted_trees_learn_the_same_from_counted_rows(spark):
    rows = spark.range(6000).selectExpr("int(id % 3 + 1) as Pclass", "double(id % 23) as Age", "double(id % 7) as Fare", "int(id % 499 = 0) as Sex",
                                        "int(id % 3 = 0 or id % 23 > 15 or id % 499 = 0) as Survived").persist()
    spec, features = SMALL_GRID[1], ml.TRAINING_FEATURES
    pipeline = ml.build_pipeline(spec, rows, features, "Survived", 6000)
    found = ml.predict(ml.fit_pipeline(spec, pipeline, rows, "Survived", 6000), rows).select(*features, "survival_probability").distinct()
    whole = GBTClassifier(maxIter=5, stepSize=0.3, maxDepth=3, seed=ml.SEED, labelCol="Survived")
    want = ml.predict(Pipeline(stages=[VectorAssembler(inputCols=features, outputCol="features"), whole]).fit(rows), rows)
    want = {tuple(r[c] for c in features): r["survival_probability"] for r in want.collect()}
    assert {tuple(r[c] for c in features): r["survival_probability"] for r in found.collect()} == pytest.approx(want, abs=1e-9)
    rows.unpersist()


def test_forests_learn_from_a_bounded_number_of_rows(spark, monkeypatch):
    rows = spark.range(30_000).selectExpr("double(id % 10) AS Fare", "int(id % 2) AS Sex", "int(id % 10 > 4) AS Survived")
    fit, seen = ml.RandomForestClassifier.fit, []
    monkeypatch.setattr(ml.RandomForestClassifier, "fit", lambda self, data: seen.append(data.agg({"*": "count", "weight": "sum"}).first()) or fit(self, data))
    spec = ml.RunSpec("randomforest", (), "rf", {"trees": 3, "depth": 3})
    model = ml.fit_pipeline(spec, ml.build_pipeline(spec, rows, ["Fare", "Sex"], "Survived", 30_000), rows, "Survived", 30_000)
    assert sorted(seen[0]) == [10 * ml.FOREST_SHARES, 30_000]
    assert model.stages[-1].getNumTrees == 3


def test_tree_learners_share_their_bins(spark, tmp_path, monkeypatch):
    find, calls = ml.tree_bins, []
    monkeypatch.setattr(ml, "tree_bins", lambda *rows: calls.append(1) or find(*rows))
    models.train_from_labelled_csv(spark, labelled_file(tmp_path), ml.ModelStore(spark, str(tmp_path / "store")), grid=SMALL_GRID)
    assert calls == [1]


def test_few_equal_rows_reach_a_forest_one_by_one(spark):
    shares = ml.forest_shares(spark.createDataFrame([(1, 3.0), (2, 1.0)], "a int, weight double")).collect()
    assert sorted(map(tuple, shares)) == [(1, 1.0), (1, 1.0), (1, 1.0), (2, 1.0)]


def test_counted_rows_do_not_grow_with_the_training_rows(spark):
    """Every fare is different, yet only its bin counts."""
    rows = spark.range(20_000).selectExpr("double(id) as Fare", "int(id % 2) as Sex", "int(id % 4 = 0) as Survived")
    counted = ml.counted_rows(rows, ml.tree_bins(rows, ["Fare", "Sex"]), "Survived").collect()
    assert len(counted) <= 3 * ml.TREE_BINS and sum(r["weight"] for r in counted) == 20_000


def test_comparing_two_versions(spark, tmp_path):
    """Equals both versions' own scores; swapping them swaps their columns."""
    path, store = labelled_file(tmp_path), ml.ModelStore(spark, str(tmp_path / "store"))
    forests = tuple(ml.RunSpec("randomforest", (("max_depth", str(d)),), "rf", {"trees": 3, "depth": d}) for d in (1, 4))
    models.train_from_labelled_csv(spark, path, store, grid=forests)
    name = f"{models.EXPERIMENT}-randomforest"
    served = store.serving_version(name)
    rows = [(i % 90, None, 1 + i % 3, float(i % 70), float(i % 40), i % 2, None if i % 9 else "age") for i in range(200)]
    rows += rows[:50]  # retries
    requests = spark.createDataFrame(rows, "request_id bigint, received_at timestamp_ntz, Pclass int, Age double, "
                                           "Fare double, Sex int, error string")
    found = {(r["Pclass"], r["Sex"]): r for r in ml.compare_versions(requests, store, name, 1, 2).collect()}
    swapped = {(r["Pclass"], r["Sex"]): r for r in ml.compare_versions(requests, store, name, 2, 1).collect()}
    own = [
        {(r["request_id"], r["Pclass"], r["Age"], r["Fare"], r["Sex"]): (r["prediction"], r["survival_probability"])
         for r in ml.predict(store.load(name, v), requests.where("error is null")).collect()} for v in (1, 2)
    ]
    for (pclass, sex), r in found.items():
        pairs = [(own[0][k], own[1][k]) for k in own[0] if (k[1], k[4]) == (pclass, sex)]
        assert r["requests"] == len(pairs)
        assert r["to_survived"] == sum(a[0] < b[0] for a, b in pairs) and r["to_died"] == sum(a[0] > b[0] for a, b in pairs)
        assert abs(r["largest_shift"] - max(abs(a[1] - b[1]) for a, b in pairs)) < 1e-12
        assert abs(r["candidate_probability"] - sum(b[1] for _, b in pairs) / len(pairs)) < 1e-12
        other = swapped[pclass, sex]
        assert (other["to_died"], other["largest_shift"]) == (r["to_survived"], r["largest_shift"])
    assert len(found) == 6 and store.serving_version(name) == served


def test_unknown_metric_trains_nothing(spark, tmp_path):
    store = ml.ModelStore(spark, str(tmp_path / "store"))
    with pytest.raises(ValueError, match="metric"):
        models.train_from_labelled_csv(spark, labelled_file(tmp_path), store, metric="auc")
    assert store.runs().count() == 0


def test_labelled_columns_by_name_or_inferred(spark, tmp_path):
    path = labelled_file(tmp_path, rows=60)
    typed = read_training_csv(spark, path, {"Sex": "string", "Pclass": "int"})
    assert typed.dtypes == [("Sex", "string"), ("Pclass", "int")]
    assert typed.where("Sex = ' female'").count() == 2
    inferred = read_training_csv(spark, path)
    assert dict(inferred.dtypes)["Age"] == "double" and inferred.first()["Name"] == 'Doe, "J" 0'


def test_landmark_features_approximate_the_kernel(spark):
    """Their products come closer to exact kernel values than those of twice as
    many random Fourier features."""
    draw = np.random.default_rng(0)
    points = np.column_stack([draw.integers(1, 4, 400), draw.uniform(0, 80, 400), draw.gamma(1, 35, 400), draw.integers(0, 2, 400)])
    rows = spark.createDataFrame([tuple(map(float, p)) for p in points], "Pclass double, Age double, Fare double, Sex double")
    columns = ml.TRAINING_FEATURES
    gamma = ml.kernel_width(rows, columns)
    assert abs(gamma - 1 / (4 * points.var())) < 1e-12
    stages = ml.landmark_features(rows, columns, dims=50)
    out = PipelineModel(stages).transform(rows).collect()
    x = np.array([[r[c] for c in columns] for r in out])
    exact = np.exp(-gamma * ((x[:, None] - x[None]) ** 2).sum(axis=2))
    made = np.array([r["features"].toArray() for r in out])
    w, b = draw.normal(0, np.sqrt(2 * gamma), (4, 100)), draw.uniform(0, 2 * np.pi, 100)
    random = np.sqrt(2 / 100) * np.cos(x @ w + b)
    error = lambda f: np.abs(f @ f.T - exact).mean()
    assert error(made) < 0.01 and error(made) < error(random) / 5
