"""Training, registry and scoring jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from concierge.operators import drift, ml, registry as R
from concierge.schemas import LABELLED_COLUMNS
from concierge.sources.files import read_training_csv
from concierge.sources.tables import read_table
from concierge.workspace import checkpointed, stable_dir

EXPERIMENT = "survival-classification"
SERVING_FAMILY = "randomforest"


def training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete, encoded training rows."""
    return ml.training_set(read_table(spark, tables_dir, "passengers"))


def holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows with the seeded 80/20 holdout flag."""
    return ml.holdout_split(training_set(spark, tables_dir))


def baseline_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics of 'women survive', overall and per class."""
    return ml.baseline_metrics(training_set(spark, tables_dir))


def survival_rate_by_class_sex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survival rate, mean age and fare by class and sex."""
    return ml.survival_rate_by_class_sex(training_set(spark, tables_dir))


def conform_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated, typed scoring requests with rejects marked."""
    return ml.conform_requests(read_table(spark, tables_dir, "prediction_requests"))


def training_serving_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly drift of the scoring requests from the training rows."""
    return drift.training_serving_skew(training_set(spark, tables_dir), conform_requests(spark, tables_dir))


def model_store(spark: SparkSession, tables_dir: str) -> ml.ModelStore:
    """The model store of this table folder, under the shared folder."""
    return ml.ModelStore(spark, stable_dir(spark, "models", tables_dir))


def train_and_promote(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the six runs, record them and promote the best by F1."""
    store = model_store(spark, tables_dir)
    return ml.train_and_promote(spark, holdout_split(spark, tables_dir), store, EXPERIMENT)


def train_from_labelled_csv(spark: SparkSession, path: str, store: ml.ModelStore, metric: str = "f1",
                            grid=ml.DEFAULT_GRID) -> DataFrame:
    """The training command: from a labelled CSV file to recorded runs, the
    best by ``metric`` promoted. Returns what each run's saved model predicts for
    every usable row of the file, with ``is_test`` for the held-out ones."""
    labelled = ml.training_set(read_training_csv(spark, path, LABELLED_COLUMNS))
    # Kept in the shared folder: all fits and scorings read the file once.
    split = checkpointed(ml.holdout_split(labelled))
    return ml.run_predictions(split, store, ml.train_runs(spark, split, store, EXPERIMENT, grid, metric))


def _trained_store(spark: SparkSession, tables_dir: str) -> ml.ModelStore:
    """The model store, with the grid trained first when it holds no run yet."""
    store = model_store(spark, tables_dir)
    if store.runs().isEmpty():
        ml.train_runs(spark, holdout_split(spark, tables_dir), store, EXPERIMENT)
    return store


def score_requests(spark: SparkSession, tables_dir: str, family: str = SERVING_FAMILY) -> DataFrame:
    """Score valid requests with the family's serving version; trains the
    grid first when the store holds no version yet."""
    store = _trained_store(spark, tables_dir)
    return ml.score_requests(conform_requests(spark, tables_dir), store, f"{EXPERIMENT}-{family}")


def model_release_comparison(spark: SparkSession, tables_dir: str, family: str = SERVING_FAMILY) -> DataFrame:
    """Where the two newest versions of a family answer recorded requests
    differently: the older one as if serving, the newer one as its successor."""
    store, name = _trained_store(spark, tables_dir), f"{EXPERIMENT}-{family}"
    newest = store.newest_versions()[name]
    return ml.compare_versions(conform_requests(spark, tables_dir), store, name, newest - 1, newest)


def _versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_versions")


def serving_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model, the version scoring uses."""
    return R.serving_version(_versions(spark, tables_dir))


def best_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per experiment, the best run by F1."""
    return R.best_run(_versions(spark, tables_dir))


def top_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per experiment, the three best runs by F1."""
    return R.top_runs(_versions(spark, tables_dir), 3)


def model_family_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs, failures and F1 per model family."""
    return R.model_family_summary(_versions(spark, tables_dir))


def promotion_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Production promotions per model."""
    return R.promotion_history(_versions(spark, tables_dir))


def registry_stage_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions whose stage and aliases disagree."""
    return R.registry_stage_conflicts(_versions(spark, tables_dir))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements restating each job, run by the tests on the same tables.

_TRAINING = """
training AS (
  SELECT PassengerId::BIGINT AS PassengerId, Pclass::INTEGER AS Pclass, Age::DOUBLE AS Age, Fare::DOUBLE AS Fare,
         (CASE Sex WHEN 'male' THEN 0 WHEN 'female' THEN 1 END)::INTEGER AS Sex, Survived::INTEGER AS Survived
  FROM passengers
),
clean AS (
  SELECT * FROM training
  WHERE Age IS NOT NULL AND Fare IS NOT NULL AND Pclass IS NOT NULL AND Sex IS NOT NULL AND Survived IS NOT NULL
)"""

TRAINING_SET_SQL = f"WITH {_TRAINING} SELECT * FROM clean"

HOLDOUT_SPLIT_SQL = f"""WITH {_TRAINING}
SELECT *, ('0x' || substr(md5('42:' || PassengerId::VARCHAR), 1, 8))::UBIGINT / 4294967296.0 < 0.2 AS is_test
FROM clean"""


def _metrics(group: str) -> str:
    return f"""
SELECT {group}, count(*) AS n,
  (count(*) FILTER (WHERE Survived = Sex))::DOUBLE / count(*) AS accuracy,
  coalesce(count(*) FILTER (WHERE Survived = 1 AND Sex = 1) / NULLIF(count(*) FILTER (WHERE Sex = 1), 0), 0.0) AS precision,
  coalesce(count(*) FILTER (WHERE Survived = 1 AND Sex = 1) / NULLIF(count(*) FILTER (WHERE Survived = 1), 0), 0.0) AS recall,
  coalesce(2 * count(*) FILTER (WHERE Survived = 1 AND Sex = 1)
    / NULLIF(2 * count(*) FILTER (WHERE Survived = 1 AND Sex = 1) + count(*) FILTER (WHERE Survived = 0 AND Sex = 1)
             + count(*) FILTER (WHERE Survived = 1 AND Sex = 0), 0), 0.0) AS f1
FROM clean"""


BASELINE_METRICS_SQL = f"""WITH {_TRAINING}
{_metrics("Pclass")} GROUP BY Pclass
UNION ALL
{_metrics("NULL::INTEGER AS Pclass")}"""

SURVIVAL_RATE_BY_CLASS_SEX_SQL = f"""WITH {_TRAINING}
SELECT Pclass, Sex, count(*) AS passengers, sum(Survived)::BIGINT AS survived, sum(Survived) / count(*) AS rate,
       avg(Age) AS mean_age, avg(Fare) AS mean_fare
FROM clean GROUP BY ALL"""

SERVING_VERSION_SQL = """
WITH v AS (SELECT model_name, TRY_CAST(version AS INTEGER) AS v, promoted_at FROM model_versions),
g AS (
  SELECT model_name, arg_max(v, (promoted_at, v)) FILTER (WHERE promoted_at IS NOT NULL) AS prod,
         max(promoted_at) AS last_promoted, max(v) AS latest
  FROM v GROUP BY ALL
)
SELECT model_name, CASE WHEN last_promoted IS NOT NULL THEN prod ELSE latest END AS version,
       CASE WHEN last_promoted IS NOT NULL THEN 'production' ELSE 'latest' END AS chosen_by,
       model_name || '@' || (CASE WHEN last_promoted IS NOT NULL THEN prod ELSE latest END)::VARCHAR AS version_label
FROM g"""

BEST_RUN_SQL = """
SELECT experiment, arg_min(model_name, (-f1, created_at, run_id)) AS model_name,
       TRY_CAST(arg_min(version, (-f1, created_at, run_id)) AS INTEGER) AS version,
       arg_min(run_name, (-f1, created_at, run_id)) AS run_name, max(f1) AS f1
FROM model_versions WHERE f1 IS NOT NULL AND f1 > 0 GROUP BY experiment"""

TOP_RUNS_SQL = """
SELECT * FROM (
  SELECT experiment, row_number() OVER (PARTITION BY experiment ORDER BY f1 DESC, created_at, run_id)::INTEGER AS rank,
         model_name, TRY_CAST(version AS INTEGER) AS version, run_name, f1
  FROM model_versions WHERE f1 IS NOT NULL
) WHERE rank <= 3"""

MODEL_FAMILY_SUMMARY_SQL = """
WITH f AS (
  SELECT *, CASE WHEN starts_with(model_name, experiment || '-') THEN model_name[length(experiment) + 2:]
                 ELSE model_name END AS family
  FROM model_versions
)
SELECT family, count(*) AS runs, count(*) FILTER (WHERE f1 IS NULL) AS failed, count(*) FILTER (WHERE f1 = 0) AS zero_f1,
       avg(f1) AS mean_f1, max(f1) AS max_f1,
       arg_min(run_name, (-f1, created_at, run_id)) FILTER (WHERE f1 IS NOT NULL) AS best_run_name
FROM f GROUP BY family"""

PROMOTION_HISTORY_SQL = """
WITH p AS (SELECT model_name, TRY_CAST(version AS INTEGER) AS v, promoted_at, f1 FROM model_versions
           WHERE promoted_at IS NOT NULL)
SELECT model_name, row_number() OVER w::INTEGER AS promotion_no, v AS version, promoted_at, f1,
       lag(v) OVER w AS previous_version
FROM p WINDOW w AS (PARTITION BY model_name ORDER BY promoted_at, v)"""

REGISTRY_STAGE_CONFLICTS_SQL = """
WITH c AS (
  SELECT model_name, TRY_CAST(version AS INTEGER) AS version,
         coalesce(current_stage = 'Production', false) AS ps, coalesce(list_contains(aliases, 'production'), false) AS pa,
         coalesce(current_stage = 'Archived', false) AS ars, coalesce(list_contains(aliases, 'archived'), false) AS ara
  FROM model_versions
)
SELECT model_name, version, 'stage_without_alias' AS conflict FROM c WHERE ps AND NOT pa
UNION ALL SELECT model_name, version, 'alias_without_stage' FROM c WHERE pa AND NOT ps
UNION ALL SELECT model_name, version, 'archived_mismatch' FROM c WHERE ars <> ara"""

_NUMBER_RE = r"^-?\d+(\.\d+)?([eE][+-]?\d+)?$"


def _request_value(field: str) -> str:
    """Text of a body field as the Spark job reads it: a string's content,
    any other JSON value as written; null when missing or null."""
    path = f"'$.\"{field}\"'"
    return (f"CASE WHEN json_type(body, {path}) = 'VARCHAR' THEN json_extract_string(body, {path}) "
            f"WHEN json_type(body, {path}) <> 'NULL' THEN json_extract(body, {path})::VARCHAR END")


def _number(v: str) -> str:
    return f"CASE WHEN regexp_full_match({v}, '{_NUMBER_RE}') THEN TRY_CAST({v} AS DOUBLE) END"


CONFORM_REQUESTS_SQL = f"""
WITH r AS (
  SELECT request_id, received_at, body,
         coalesce(CASE WHEN body IS NOT NULL AND json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS ok
  FROM prediction_requests
),
v AS (
  SELECT request_id, received_at, ok,
         CASE WHEN ok THEN {_number(_request_value("pclass"))} END AS pclass,
         CASE WHEN ok THEN {_number(_request_value("age"))} END AS age,
         CASE WHEN ok THEN {_number(_request_value("fare"))} END AS fare,
         CASE WHEN ok THEN {_number(_request_value("sex"))} END AS sex
  FROM r
),
t AS (
  SELECT request_id, received_at, ok,
         CASE WHEN pclass = floor(pclass) THEN TRY_CAST(pclass AS INTEGER) END AS pclass, age, fare,
         CASE WHEN sex = floor(sex) THEN TRY_CAST(sex AS INTEGER) END AS sex
  FROM v
),
e AS (
  SELECT *, CASE WHEN NOT ok THEN 'body' WHEN pclass IS NULL THEN 'pclass' WHEN age IS NULL THEN 'age'
                 WHEN fare IS NULL THEN 'fare' WHEN sex IS NULL THEN 'sex' END AS error
  FROM t
)
SELECT request_id, received_at,
       CASE WHEN error IS NULL THEN pclass END AS Pclass, CASE WHEN error IS NULL THEN age END AS Age,
       CASE WHEN error IS NULL THEN fare END AS Fare, CASE WHEN error IS NULL THEN sex END AS Sex, error
FROM e"""

TRAINING_SERVING_SKEW_SQL = f"""
WITH {_TRAINING},
asked AS (
  SELECT DISTINCT * FROM ({CONFORM_REQUESTS_SQL}) WHERE error IS NULL
),
t AS (SELECT feature, value FROM (SELECT Pclass::DOUBLE AS Pclass, Age, Fare, Sex::DOUBLE AS Sex FROM clean)
      UNPIVOT (value FOR feature IN (Pclass, Age, Fare, Sex))),
s AS (SELECT month, feature, value
      FROM (SELECT date_trunc('month', received_at)::DATE AS month, Pclass::DOUBLE AS Pclass, Age, Fare, Sex::DOUBLE AS Sex FROM asked)
      UNPIVOT (value FOR feature IN (Pclass, Age, Fare, Sex))),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY feature ORDER BY value) AS r, count(*) OVER (PARTITION BY feature) AS n FROM t
),
edges AS (
  SELECT DISTINCT feature, value AS edge FROM ranked, range(1, 10) k(k)
  WHERE feature IN ('Age', 'Fare') AND r = (k * n + 9) // 10
),
tb AS (
  SELECT feature, CASE WHEN feature IN ('Age', 'Fare')
    THEN (SELECT count(*) FROM edges e WHERE e.feature = t.feature AND edge < value) ELSE value END AS bin FROM t
),
sb AS (
  SELECT month, feature, CASE WHEN feature IN ('Age', 'Fare')
    THEN (SELECT count(*) FROM edges e WHERE e.feature = s.feature AND edge < value) ELSE value END AS bin FROM s
),
months AS (SELECT month, feature, count(*) AS requests, avg(value) AS serving_mean FROM s GROUP BY ALL),
bins AS (
  SELECT month, feature, bin FROM sb
  UNION SELECT month, feature, bin FROM months JOIN tb USING (feature)
  UNION SELECT month, feature, k FROM months, range(0, 10) k(k)
  WHERE feature IN ('Age', 'Fare') AND k <= (SELECT count(*) FROM edges e WHERE e.feature = months.feature)
),
counted AS (
  SELECT month, feature, (SELECT count(*) FROM sb WHERE sb.month = b.month AND sb.feature = b.feature AND sb.bin = b.bin) + 1 AS s,
         (SELECT count(*) FROM tb WHERE tb.feature = b.feature AND tb.bin = b.bin) + 1 AS t
  FROM bins b
),
shares AS (
  SELECT month, feature, s / sum(s) OVER w AS s, t / sum(t) OVER w AS t FROM counted WINDOW w AS (PARTITION BY month, feature)
),
psi AS (SELECT month, feature, sum((s - t) * ln(s / t)) AS psi FROM shares GROUP BY ALL)
SELECT month, feature, requests, (SELECT avg(value) FROM t WHERE t.feature = m.feature) AS training_mean, serving_mean, psi
FROM months m JOIN psi USING (month, feature)"""
