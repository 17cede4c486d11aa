"""A model that ranks a hotel's menu for an order, trained on labelled history."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window, functions as F

from concierge.functions.casts import epoch_micros
from concierge.operators.ml import METRICS, ModelStore, binary_metrics
from concierge.operators.quantiles import exact_quantile
from concierge.workspace import written

EXPERIMENT, FAMILY = "room-service", "menu_ranking"
# What is known of an item before an order: how much it sells, and to this guest.
SIGNALS = {
    "item_sold": "ln(1 + item_orders)",
    "item_share": "item_orders / (hotel_orders + 1)",
    "guest_took": "ln(1 + guest_item_orders)",
    "guest_share": "guest_item_orders / (guest_orders + 1)",
}
REGULARISATION = 1e-6


def train_ranking(rows: DataFrame, store: ModelStore, share: float = 0.8) -> DataFrame:
    """Train on the first ``share`` of the orders in ``rows`` (from
    ``recommend.training_rows``), save the model as a new version, record the run
    with its metrics on the later orders, and make it the production version.

    Returns the later orders' menus as the saved model ranks them: order_seq,
    item_seq, ordered, score (the probability that the order holds the item),
    position and version. No orders train nothing and give no rows."""
    # As a table: menus repeat the values of their orders, which columns store once.
    rows = written(rows.withColumns({"at": epoch_micros("reg_date"), "label": F.col("ordered").cast("int")}), "menu-rows")
    end = exact_quantile(rows.select("order_seq", "at").distinct(), "at", share)
    name = f"{EXPERIMENT}-{FAMILY}"
    if end is None:
        nothing = rows.select("order_seq", "item_seq", "ordered", F.lit(0.0).alias("score"), F.lit(0).alias("position"))
        return nothing.withColumn("version", F.lit(name)).where("false")
    signals = SQLTransformer(statement="SELECT *, " + ", ".join(f"{e} AS {n}" for n, e in SIGNALS.items()) + " FROM __THIS__")
    model = Pipeline(stages=[
        signals, VectorAssembler(inputCols=list(SIGNALS), outputCol="features"),
        LogisticRegression(labelCol="label", regParam=REGULARISATION, maxIter=100),
    ]).fit(rows.where(f"at <= {end}"))
    version = store.newest_versions().get(name, 0) + 1
    model.write().overwrite().save(store.model_path(name, version))

    scored = store.load(name, version).transform(rows.where(f"at > {end}"))
    metrics = binary_metrics(scored, label="label").first()
    now = dt.datetime.now().replace(microsecond=0)
    store.append_runs([{
        "experiment": EXPERIMENT, "run_index": 1, "family": FAMILY, "run_name": f"{FAMILY}_regularisation={REGULARISATION}",
        "model_name": name, "version": version, "model_path": store.model_path(name, version),
        "params": {"regularisation": str(REGULARISATION), "share": str(share)}, "features": list(SIGNALS),
        **{m: metrics[m] for m in METRICS}, "best_metric": "f1", "created_at": now, "promoted_at": now, "promoted_value": metrics["f1"],
    }])
    best = Window.partitionBy("order_seq").orderBy(F.desc("score"), "item_seq")
    return (
        scored.select("order_seq", "item_seq", "ordered", vector_to_array("probability")[1].alias("score"))
        .withColumn("position", F.row_number().over(best)).withColumn("version", F.lit(f"{name}@{version}"))
    )
