"""Model-registry reports over a table of model versions (one row per
version: model name, version text, run, metrics, stage, aliases, promotion
time)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def _version() -> F.Column:
    return F.col("version").try_cast("int")


def serving_version(versions: DataFrame) -> DataFrame:
    """Per model: the production version (latest promotion, ties to the
    higher version), else the highest version number."""
    v = versions.select("model_name", _version().alias("v"), "promoted_at")
    chosen = v.groupBy("model_name").agg(
        F.max_by("v", F.struct("promoted_at", "v")).alias("prod"),
        F.max("promoted_at").alias("last_promoted"),
        F.max("v").alias("latest"),
    )
    is_prod = F.col("last_promoted").isNotNull()
    version = F.when(is_prod, F.col("prod")).otherwise(F.col("latest"))
    return chosen.select(
        "model_name",
        version.alias("version"),
        F.when(is_prod, "production").otherwise("latest").alias("chosen_by"),
        F.concat_ws("@", "model_name", version.cast("string")).alias("version_label"),
    )


def _best_order() -> list:
    return [F.desc("f1"), F.asc("created_at"), F.asc("run_id")]


def _best_key() -> F.Column:
    """Smallest for the best run: highest F1, then earliest created_at, then
    smallest run_id. Null for runs without F1, which min_by skips."""
    return F.when(
        F.col("f1").isNotNull(),
        F.struct((-F.col("f1")).alias("neg_f1"), F.col("created_at"), F.col("run_id")),
    )


def best_run(versions: DataFrame) -> DataFrame:
    """Per experiment, the run with the highest F1 above zero (ties: earlier
    created_at, then smaller run_id)."""
    ok = versions.where(F.col("f1").isNotNull() & (F.col("f1") > 0))
    run = F.struct("model_name", _version().alias("version"), "run_name", "f1")
    best = ok.groupBy("experiment").agg(F.min_by(run, _best_key()).alias("b"))
    return best.select("experiment", "b.model_name", "b.version", "b.run_name", "b.f1")


def top_runs(versions: DataFrame, n: int = 3) -> DataFrame:
    """Per experiment, the ``n`` runs with the highest F1 (null excluded,
    zero allowed), ranked (ties: earlier created_at, then smaller run_id)."""
    w = Window.partitionBy("experiment").orderBy(*_best_order())
    return (
        versions.where(F.col("f1").isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("experiment", F.col("rank").cast("int"), "model_name", _version().alias("version"), "run_name", "f1")
    )


def model_family_summary(versions: DataFrame) -> DataFrame:
    """Per model family (model name without its experiment prefix): runs,
    failed runs (no F1), degenerate runs (F1 of 0), mean and best F1 and the
    best run's name."""
    fam = F.when(
        F.startswith(F.col("model_name"), F.concat(F.col("experiment"), F.lit("-"))),
        F.expr("substring(model_name, length(experiment) + 2)"),
    ).otherwise(F.col("model_name"))
    return versions.withColumn("family", fam).groupBy("family").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("f1").isNull()).alias("failed"),
        F.count_if(F.col("f1") == 0).alias("zero_f1"),
        F.avg("f1").alias("mean_f1"),
        F.max("f1").alias("max_f1"),
        F.min_by("run_name", _best_key()).alias("best_run_name"),
    )


def promotion_history(versions: DataFrame) -> DataFrame:
    """Per model, its production promotions in time order, each with the
    version it replaced."""
    w = Window.partitionBy("model_name").orderBy("promoted_at", "v")
    return (
        versions.where(F.col("promoted_at").isNotNull())
        .select("model_name", _version().alias("v"), "promoted_at", "f1")
        .select(
            "model_name",
            F.row_number().over(w).cast("int").alias("promotion_no"),
            F.col("v").alias("version"),
            "promoted_at",
            "f1",
            F.lag("v").over(w).alias("previous_version"),
        )
    )


def registry_stage_conflicts(versions: DataFrame) -> DataFrame:
    """Versions whose stage and aliases disagree about production or
    archived status (exact, case-sensitive)."""
    prod_alias = F.coalesce(F.array_contains("aliases", "production"), F.lit(False))
    arch_alias = F.coalesce(F.array_contains("aliases", "archived"), F.lit(False))
    stage = F.col("current_stage")
    prod_stage = F.coalesce(stage == "Production", F.lit(False))
    arch_stage = F.coalesce(stage == "Archived", F.lit(False))
    conflicts = F.array_compact(
        F.array(
            F.when(prod_stage & ~prod_alias, F.lit("stage_without_alias")),
            F.when(prod_alias & ~prod_stage, F.lit("alias_without_stage")),
            F.when(arch_stage != arch_alias, F.lit("archived_mismatch")),
        )
    )
    return versions.select("model_name", _version().alias("version"), F.explode(conflicts).alias("conflict"))
