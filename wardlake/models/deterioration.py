"""Logistic regression on patient profiles to predict deterioration, the successor to the rule-based risk score.

Feature preparation is part of the saved pipeline, so batch and streaming jobs produce identical scores.
"""

from __future__ import annotations

from datetime import date
from uuid import uuid4

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlake.clinical.risk import STANDARD_RULES, RiskRules, get_labelled_outcomes
from wardlake.layers.lakehouse import Lakehouse
from wardlake.operators.relational import scalar_aggregate
from wardlake.sources.files import FileSystem

_MODEL_FOLDER = "models/deterioration"

_NUMERIC_FEATURE_COLUMNS = (
    "total_encounters",
    "facilities_visited",
    "providers_seen",
    "total_claims",
    "total_claim_amount",
    "total_labs",
)

# Probabilities are rounded to this many decimals before ranking, which bounds the size of the window partition.
_RANKING_DECIMALS = 5


def assign_cohorts(
    profiles: DataFrame, outcomes: DataFrame, test_start_date: date
) -> DataFrame:
    """Add ``label`` and ``cohort`` columns for a time-based train/test split.

    The cohort is unlabelled if there is no label, train if reviewed before ``test_start_date``, and test otherwise.
    """
    cohort = F.when(F.col("label").isNull(), "unlabelled").when(
        F.col("reviewed_on") < test_start_date, "train"
    )
    labelled = profiles.join(get_labelled_outcomes(outcomes), "patient_id", "left")
    return labelled.select(
        *profiles.columns, cohort.otherwise("test").alias("cohort"), "label"
    )


def train(
    cohorts: DataFrame, as_of: date, rules: RiskRules = STANDARD_RULES
) -> PipelineModel:
    """Fit the pipeline on the train cohort only. Age and recency are computed relative to ``as_of``.

    A single-class cohort yields a constant model that predicts that class. An empty cohort yields
    a constant probability of 0.5.
    """
    train_df = cohorts.filter(F.col("cohort") == "train")
    num_patients, positive_rate = train_df.agg(F.count("*"), F.avg("label")).first()
    if positive_rate in (None, 0, 1):
        probability = 0.5 if positive_rate is None else positive_rate
        constant_stage = SQLTransformer(
            statement=f"SELECT *, {1 - probability}D AS _well, {probability}D AS _ill FROM __THIS__"
        )
        return PipelineModel(
            [
                constant_stage,
                VectorAssembler(inputCols=["_well", "_ill"], outputCol="chances"),
            ]
        )

    features = _build_feature_expressions(as_of, rules)
    feature_sql = ", ".join(
        f"coalesce(CAST({sql} AS DOUBLE), 0) AS {name}"
        for name, sql in features.items()
    )
    stages = [
        SQLTransformer(statement=f"SELECT *, {feature_sql} FROM __THIS__"),
        VectorAssembler(inputCols=list(features), outputCol="features"),
        # Regularization acts as a fixed prior on the weights, so it weakens as the cohort grows.
        LogisticRegression(
            regParam=30 / num_patients, maxIter=50, tol=1e-4, probabilityCol="chances"
        ),
    ]
    return Pipeline(stages=stages).fit(train_df)


def save(model: PipelineModel, lake: Lakehouse) -> None:
    """Save the model as the next numbered version, which becomes visible only once fully written."""
    model_dir = f"{lake.root}/{_MODEL_FOLDER}"
    fs = FileSystem(lake.spark, model_dir)
    staging_path = f"{model_dir}/_draft-{uuid4().hex}"
    model.save(staging_path)
    latest_version = max(map(int, fs.names_in(model_dir)), default=0)
    fs.publish(staging_path, f"{model_dir}/{latest_version + 1:06d}")


def load_latest_model(lake: Lakehouse) -> PipelineModel:
    """Load the latest saved model version."""
    model_dir = f"{lake.root}/{_MODEL_FOLDER}"
    versions = FileSystem(lake.spark, model_dir).names_in(model_dir)
    if not versions:
        raise FileNotFoundError(f"no model has been saved at {model_dir}")
    return PipelineModel.load(f"{model_dir}/{versions[-1]}")


def with_probability(profiles: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the deterioration ``probability`` to a batch or streaming DataFrame with the patient profile columns."""
    return model.transform(profiles).select(
        *profiles.columns, vector_to_array("chances")[1].alias("probability")
    )


def evaluate_test_cohort(
    scored: DataFrame, rules: RiskRules = STANDARD_RULES
) -> DataFrame:
    """Compute test cohort ROC AUC and Brier score for the model, the rules and the training base rate.

    Rule scores are not probabilities, so their Brier score (``squared_error``) is null.
    """
    label, score = F.col("label"), F.col("score")
    base_rate = scalar_aggregate(
        scored.filter(F.col("cohort") == "train"), F.avg(label)
    )
    predictors = {
        "model": F.col("probability"),
        "rules": rules.score().cast("double"),
        "base_rate": base_rate,
    }
    positives, negatives = F.col("ill"), F.col("well")
    negatives_below = (
        F.sum(negatives).over(Window.partitionBy("predictor").orderBy("level"))
        - negatives / 2
    )
    return (
        scored.filter(F.col("cohort") == "test")
        .withColumns(predictors)
        .unpivot("label", list(predictors), "predictor", "score")
        .groupBy("predictor", F.round(score, _RANKING_DECIMALS).alias("level"))
        .agg(
            F.sum(label).alias("ill"),
            F.sum(1 - label).alias("well"),
            F.sum((score - label) ** 2).alias("error"),
        )
        .withColumn("ordered_pairs", positives * negatives_below)
        .groupBy("predictor")
        .agg(
            F.sum(positives + negatives).alias("patients"),
            F.try_divide(
                F.sum("ordered_pairs"),
                F.sum(positives).cast("double") * F.sum(negatives),
            ).alias("roc_area"),
            F.when(
                F.col("predictor") != "rules",
                F.sum("error") / F.sum(positives + negatives),
            ).alias("squared_error"),
        )
    )


def _build_feature_expressions(as_of: date, rules: RiskRules) -> dict[str, str]:
    """Map feature names to SQL expressions. Log scaling keeps a shared placeholder id from dominating the fit."""
    age = (
        f"{as_of.year} - try_cast(regexp_extract(date_of_birth, '([0-9]{{4}})') AS INT)"
    )
    return {
        **{
            f"log_{name}": f"log1p(least(greatest({name}, 0), 1e15))"
            for name in _NUMERIC_FEATURE_COLUMNS
        },
        **{
            f"{name}_band_{index}": f"{name} >= {threshold}"
            for name, bands in rules.points.items()
            for index, threshold in enumerate(bands)
        },
        "years_past_fifty": f"CASE WHEN {age} BETWEEN 0 AND 115 THEN {age} - 50 END",
        "recency": f"exp(-greatest(unix_date(DATE '{as_of}') - unix_seconds(last_encounter) / 86400, 0) / 30)"
        " * CAST(last_encounter IS NOT NULL AS INT)",
        "is_male": "upper(trim(sex)) = 'M'",
    }
