"""Numeric parsing, patient balances and reference ranges for claims, bills and lab results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.functions.numbers import sum_money, parse_number
from wardlake.functions.text import as_code
from wardlake.operators.quantiles import exact_quantiles
from wardlake.operators.relational import union_with_labels
from wardlake.operators.skew import join_lookup
from wardlake.sources.scratch import Materializer, pins_its_steps

# The (ID, category, value) columns of each fact feed.
_FACT_COLUMNS = {
    "claims": ("claim_id", "claim_status", "claim_amount"),
    "billing": ("bill_id", None, "billed_amount"),
    "labs": ("lab_id", "test_name", "result_value"),
}
FACT_FEEDS = tuple(_FACT_COLUMNS)

_CLAIM_STATUSES = ("PAID", "PENDING", "DENIED")

# Approximate quantiles have a relative rank error of at most 1 / 2,000 per group.
_QUANTILE_ACCURACY = 2_000


def typed_facts(**feeds: DataFrame) -> DataFrame:
    """Deduplicate and union any of the ``FACT_FEEDS`` into a common schema, parsing values as numbers.

    ``value_state`` is ``ok``, ``missing`` (null or blank) or ``unreadable``. Malformed values never fail the job.
    """
    value_state = (
        F.when(F.col("numeric_value").isNotNull(), "ok")
        .when(F.trim("raw_value") != "", "unreadable")
        .otherwise("missing")
    )
    facts = union_with_labels(
        "feed",
        {
            feed: _to_common_schema(df, *_FACT_COLUMNS[feed])
            for feed, df in feeds.items()
        },
    )
    return facts.withColumn("numeric_value", parse_number("raw_value")).withColumn(
        "value_state", value_state
    )


def compute_patient_balances(
    demographics: DataFrame, claims: DataFrame, billing: DataFrame
) -> DataFrame:
    """Return claim totals by status, billing totals and the outstanding balance for each registered patient."""
    amount = F.col("numeric_value")
    status = F.coalesce("category", F.lit(""))
    is_bill = F.col("feed") == "billing"
    amount_exprs = {
        **{
            f"{name.lower()}_amount": F.when(status == name, amount)
            for name in _CLAIM_STATUSES
        },
        "other_amount": F.when(~is_bill & ~status.isin(*_CLAIM_STATUSES), amount),
        "billed_amount": F.when(is_bill, amount),
        "open_amount": F.when(is_bill, amount).when(status == "PAID", -amount),
    }
    balances = (
        typed_facts(claims=claims, billing=billing)
        .groupBy("patient_id")
        .agg(
            F.count_if(~is_bill).alias("claims"),
            F.count_if(is_bill).alias("bills"),
            F.count_if(amount.isNull()).alias("unpriced"),
            *[sum_money(expr).alias(name) for name, expr in amount_exprs.items()],
        )
    )
    return (
        demographics.select("patient_id").join(balances, "patient_id", "left").fillna(0)
    )


@pins_its_steps
def outlying_results(
    labs: DataFrame, low: float = 0.025, high: float = 0.975, *, pin: Materializer
) -> DataFrame:
    """Return the distinct lab results outside the exact ``low`` and ``high`` quantiles for their test."""
    results = pin(_parse_lab_results(labs.distinct()))
    probabilities = {"low_limit": low, "high_limit": high}
    limits = pin(
        exact_quantiles(results, ["test_name"], "result_value", probabilities, pin=pin)
    )
    value = F.col("result_value")
    direction = F.when(value < F.col("low_limit"), "LOW").when(
        value > F.col("high_limit"), "HIGH"
    )
    return (
        join_lookup(results, limits, ["test_name"])
        .select(
            *results.columns, "low_limit", "high_limit", direction.alias("direction")
        )
        .filter(F.col("direction").isNotNull())
    )


def estimate_reference_ranges(labs: DataFrame, demographics: DataFrame) -> DataFrame:
    """Estimate the median and central 95% interval of registered patients' results by test and sex."""
    probabilities = {"low_value": 0.025, "median_value": 0.5, "high_value": 0.975}
    quantiles = F.percentile_approx(
        "result_value", list(probabilities.values()), _QUANTILE_ACCURACY
    )
    sex_lookup = demographics.select("patient_id", as_code("sex").alias("sex"))
    return (
        join_lookup(_parse_lab_results(labs), sex_lookup, ["patient_id"])
        .groupBy("test_name", "sex")
        .agg(
            F.count("*").alias("results"),
            *[quantiles[index].alias(name) for index, name in enumerate(probabilities)],
        )
    )


def _to_common_schema(
    df: DataFrame, id_column: str, category_column: str | None, value_column: str
) -> DataFrame:
    raw_df = df.select(
        id_column,
        "patient_id",
        category_column or F.lit(None).cast("string"),
        value_column,
    ).distinct()
    return raw_df.toDF("record_id", "patient_id", "category", "raw_value").withColumn(
        "category", as_code("category")
    )


def _parse_lab_results(labs: DataFrame) -> DataFrame:
    typed_columns = {
        "test_name": as_code("test_name"),
        "result_value": parse_number("result_value"),
    }
    return (
        labs.withColumns(typed_columns)
        .dropna(subset=list(typed_columns))
        .select("lab_id", "patient_id", *typed_columns)
    )
