"""Message transport monitoring: latency, null rates, offset gaps and schema drift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.clinical.messages import latency_seconds
from wardlake.functions.times import utc_date
from wardlake.monitoring.health import MAX_NULL_RATE, to_slo_status, to_check_status
from wardlake.operators.ordered import scan_in_order
from wardlake.operators.quantiles import exact_quantiles
from wardlake.operators.relational import null_safe_join
from wardlake.sources.broker import OFFSET_KEY, payload_text, with_decoded_fields
from wardlake.sources.feeds import MESSAGE_FIELDS
from wardlake.sources.scratch import Materializer, pins_its_steps

# Latency SLO: 95% of messages arrive in less than this many seconds.
LATENCY_TARGET_SECONDS = 45


@pins_its_steps
def latency_report(
    messages: DataFrame,
    target_seconds: float = LATENCY_TARGET_SECONDS,
    *,
    pin: Materializer,
) -> DataFrame:
    """Return the exact p50, p95 and maximum latency per facility, with its SLO status."""
    latencies = pin(messages.select("facility", latency_seconds().alias("latency")))
    counts = latencies.groupBy("facility").agg(
        F.count("latency").alias("measured"),
        F.count_if(F.col("latency").isNull()).alias("unmeasured"),
    )
    fractions = {"p50_seconds": 0.5, "p95_seconds": 0.95, "max_seconds": 1}
    quantiles = exact_quantiles(latencies, ["facility"], "latency", fractions, pin=pin)
    report = null_safe_join(counts, quantiles, ["facility"], "left")
    return report.withColumn(
        "status", to_slo_status(F.col("p95_seconds") < target_seconds)
    )


def check_null_rates(
    messages: DataFrame,
    columns: Sequence[str] = MESSAGE_FIELDS,
    max_rate: float = MAX_NULL_RATE,
) -> DataFrame:
    """Return each column's null rate and status, overall and per facility, with a ``verdict`` for each group."""
    total = F.col("messages")
    pass_conditions = {
        name: F.col(f"{name}_nulls") / total < max_rate for name in columns
    }

    def build_check_result(name: str) -> Column:
        null_count = F.col(f"{name}_nulls")
        return F.struct(
            F.lit(name).alias("column_name"),
            total,
            null_count.alias("null_count"),
            F.round(null_count / total, 4).alias("null_rate"),
            to_check_status(pass_conditions[name]).alias("status"),
        )

    null_counts = [
        F.count_if(F.col(name).isNull()).alias(f"{name}_nulls") for name in columns
    ]
    scope = (
        F.when(F.grouping("sender") == 1, "delivery")
        .otherwise("facility")
        .alias("scope")
    )
    verdict = to_slo_status(
        ~F.array_contains(F.array(*pass_conditions.values()), False)
    ).alias("verdict")
    return (
        messages.withColumn("sender", F.col("facility"))
        .rollup("sender")
        .agg(scope, F.count("*").alias("messages"), *null_counts)
        .select(
            "scope",
            F.col("sender").alias("facility"),
            F.inline(F.array(*map(build_check_result, columns))),
            verdict,
        )
    )


@pins_its_steps
def offset_gaps(records: DataFrame, *, pin: Materializer) -> DataFrame:
    """Return the ranges of missing offsets between records in each topic partition."""
    offset = F.col("record_offset")
    prev_offset = F.col("before.record_offset")
    lagged_df = scan_in_order(
        pin(records.select(*OFFSET_KEY, "broker_time").distinct()),
        ["topic", "partition_no"],
        ["record_offset"],
        previous={"before": F.struct("record_offset", "broker_time")},
        pin=pin,
    )
    return lagged_df.filter(offset - prev_offset > 1).select(
        "topic",
        "partition_no",
        (prev_offset + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - prev_offset - 1).alias("missing_records"),
        F.col("before.broker_time").alias("time_before"),
        F.col("broker_time").alias("time_after"),
    )


def detect_field_drift(
    records: DataFrame,
    expected_fields: Sequence[str] = MESSAGE_FIELDS,
    max_missing_rate: float = MAX_NULL_RATE,
) -> DataFrame:
    """Count decodable records per topic, day and top-level JSON key, flagging missing and unexpected keys."""
    group_cols = ["topic", "arrival_date"]
    field_name = F.col("field_name")
    json_keys = F.when(F.col("outcome") == "ok", F.json_object_keys(payload_text()))
    # Undecodable records are dropped after counting; filtering first would parse each payload again.
    schema_counts = (
        with_decoded_fields(records, fields=())
        .select(
            *OFFSET_KEY,
            utc_date("broker_time").alias("arrival_date"),
            json_keys.alias("keys"),
        )
        .distinct()
        .groupBy(*group_cols, "keys")
        .agg(F.count("keys").alias("count"))
        .filter(F.col("count") > 0)
    )
    totals = schema_counts.groupBy(*group_cols).agg(F.sum("count").alias("records"))
    missing_rate = (F.col("records") - F.col("present")) / F.col("records")
    status = (
        F.when(~field_name.isin(*expected_fields), "UNEXPECTED")
        .when(missing_rate >= max_missing_rate, "MISSING")
        .otherwise("OK")
    )
    return (
        schema_counts.withColumn(
            "field_name", F.explode(F.array_union("keys", F.lit(list(expected_fields))))
        )
        .groupBy(*group_cols, field_name)
        .agg(
            F.sum(
                F.when(F.array_contains("keys", field_name), F.col("count")).otherwise(
                    0
                )
            ).alias("present")
        )
        .join(totals, group_cols)
        .select(*group_cols, field_name, "records", "present", status.alias("status"))
    )
