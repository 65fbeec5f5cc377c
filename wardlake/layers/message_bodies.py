"""Typed Silver tables of admissions, orders and observations from full HL7 and FHIR message bodies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.clinical.items import COLUMNS_BY_KIND, SHARED_COLUMNS, clinical_items
from wardlake.layers.lakehouse import Lakehouse
from wardlake.session import run_concurrently
from wardlake.sources.scratch import temporary_pins


def publish_items(lake: Lakehouse, messages: DataFrame) -> dict[str, DataFrame]:
    """Parse the messages once, overwrite the table for each item kind and return the stored rows by kind.

    Messages that yield no items are quarantined with their full body.
    """
    with temporary_pins(lake.spark) as temp_pin:
        items = temp_pin(
            clinical_items(messages.select("receipt_no", "received_at", "body"))
        )

        def write_items(kind: str) -> DataFrame:
            filtered_df = items.filter(F.col("item_kind") == kind)
            output_df = filtered_df.select(
                "receipt_no",
                "item_no",
                "received_at",
                *SHARED_COLUMNS,
                *COLUMNS_BY_KIND[kind],
            )
            return lake.table(f"silver/{kind}s").replace(output_df).read()

        lake.unread_bodies.replace(find_messages_without_items(messages, items))
        return dict(
            zip(
                COLUMNS_BY_KIND,
                run_concurrently(lake.spark, write_items, COLUMNS_BY_KIND),
            )
        )


def find_messages_without_items(messages: DataFrame, items: DataFrame) -> DataFrame:
    """Return messages that cannot be parsed or contain no admission, order or observation."""
    return messages.join(
        items.filter(F.col("item_kind").isNull()), "receipt_no", "left_semi"
    )
