"""Object and link tables for a semantic layer, with one row per entity and referential integrity on links."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.clinical.encounters import clean_encounters
from wardlake.clinical.privacy import redact_ssns, tag_lineage, mask_for_role
from wardlake.functions.numbers import parse_number
from wardlake.functions.text import as_code, as_title, is_non_empty
from wardlake.layers.lakehouse import Lakehouse
from wardlake.operators.relational import first_per_key, scalar_aggregate, union_by_name
from wardlake.operators.skew import join_lookup
from wardlake.session import run_concurrently
from wardlake.sources.feeds import CSV_FEEDS

# The source feed for each object type.
OBJECT_FEEDS = {
    "patient": "demographics",
    "provider": "providers",
    "encounter": "encounters",
    "claim": "claims",
    "bill": "billing",
    "lab_result": "labs",
}

# Many-to-one links; the first object has a foreign key to the second.
LINKS = (
    ("encounter", "patient"),
    ("encounter", "provider"),
    ("claim", "patient"),
    ("bill", "patient"),
    ("lab_result", "patient"),
)


def get_primary_key(object_type: str) -> str:
    """Return the primary key column of an object type."""
    return CSV_FEEDS[OBJECT_FEEDS[object_type]][0]


def build_objects(feeds: Mapping[str, DataFrame], role: str) -> dict[str, DataFrame]:
    """Build typed objects with unique keys from the raw feeds, masked for ``role``.

    Social security numbers pasted into an encounter's status are redacted for every role.
    """
    objects = {
        "patient": feeds["demographics"].withColumn("sex", as_code("sex")),
        "provider": feeds["providers"].withColumn("specialty", as_title("specialty")),
        "encounter": clean_encounters(feeds["encounters"]).withColumn(
            "status", redact_ssns("status")
        ),
        "claim": _deduplicate_by_id(
            feeds["claims"].withColumn("claim_status", as_code("claim_status")),
            "claim_amount",
        ),
        "bill": _deduplicate_by_id(feeds["billing"], "billed_amount"),
        "lab_result": _deduplicate_by_id(
            feeds["labs"].withColumn("test_name", as_code("test_name")), "result_value"
        ),
    }
    return {
        kind: tag_lineage(mask_for_role(df, role), OBJECT_FEEDS[kind])
        for kind, df in objects.items()
    }


def export(
    lake: Lakehouse, feeds: Mapping[str, DataFrame], role: str = "analyst"
) -> DataFrame:
    """Write all objects and links under ``semantic/<role>`` and return one catalogue row per table.

    A link is exported only if its source and target both are; ``unlinked`` counts unmatched source objects.
    """
    objects = build_objects(feeds, role)

    def write_object_table(kind: str) -> DataFrame:
        return (
            lake.table(f"semantic/{role}/objects/{kind}").replace(objects[kind]).read()
        )

    stored_objects = dict(
        zip(objects, run_concurrently(lake.spark, write_object_table, objects))
    )

    def write_link_table(link: tuple[str, str]) -> DataFrame:
        source, target = link
        name = f"{source}_{target}"
        keys = [get_primary_key(source), get_primary_key(target)]
        matched_df = join_lookup(
            stored_objects[source].select(*keys),
            stored_objects[target].select(keys[1]),
            keys[1:],
        ).select(*keys)
        links = lake.table(f"semantic/{role}/links/{name}").replace(matched_df).read()
        entry = _build_catalogue_entry(links, "link", name, keys)
        return entry.withColumn(
            "unlinked",
            scalar_aggregate(stored_objects[source], F.count("*")) - F.col("row_count"),
        )

    entries = [
        _build_catalogue_entry(df, "object", kind, [get_primary_key(kind)])
        for kind, df in stored_objects.items()
    ]
    return union_by_name(
        [*entries, *run_concurrently(lake.spark, write_link_table, LINKS)]
    )


def _deduplicate_by_id(raw_df: DataFrame, value_col: str) -> DataFrame:
    """Keep one record per id, preferring one with a patient id, then one with a parseable value.

    ``value_col`` is parsed as a number. Its redacted text is also kept, since values like ``<0.10`` parse to null.
    """
    key_col, *other_cols = raw_df.columns
    typed_df = raw_df.withColumns(
        {
            value_col: parse_number(value_col),
            f"{value_col}_text": redact_ssns(value_col),
        }
    )
    priority_order = [is_non_empty("patient_id").desc(), F.col(value_col).isNull()]
    return first_per_key(
        typed_df,
        [key_col],
        [*priority_order, *map(F.asc_nulls_last, [*other_cols, f"{value_col}_text"])],
    )


def _build_catalogue_entry(
    df: DataFrame, table_kind: str, table_name: str, key_cols: list[str]
) -> DataFrame:
    return df.agg(
        F.lit(table_kind).alias("table_kind"),
        F.lit(table_name).alias("table_name"),
        F.lit(",".join(key_cols)).alias("key_columns"),
        F.count("*").alias("row_count"),
    )
