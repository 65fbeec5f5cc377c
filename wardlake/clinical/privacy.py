"""Protected health information (PHI): role-based masking, leak detection and lineage tags."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LINEAGE_COLUMN = "_lineage_source"


@dataclass(frozen=True)
class Mask:
    """Masking rule that replaces a value with ``text``, optionally preserving a prefix and suffix.

    A mask that preserves no characters also hides whether the value is null.
    """

    text: str
    show_first: int = 0
    show_last: int = 0

    def apply(self, value: Column) -> Column:
        prefix = [F.left(value, F.lit(self.show_first))] if self.show_first else []
        suffix = [F.right(value, F.lit(self.show_last))] if self.show_last else []
        return F.concat(*prefix, F.lit(self.text), *suffix)


# Privileged roles see unmasked data. All other roles get these masks on the PHI columns.
PRIVILEGED_ROLES = frozenset({"admin", "clinician"})
PHI_MASKS = {
    "name": Mask("*** MASKED ***"),
    "date_of_birth": Mask("-**-**", show_first=4),
    "ssn": Mask("***-**-", show_last=4),
}

_SSN_PATTERN = r"(?<![0-9])[0-9]{3}-[0-9]{2}-([0-9]{4})(?![0-9])"


def mask_for_role(
    df: DataFrame,
    role: str,
    masks: Mapping[str, Mask] = PHI_MASKS,
    privileged_roles: Collection[str] = PRIVILEGED_ROLES,
) -> DataFrame:
    """Mask PHI in a batch or streaming DataFrame unless ``role`` is privileged. The caller must verify the role.

    Both comparisons err on the side of masking: roles must match exactly, while protected column names
    are matched case-insensitively.
    """
    active_masks = (
        {}
        if role in privileged_roles
        else {name.lower(): mask for name, mask in masks.items()}
    )
    phi_columns = [name for name in df.columns if name.lower() in active_masks]
    return df.withColumns(
        {
            name: active_masks[name.lower()].apply(F.col(name).cast("string"))
            for name in phi_columns
        }
    )


def tag_lineage(df: DataFrame, source: str) -> DataFrame:
    """Set the lineage column to ``source`` on every row, overwriting any existing tag."""
    return df.withColumns({LINEAGE_COLUMN: F.lit(source)})


def redact_ssns(text: Column | str) -> Column:
    """Redact every social security number (SSN) in ``text`` using the same format as the ``ssn`` column mask."""
    return F.regexp_replace(text, _SSN_PATTERN, f"{PHI_MASKS['ssn'].text}$1")


def find_leaked_ssns(
    df: DataFrame, id_column: str, skip: Collection[str] = ()
) -> DataFrame:
    """Return one row per cell that contains SSNs, with the match count and the redacted value."""
    columns = [name for name in df.columns if name not in skip]
    cells = [
        F.struct(
            F.lit(name).alias("column_name"), F.col(name).cast("string").alias("text")
        )
        for name in columns
    ]
    return (
        # Leaks are rare, so pre-filtering on the concatenated row avoids unpivoting nearly all rows.
        df.filter(F.concat_ws(" ", *columns).rlike(_SSN_PATTERN))
        .select(F.col(id_column).alias("record_id"), F.inline(F.array(*cells)))
        .select(
            "record_id",
            "column_name",
            F.regexp_count("text", F.lit(_SSN_PATTERN)).alias("hits"),
            redact_ssns("text").alias("redacted"),
        )
        .filter(F.col("hits") > 0)
    )


def compute_k_anonymity_profile(
    df: DataFrame, quasi_identifiers: Collection[str]
) -> DataFrame:
    """Return a k-anonymity profile: the distribution of group sizes for patients grouped by ``quasi_identifiers``."""
    patient_count = F.col("patients")
    # n patients produce fewer than sqrt(2n) distinct group sizes, so a single-partition window is safe.
    cumulative_window = Window.orderBy("group_size")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        df.groupBy(*quasi_identifiers)
        .agg(F.count("*").alias("group_size"))
        .groupBy("group_size")
        .agg(F.count("*").alias("group_count"))
        .withColumn("patients", F.col("group_size") * F.col("group_count"))
        .withColumn(
            "cumulative_share",
            F.sum(patient_count).over(cumulative_window)
            / F.sum(patient_count).over(total_window),
        )
    )
