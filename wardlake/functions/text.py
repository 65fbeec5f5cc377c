"""Text normalisation. Trimming removes leading and trailing spaces only; tabs are preserved."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_code(text: Column | str) -> Column:
    """Trim and upper-case text, for comparing facilities, statuses and test names."""
    return F.upper(F.trim(text))


def as_title(text: Column | str) -> Column:
    """Trim text and title-case each space-separated word."""
    return F.initcap(F.trim(text))


def normalise_name(text: Column | str) -> Column:
    """Trim and lower-case a person's name for comparison."""
    return F.lower(F.trim(text))


def is_non_empty(col_name: str) -> Column:
    """Check whether a column is neither null nor empty. The result is never null, so it is safe to negate."""
    return F.col(col_name).isNotNull() & (F.col(col_name) != "")


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions in order, or an empty string if none match."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )
