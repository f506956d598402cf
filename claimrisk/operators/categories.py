"""Ordinal encoding of categorical provider attributes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from claimrisk.functions.sql import named_columns, quoted
from claimrisk.operators.joins import lookup_join
from claimrisk.operators.ordering import with_position
from claimrisk.runtime.scratch import materialize

CATEGORICAL_COLUMNS = ("credential", "entity_type")


def category_codes(
    providers: DataFrame, categories: Sequence[str] = CATEGORICAL_COLUMNS
) -> DataFrame:
    """Return ``(category, value, code)``, numbering each category's distinct non-null values from 0 in code point order."""
    values = (
        providers.unpivot([], list(categories), "category", "value").dropna().distinct()
    )
    numbered = with_position(values, ["value"], within=["category"])
    return materialize(
        numbered.selectExpr("category", "value", "int(position) AS code")
    )


def encode(
    providers: DataFrame,
    codes: DataFrame,
    categories: Sequence[str] = CATEGORICAL_COLUMNS,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Add ``<category>_encoded`` columns. Nulls and unseen values get the category's next unused code."""
    fallback_codes = dict(codes.groupBy("category").count().collect())
    encoded = providers
    key_source = providers if keys_from is None else keys_from
    for category in categories:
        output_col = f"{category}_encoded"
        lookup = codes.where(f"category = {quoted(category)}").select(
            *named_columns(**{category: "value", output_col: "code"})
        )
        encoded = lookup_join(
            encoded, lookup, category, row_key="provider_id", keys_from=key_source
        )
        encoded = encoded.fillna(fallback_codes.get(category, 0), output_col)
    return encoded
