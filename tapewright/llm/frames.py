"""Shared DataFrame helpers for the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit, make_valid_utf8

from tapewright.operators.joins import lookup
from tapewright.operators.sizing import fits_broadcast


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def sanitize_utf8(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD so that Python can decode the text."""
    return make_valid_utf8(null_to_empty(text))


def get_unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column, *fields: str) -> DataFrame:
    """Add the given struct fields as top-level columns, overwriting any columns with the same names."""
    temp_col = get_unique_column_name(df, "whole")
    return (
        df.withColumn(temp_col, struct)
        .withColumns({field: col(temp_col)[field] for field in fields})
        .drop(temp_col)
    )


def size_aware_join(
    df: DataFrame, lookup_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Use a broadcast join if ``lookup_df`` fits, else a shuffle join. ``lookup_df`` should be cheap to read twice."""
    return (
        df.join(broadcast(lookup_df), on, how)
        if fits_broadcast(lookup_df)
        else lookup(df, lookup_df, on, how)
    )
