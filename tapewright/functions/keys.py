"""Deterministic surrogate keys."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, lit, md5

# These define how key parts are serialized before hashing. Changing either value invalidates stored keys.
PART_SEPARATOR = "-"
NULL_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"


def key_part(value: Column) -> Column:
    """Cast a value to a string for use in a surrogate key, replacing null with a placeholder."""
    return coalesce(value.cast("string"), lit(NULL_PLACEHOLDER))


def surrogate_key(*parts: Column) -> Column:
    """Return the MD5 hex digest of the concatenated parts. The result is never null, even if parts are."""
    return md5(concat_ws(PART_SEPARATOR, *map(key_part, parts)))
