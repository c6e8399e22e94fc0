"""Merge updates into a stored table and report the resulting changes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from tapewright.operators.joins import bloom_semi_join
from tapewright.operators.merge import with_matching_row
from tapewright.sources.scratch import materialize
from tapewright.sources.tables import Table


def find_changes(
    stored: DataFrame,
    updates: DataFrame,
    key: Sequence[str],
    update_if: Column | None = None,
) -> DataFrame:
    """Return the updates that a merge would write, with their ``merge_action`` and the replaced row as ``old``.

    Rows with a new key are inserted. Matched rows are updated subject to ``update_if``, which may reference ``old``.
    """
    is_new = col("old").isNull()
    changes = with_matching_row(updates, stored, key, "old")
    if update_if is not None:
        changes = changes.filter(is_new | update_if)
    return changes.withColumn(
        "merge_action", when(is_new, "inserted").otherwise("updated")
    )


def merge_into(
    table: Table,
    updates: DataFrame,
    update_if: Column | None = None,
    sparse: bool = False,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Upsert the rows from ``find_changes`` into the table and return them.

    Updates are compared with ``stored``, which defaults to their day partitions and must include every matching key.
    Use ``sparse`` when updates match few stored rows: a Bloom filter then prunes the rest before the join's shuffle.
    """
    table.recover()
    if stored is None:
        stored = table.read(table.days_of(updates))
    if sparse:
        stored = bloom_semi_join(stored, updates, *table.key)
    changes = materialize(find_changes(stored, updates, table.key, update_if))
    table.upsert(changes)
    return changes


def with_merge_action(table: Table, changes: DataFrame) -> DataFrame:
    """Return the full table with each row's ``merge_action``: inserted, updated or kept."""
    joined = with_matching_row(
        table.read(), changes.select(*table.key, "merge_action"), table.key, "change"
    )
    return joined.withColumn(
        "merge_action", coalesce("change.merge_action", lit("kept"))
    ).drop("change")
