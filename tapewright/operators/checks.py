"""Declarative data quality checks: uniqueness, not-null and referential integrity.

A check's ``tally`` takes the ``value_counts`` of its column and adds the failure count per value as
``output_column``, which the report sums. Its ``failing_rows`` returns the rows that caused those failures.
"""

import tomllib
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import ClassVar, get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from tapewright.operators.joins import lookup, find_orphan_rows


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return each distinct ``value`` of a column, including null, with its row count in ``copies``."""
    return df.groupBy(col(column).alias("value")).agg(count("*").alias("copies"))


def find_duplicate_keys(df: DataFrame, column: str) -> DataFrame:
    """Return each duplicated non-null ``value`` of a column, with its row count in ``copies``."""
    return value_counts(df, column).filter(_is_duplicate())


@dataclass(frozen=True)
class Unique:
    """Uniqueness check. Counts one failure per duplicated non-null value."""

    name: ClassVar[str] = "unique"
    table: str
    column: str

    def tally(
        self, counts_df: DataFrame, tables: Mapping[str, DataFrame], output_column: str
    ) -> DataFrame:
        return counts_df.withColumn(output_column, _is_duplicate().cast("long"))

    def failing_rows(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        duplicates_df = find_duplicate_keys(tables[self.table], self.column).select(
            col("value").alias(self.column)
        )
        return lookup(tables[self.table], duplicates_df, self.column, "left_semi")


@dataclass(frozen=True)
class NotNull:
    """Not-null check. Counts one failure per row where the column is null."""

    name: ClassVar[str] = "not_null"
    table: str
    column: str

    def tally(
        self, counts_df: DataFrame, tables: Mapping[str, DataFrame], output_column: str
    ) -> DataFrame:
        return counts_df.withColumn(output_column, when(isnull("value"), col("copies")))

    def failing_rows(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        return tables[self.table].filter(isnull(self.column))


@dataclass(frozen=True)
class Relationship:
    """Referential integrity check. Counts one failure per row whose non-null value is not in the parent column."""

    name: ClassVar[str] = "relationships"
    table: str
    column: str
    parent: str
    parent_column: str

    def tally(
        self, counts_df: DataFrame, tables: Mapping[str, DataFrame], output_column: str
    ) -> DataFrame:
        # Aggregate both sides to one row per value first, so hot keys cannot skew the join.
        parent_counts_df = value_counts(
            tables[self.parent], self.parent_column
        ).withColumnRenamed("copies", "parents")
        joined_df = counts_df.join(parent_counts_df, "value", "left")
        is_orphan = col("value").isNotNull() & col("parents").isNull()
        return joined_df.withColumn(output_column, when(is_orphan, col("copies"))).drop(
            "parents"
        )

    def failing_rows(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        return find_orphan_rows(
            tables[self.table], self.column, tables[self.parent], self.parent_column
        )


Check = Unique | NotNull | Relationship


def parse_checks(toml_text: str) -> list[Check]:
    """Parse checks from TOML. Each check name holds an array of tables whose keys are that check's fields."""
    check_types = {check_type.name: check_type for check_type in get_args(Check)}
    config = tomllib.loads(toml_text)
    if unknown := config.keys() - check_types.keys():
        raise ValueError(
            f"There is no check {min(unknown)}. Use {', '.join(check_types)}."
        )
    return [
        check_types[name](**fields)
        for name, entries in config.items()
        for fields in entries
    ]


def get_referenced_tables(checks: Sequence[Check]) -> set[str]:
    """Return the names of the tables that the checks read."""
    return {check.table for check in checks} | {
        check.parent for check in checks if isinstance(check, Relationship)
    }


def run_checks(checks: Sequence[Check], tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one report row per check, with ``rows_checked``, ``failures`` and ``passed``. An empty table passes.

    Checks on the same column share a single scan. Rows are returned in the order of ``checks``.
    """
    checks_by_column = defaultdict(dict)
    for index, check in enumerate(checks):
        checks_by_column[check.table, check.column][index] = check
    report_dfs = (
        _run_column_checks(table, column, column_checks, tables)
        for (table, column), column_checks in checks_by_column.items()
    )
    return (
        reduce(DataFrame.unionByName, report_dfs)
        .coalesce(1)
        .sortWithinPartitions("place")
        .drop("place")
    )


def failing_rows(
    checks: Sequence[Check], tables: Mapping[str, DataFrame], table: str
) -> DataFrame:
    """Return a table's failing rows, once per failed check, tagged with ``column_name`` and ``check_name``."""
    failure_dfs = (
        check.failing_rows(tables).select(
            lit(check.column).alias("column_name"),
            lit(check.name).alias("check_name"),
            *tables[table].columns,
        )
        for check in checks
        if check.table == table
    )
    return reduce(DataFrame.unionByName, failure_dfs)


def _is_duplicate() -> Column:
    return col("value").isNotNull() & (col("copies") > 1)


def _run_column_checks(
    table: str,
    column: str,
    checks: Mapping[int, Check],
    tables: Mapping[str, DataFrame],
) -> DataFrame:
    """Build the report for one column. ``checks`` is keyed by index in the full report, output as ``place``."""
    if all(isinstance(check, NotNull) for check in checks.values()):
        # Counting nulls does not require grouping by value, so skip that shuffle.
        counts_df = tables[table].select(
            col(column).alias("value"), lit(1).alias("copies")
        )
    else:
        counts_df = value_counts(tables[table], column)
    result_structs = []
    for index, check in checks.items():
        counts_df = check.tally(counts_df, tables, f"failures_{index}")
        result_structs.append(
            struct(
                lit(index).alias("place"),
                lit(table).alias("table_name"),
                lit(column).alias("column_name"),
                lit(check.name).alias("check_name"),
                zeroifnull(F.sum("copies")).alias("rows_checked"),
                zeroifnull(F.sum(f"failures_{index}")).alias("failures"),
            )
        )
    totals_df = counts_df.agg(array(*result_structs).alias("outcomes")).select(
        inline("outcomes")
    )
    return totals_df.withColumn("passed", col("failures") == 0)
