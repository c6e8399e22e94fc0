"""Connected components using the large-star/small-star algorithm of Kiveris et al. (SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from tapewright.operators.joins import lookup
from tapewright.sources.scratch import create_scratch_folder, materialize_to_path


def connected_components(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component`` (the component's minimum node) and the component's ``size``.

    ``nodes_df`` has one column of distinct nodes. ``edges_df`` is a two-column undirected edge list.
    """
    forest_df = stars(edges_df)
    labelled_df = lookup(nodes_df.toDF("node"), forest_df, "node").select(
        "node", coalesce("parent", "node").alias("component")
    )
    sizes_df = forest_df.groupBy(col("parent").alias("component")).agg(
        (count("*") + 1).alias("size")
    )
    return lookup(labelled_df, sizes_df, "component").select(
        "node", "component", coalesce("size", lit(1)).alias("size")
    )


def stars(input_edges_df: DataFrame) -> DataFrame:
    """Build a star forest, with one row per non-root ``node`` and its component's minimum node as ``parent``.

    Each iteration shortens all paths at once, so even long chains converge quickly. Adjacency lists are never
    collected. Each iteration is materialized, then the previous iteration's output is deleted.
    """
    src, dst = map(col, input_edges_df.columns)
    edges_df = input_edges_df.filter(src != dst).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("parent")
    )
    scratch_folder = create_scratch_folder(input_edges_df.sparkSession, "stars")
    iteration = 0
    edges_df = materialize_to_path(edges_df.distinct(), (scratch_folder / "0").path)
    while not _is_star_forest(edges_df):
        edges_df = materialize_to_path(
            _small_star(_large_star(edges_df)),
            (scratch_folder / str(iteration + 1)).path,
        )
        scratch_folder.remove(str(iteration))
        iteration += 1
    return edges_df


def _get_min_parents(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's minimum parent, if it has one."""
    grandparents_df = _get_min_parents(edges_df).withColumnRenamed("node", "parent")
    return lookup(edges_df, grandparents_df, "parent").select(
        "node", coalesce("least", "parent").alias("parent")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum parent, and attach its other parents to that minimum."""
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    reparented_df = lookup(edges_df, _get_min_parents(edges_df), "node").select(
        child.alias("node"), col("least").alias("parent")
    )
    return reparented_df.distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every child node has degree 1."""
    endpoints_df = edges_df.select(
        posexplode(array("parent", "node")).alias("is_child", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.max("is_child").alias("is_child"), count("*").alias("degree")
    )
    return degrees_df.filter((col("is_child") == 1) & (col("degree") > 1)).isEmpty()
