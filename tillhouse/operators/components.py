"""Connected components using the large-star/small-star algorithm of Kiveris et al. (2014)."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillhouse.operators.frames import union_by_name
from tillhouse.operators.skew import skew_join
from tillhouse.sources.scratch import materialize, materialized


def _rewire(
    edges: DataFrame,
    scratch: ExitStack,
    join_key: str,
    condition: Column,
    high: Column,
    low: Column,
) -> tuple[DataFrame, bool]:
    """Set new endpoints on the edges matching `condition`. Return the edges and whether any were rewired.

    The expressions can reference `least`, the smallest neighbour of the edge's `join_key` endpoint.
    The new edges replace the old ones in `scratch`, so at most two edge tables are materialized at a time.
    """
    min_neighbours = edges.groupBy(F.col("high").alias(join_key)).agg(
        F.min("low").alias("least")
    )
    endpoints = [
        F.when(condition, new).otherwise(F.col(c)).alias(c)
        for c, new in (("high", high), ("low", low))
    ]
    rewired = skew_join(edges, min_neighbours, join_key, "left").select(
        *endpoints, condition.alias("moved")
    )
    metrics = Observation()
    deduped = rewired.groupBy("high", "low").agg(F.bool_or("moved").alias("moved"))
    observed = deduped.observe(metrics, F.count_if("moved").alias("moved")).drop(
        "moved"
    )
    with scratch.pop_all():
        new_edges = scratch.enter_context(materialized(observed))
    return new_edges, metrics.get["moved"] > 0


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return each `node` of an edge list with its `component`, identified by the component's smallest node.

    Edges point from the higher node to the lower, and are rewired until every component is a star around its
    smallest node. Path lengths halve with each iteration, and no step collects a node's full adjacency list.
    """
    src, dst = edge_list.columns
    oriented = edge_list.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    high = F.col("high")
    low = F.col("low")
    min_neighbour = F.col("least")
    with ExitStack() as scratch:
        edges = scratch.enter_context(
            materialized(oriented.filter(high != low).distinct())
        )
        changed = not edges.isEmpty()
        while changed:
            edges, large_star_changed = _rewire(
                edges, scratch, "low", min_neighbour.isNotNull(), high, min_neighbour
            )
            edges, small_star_changed = _rewire(
                edges, scratch, "high", low != min_neighbour, low, min_neighbour
            )
            changed = large_star_changed or small_star_changed
        roots = edges.select(low.alias("node"), low.alias("component")).distinct()
        return materialize(union_by_name([edges.toDF("node", "component"), roots]))
