"""Algorithms for bipartite graphs, such as actors and films.

The graph is never projected onto one side. Every step crosses to the opposite side, so it costs one
pass over the edges even with high-degree nodes, such as a film with a very large cast.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbook.operators.sizing import is_small, shuffle_partitions
from reelbook.operators.skew import (
    SALT_COLUMN,
    hot_key_predicate,
    sample_keys,
    replicate_hot_keys,
    add_salt,
)
from reelbook.scratch import cached, create_scratch_folder, stage

# Checkpoint interval. Limits query plan depth and recomputation after an executor is lost.
_ITERATIONS_PER_STAGE = 5


def shortest_distances(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable node's distance from the nearest source, counted in shared neighbours crossed.

    `edges` has two columns, and `sources` has one of them. Uses breadth-first search with no depth limit.
    """
    (side,) = sources.columns
    (other_side,) = set(edges.columns) - {side}
    spark = edges.sparkSession
    # Write each level as a partition of one table, so the result is a single scan at any search depth.
    levels_path = f"{create_scratch_folder(spark, 'distances')}/levels"

    def materialize_level(nodes: DataFrame, depth: int) -> DataFrame:
        nodes.write.parquet(f"{levels_path}/distance={depth}")
        return spark.read.schema(nodes.schema).parquet(
            f"{levels_path}/distance={depth}"
        )

    levels = [
        materialize_level(
            sources.select(F.col(side).cast(edges.schema[side].dataType)), 0
        )
    ]
    with _edge_joiner(edges, side) as join_forward, _edge_joiner(
        edges, other_side
    ) as join_backward:
        while not levels[-1].isEmpty():
            neighbours = (
                join_backward(join_forward(levels[-1]).select(other_side).distinct())
                .select(side)
                .distinct()
            )
            # Neighbours are at most one level apart, so only check the last two levels for visited nodes.
            levels.append(
                materialize_level(
                    neighbours.join(
                        reduce(DataFrame.union, levels[-2:]), side, "left_anti"
                    ),
                    len(levels),
                )
            )
    return spark.read.schema(levels[0].withColumn("distance", F.lit(0)).schema).parquet(
        levels_path
    )


def page_rank(
    edges: DataFrame, side: str, num_iterations: int, damping: float
) -> DataFrame:
    """Return the degree (`edges`) and PageRank `score` of each node in the `side` column.

    `edges` must have two non-null columns and no duplicates. Scores start uniform and sum to 1 across
    both sides. Each side's scores depend only on the other side's from the previous iteration, so each
    iteration computes only the side needed for the final result.
    """
    edges = stage(edges)
    (other_side,) = set(edges.columns) - {side}
    opposite = {side: other_side, other_side: side}
    num_nodes = edges.agg(
        F.count_distinct(side) + F.count_distinct(other_side)
    ).scalar()
    with _edge_joiner(edges, side) as join_forward, _edge_joiner(
        edges, other_side
    ) as join_backward:
        joiners = {side: join_forward, other_side: join_backward}
        current_side = other_side if num_iterations % 2 else side
        scores = edges.groupBy(current_side).agg(
            F.count("*").alias("edges"), F.lit(1.0).alias("score")
        )
        for iteration in range(1, num_iterations + 1):
            contributions = joiners[current_side](
                scores.select(
                    current_side, (F.col("score") / F.col("edges")).alias("share")
                )
            )
            current_side = opposite[current_side]
            new_score = 1 - damping + damping * F.sum("share")
            scores = contributions.groupBy(current_side).agg(
                F.count("*").alias("edges"), new_score.alias("score")
            )
            if iteration % _ITERATIONS_PER_STAGE == 0 or iteration == num_iterations:
                scores = stage(scores)
    return scores.withColumn("score", F.col("score") / num_nodes)


@contextmanager
def _edge_joiner(
    edges: DataFrame, side: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins `edges` to a DataFrame with one row per `side` node.

    Large edge lists are partitioned by `side` and cached, with hot keys salted, so each join shuffles only the nodes.
    """
    if is_small(edges):
        yield lambda nodes: edges.join(nodes, side)
        return
    is_hot = hot_key_predicate(sample_keys(edges), [side])
    join_keys = [side] if is_hot is None else [side, SALT_COLUMN]
    keyed_edges = edges if is_hot is None else add_salt(edges, is_hot)
    partitioned_edges = keyed_edges.repartition(
        shuffle_partitions(edges.sparkSession), *join_keys
    ).sortWithinPartitions(*join_keys)
    with cached(partitioned_edges):
        yield lambda nodes: partitioned_edges.join(
            nodes if is_hot is None else replicate_hot_keys(nodes, is_hot), join_keys
        )
