"""Recommend films using cluster-based collaborative filtering.

Customers are clustered into taste groups by iterative reassignment: each moves to the group that maximises
the leave-one-out likelihood of their rentals. A film's score for a customer is its share of rentals in
their top groups, smoothed by its global share. All customer-film pairs are used for clustering, and any
film can be recommended. The model is a distributed table of counts and is never collected to the driver.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbook.functions.times import TimestampLike, is_before
from reelbook.models.tastes import (
    BLOCK_SIZE,
    build_basket_blocks,
    compute_group_evidence,
)
from reelbook.operators.joins import lookup
from reelbook.operators.ranking import top_rows
from reelbook.operators.running import with_running_measures, sum_before
from reelbook.operators.sizing import estimate_partitions
from reelbook.plans import chains
from reelbook.scratch import resolve_output_folder, stage
from reelbook.sources.tables import Source, open_tables
from reelbook.storage.tables import StoredTable

# Mixture weight: the fraction of a customer's films attributed to group preference rather than global popularity.
TASTE_WEIGHT = 0.8
# Pseudocount for smoothing each group's counts, distributed according to global popularity.
PRIOR_RENTALS = 300
# Number of best-matching groups used to generate each customer's recommendations.
TOP_GROUPS_PER_CUSTOMER = 3

# Skip reassignment for one in N customers per iteration, so similar customers do not oscillate between groups.
_REASSIGNMENT_SKIP_MODULUS = 5
_GLOBAL_GROUP_ID = -1
_RANKS_PER_TASK = 10_000
_CANDIDATES_PER_TASK = 1_000_000
# The top N entries of each ranking are broadcast, regardless of catalogue size. The rest require a shuffle join.
_BROADCAST_PLACES = 256


def film_recommendations(
    spark: SparkSession,
    source: Source,
    cutoff: TimestampLike = "2024-10-01",
    limit: int = 10,
    output: str | None = None,
) -> DataFrame:
    """Rank the top films each personal account had not rented before `cutoff` and write the table to `output`."""
    tables = open_tables(spark, source)
    train_tables = tables.replacing(
        rental=tables.read("rental").filter(is_before("rental_date", cutoff))
    )
    output_table = StoredTable(
        spark, resolve_output_folder(spark, output, "recommendations")
    )
    output_table.replace(recommend(chains.personal_customer_films(train_tables), limit))
    return output_table.read()


def recommend(
    history: DataFrame, limit: int = 10, groups: int = 64, passes: int = 5
) -> DataFrame:
    """Return up to `limit` top-scoring films from `history` that each customer has not rented.

    `history` holds distinct (`customer_id`, `film_id`) pairs. Each iteration costs at most `groups` sums per pair.
    """
    history = stage(history)
    members = history.groupBy("customer_id").agg(F.count("*").alias("films"))
    initial_group = F.pmod(F.hash("customer_id"), F.lit(groups))
    members = stage(
        members.withColumns({"group": initial_group, "liked": F.array(initial_group)})
    )
    num_blocks = estimate_partitions(members, F.col("films") + groups, BLOCK_SIZE)
    baskets = stage(build_basket_blocks(history, members, num_blocks))
    for iteration in range(passes):
        members = stage(
            _reassign_groups(baskets, num_blocks, members, groups, iteration)
        )

    audiences = _count_film_audiences(baskets, members)
    group_sizes = _collect_group_sizes(members, groups)
    audiences = audiences.withColumn(
        "prior", F.col("everybody") * PRIOR_RENTALS / max(sum(group_sizes), 1)
    )
    # The top `films + limit` entries of a ranking must contain its best unseen films for a customer. The cost
    # therefore scales with each customer's history and avoids a cross join with the full catalogue.
    members = members.withColumn("places", F.col("films") + limit)
    rankings = _rank_films_by_group(
        audiences, members.agg(F.max("places")).first()[0] or 0
    )

    def smoothed_share(group: Column) -> Column:
        rentals = F.zeroifnull(F.try_element_at("audience", group)) + F.col("prior")
        return F.zeroifnull(
            rentals / (F.get(_bigint_array_literal(group_sizes), group) + PRIOR_RENTALS)
        )

    def select_top_k(candidates: DataFrame) -> DataFrame:
        return top_rows(
            candidates.distinct(), ["customer_id"], [F.desc("score"), "film_id"], limit
        )

    score = sum(
        smoothed_share(F.get("liked", rank)) for rank in range(TOP_GROUPS_PER_CUSTOMER)
    ).alias("score")
    needs_shuffle = F.col("places") > _BROADCAST_PLACES
    map_side_df = _score_candidates_map_side(
        members.filter(~needs_shuffle), baskets, rankings, score
    )
    shuffled_df = _score_candidates_with_shuffle(
        members.filter(needs_shuffle), history, rankings, score
    )
    return (
        select_top_k(map_side_df)
        .union(select_top_k(shuffled_df))
        .select("customer_id", "position", "film_id", "score")
    )


def _count_film_audiences(baskets: DataFrame, members: DataFrame) -> DataFrame:
    """Count each film's customers per group (the `audience` map) and in total (`everybody`)."""
    counts = (
        lookup(baskets, members)
        .withColumn("film_id", F.explode("rented"))
        .groupBy("film_id", "group")
        .count()
    )
    audience = F.map_from_entries(F.collect_list(F.struct("group", "count")))
    return stage(
        counts.groupBy("film_id").agg(
            audience.alias("audience"), F.sum("count").alias("everybody")
        )
    )


def _collect_group_sizes(members: DataFrame, groups: int) -> list[int]:
    group_sizes = dict(members.groupBy("group").sum("films").collect())
    return [group_sizes.get(group, 0) for group in range(groups)]


def _bigint_array_literal(values: list[int]) -> Column:
    # A SQL string sends the whole list to the JVM in one call instead of one per value.
    return F.expr(f"array({', '.join(f'{value}L' for value in values)})")


def _reassign_groups(
    baskets: DataFrame, num_blocks: int, members: DataFrame, groups: int, iteration: int
) -> DataFrame:
    """Run one reassignment iteration, excluding each customer's own rentals from their current group's counts."""
    group_sizes = _collect_group_sizes(members, groups)
    member_cols = ["customer_id", "films", "group"]
    baskets = lookup(baskets, members.select(*member_cols))
    ranked_groups = F.sort_array(
        F.collect_list(F.struct("evidence", "option")), asc=False
    )["option"]
    skip_reassignment = (
        F.pmod(
            F.hash("customer_id", F.lit(iteration)), F.lit(_REASSIGNMENT_SKIP_MODULUS)
        )
        == 0
    )
    return (
        compute_group_evidence(
            baskets,
            num_blocks,
            group_sizes,
            TASTE_WEIGHT / (1 - TASTE_WEIGHT),
            TOP_GROUPS_PER_CUSTOMER,
        )
        .repartition(num_blocks, "customer_id")
        .groupBy(*member_cols, "option")
        .agg(F.sum("evidence").alias("evidence"))
        .groupBy(*member_cols)
        .agg(F.slice(ranked_groups, 1, TOP_GROUPS_PER_CUSTOMER).alias("liked"))
        .withColumn(
            "group",
            F.when(skip_reassignment, F.col("group")).otherwise(F.get("liked", 0)),
        )
    )


def _rank_films_by_group(audiences: DataFrame, top_k: int) -> DataFrame:
    """Rank films by descending popularity, per group and globally, keyed by `slot` (group and rank).

    Each ranking keeps `top_k` entries, the most any customer needs, and includes each film's audience counts.
    """
    group_counts = F.explode(
        F.map_concat("audience", F.create_map(F.lit(_GLOBAL_GROUP_ID), "everybody"))
    )
    entries = audiences.select(
        "film_id",
        "prior",
        group_counts.alias("group", "customers"),
        F.lit(1).alias("one"),
    )
    order_by = [-F.col("customers") - F.col("prior"), "film_id"]
    ranked = with_running_measures(
        entries, ["group"], order_by, {"place": sum_before("one")}
    )
    slots = stage(
        ranked.filter(F.col("place") < top_k).select(
            F.struct("group", "place").alias("slot"), "film_id"
        )
    )
    return stage(lookup(slots, audiences))


def _score_candidates_map_side(
    members: DataFrame, baskets: DataFrame, rankings: DataFrame, score: Column
) -> DataFrame:
    """Score unseen films for customers with short histories, broadcasting rankings to avoid shuffling candidates."""
    candidate_slots = (
        lookup(baskets, members)
        .repartition(_count_candidate_partitions(members), "customer_id")
        .withColumn("group", _explode_candidate_groups())
        .withColumn(
            "place", F.explode(F.sequence(F.lit(0).cast("long"), F.col("places") - 1))
        )
        .withColumn("slot", F.struct("group", "place"))
    )
    candidates = candidate_slots.join(
        F.broadcast(rankings.filter(F.col("slot.place") < _BROADCAST_PLACES)), "slot"
    )
    return candidates.filter(~F.array_contains("rented", F.col("film_id"))).select(
        "customer_id", "film_id", score
    )


def _score_candidates_with_shuffle(
    members: DataFrame, history: DataFrame, rankings: DataFrame, score: Column
) -> DataFrame:
    """Score unseen films for histories of any length, spreading each customer's candidates across partitions."""
    last_rank = F.col("places") - 1
    candidate_slots = (
        members.withColumn("group", _explode_candidate_groups())
        .withColumn(
            "first",
            F.explode(
                F.sequence(F.lit(0).cast("long"), last_rank, F.lit(_RANKS_PER_TASK))
            ),
        )
        .repartition(_count_candidate_partitions(members), "customer_id", "first")
        .withColumn(
            "place",
            F.explode(
                F.sequence(
                    "first", F.least(last_rank, F.col("first") + _RANKS_PER_TASK - 1)
                )
            ),
        )
    )
    staged_slots = stage(
        candidate_slots.select(
            "customer_id", "liked", F.struct("group", "place").alias("slot")
        )
    )
    # Force a sort-merge join. Consecutive ranks compress so well that Spark would broadcast millions of rows.
    candidates = lookup(staged_slots, rankings.hint("merge")).select(
        "customer_id", "film_id", score
    )
    return candidates.join(
        lookup(history, members.select("customer_id")),
        ["customer_id", "film_id"],
        "left_anti",
    )


def _explode_candidate_groups() -> Column:
    """Explode the groups used for candidate generation: the customer's top groups plus the global group."""
    return F.explode(F.array_append("liked", _GLOBAL_GROUP_ID))


def _count_candidate_partitions(members: DataFrame) -> int:
    return estimate_partitions(
        members, F.col("places") * (TOP_GROUPS_PER_CUSTOMER + 1), _CANDIDATES_PER_TASK
    )
