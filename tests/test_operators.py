"""Test the operators against brute-force results on inputs with a skewed key."""

import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelbook.functions.money import money_sum
from reelbook.operators.averages import filter_above_group_mean, filter_above_mean
from reelbook.operators.bipartite import shortest_distances, page_rank
from reelbook.operators.components import connected_components
from reelbook.operators.cooccurrence import top_cooccurrences
from reelbook.operators.joins import (
    lookup,
    prune_to_key_range,
    roll_up,
    semi_join,
    anti_join,
)
from reelbook.operators.ranking import top_ranks, top_rows, with_count_ranks, with_ranks
from reelbook.operators.running import (
    following,
    max_before,
    min_before,
    previous,
    with_running_measures,
    sum_before,
)
from reelbook.operators.skew import HOT_ROWS_SETTING
from reelbook.scratch import stage
from reelbook.session import session_settings
from tests.support import (
    to_multiset,
    max_partition_share,
    physical_plan,
    collect_rows,
    shuffle_sizes,
)


def skewed_key(column: str):
    return F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias(column)


@pytest.fixture
def many_tasks(spark, as_if_large):
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": "16", HOT_ROWS_SETTING: "500"}
    ):
        yield


class TestJoins:
    def test_lookup_spreads_duplicate_rows_across_partitions(self, spark, many_tasks):
        df = stage(spark.range(9_000, numPartitions=1).select(skewed_key("key")))
        joined_df = lookup(
            df,
            spark.range(9_000).select(
                F.col("id").alias("key"), (F.col("id") * 2).alias("value")
            ),
        )
        assert joined_df.filter("value = key * 2").count() == 9_000
        assert max_partition_share(joined_df) < 0.15

    def test_lookup_handles_skew_in_intermediate_join_key(self, spark, many_tasks):
        copies_df = spark.range(9_000).select(
            F.col("id").alias("copy"), skewed_key("film")
        )
        films_df = spark.range(9_000).select(
            F.col("id").alias("film"), F.lit("x").alias("title")
        )
        joined_df = lookup(spark.range(9_000).toDF("copy"), copies_df, films_df)
        assert joined_df.count() == 9_000
        assert max_partition_share(joined_df) < 0.15

    def test_left_join_preserves_null_keys_without_skew(self, spark, many_tasks):
        df = spark.range(9_000).withColumn("key", F.nullif(skewed_key("key"), F.lit(0)))
        joined_df = lookup(
            df,
            spark.range(9_000).select(
                F.col("id").alias("key"), F.lit(1).alias("found")
            ),
            how="left",
        )
        assert collect_rows(joined_df.agg(F.count("*"), F.count("found"))) == [
            (9_000, 6_000)
        ]
        assert max_partition_share(joined_df) < 0.15

    def test_broadcasts_small_input_to_avoid_shuffling_large_parents(self, spark):
        df = stage(spark.range(5, numPartitions=1).toDF("a"))
        parent_df = stage(
            spark.range(50_000).select(
                F.col("id").alias("a"), (F.col("id") + 1).alias("b")
            )
        )
        with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
            joined_df = lookup(df, parent_df, parent_df.toDF("b", "c"))
            assert "hashpartitioning" not in physical_plan(joined_df)
            assert sorted(row.c for row in joined_df.collect()) == [2, 3, 4, 5, 6]
            assert collect_rows(
                anti_join(df, parent_df.select(F.col("b").alias("a")))
            ) == [(0,)]

    def test_does_not_broadcast_small_input_that_fans_out(self, spark):
        df = stage(spark.range(1).toDF("a"))
        fanout_df = stage(
            spark.range(50_000).select(
                (F.col("id") * 0).alias("a"), F.col("id").alias("b")
            )
        )
        with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
            joined_df = lookup(df, fanout_df, fanout_df.toDF("c", "b"))
            assert "Broadcast" not in physical_plan(joined_df)
            assert joined_df.count() == 50_000

    def test_lookup_handles_skew_when_parent_is_larger_than_its_inputs(
        self, spark, many_tasks
    ):
        df = stage(spark.range(9_000).select(skewed_key("key")))
        parent_df = (
            spark.range(95)
            .toDF("high")
            .join(spark.range(95), F.col("high") >= F.col("id") - 95)
        )
        with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2k"}):
            joined_df = lookup(
                df, parent_df.select((F.col("high") * 95 + F.col("id")).alias("key"))
            )
            assert joined_df.count() == 9_000
            assert max_partition_share(joined_df) < 0.15

    def test_roll_up_shuffles_each_table_once(self, spark, as_if_large):
        df = stage(spark.range(900).select(skewed_key("copy"), F.lit(1).alias("n")))
        copies_df = stage(
            spark.range(900).select(
                F.col("id").alias("copy"), (F.col("id") % 2).alias("film")
            )
        )
        totals_df = roll_up(df, copies_df, by=["film"], add=["n"])
        assert physical_plan(totals_df).count("Exchange hashpartitioning") == 3
        assert dict(collect_rows(totals_df)) == {0: 600, 1: 300}

    def test_roll_up_skips_join_shuffle_for_bucketed_tables(self, spark, as_if_large):
        df = spark.range(900).select(skewed_key("copy"), F.lit(1).alias("n"))
        copies_df = spark.range(900).select(
            F.col("id").alias("copy"), (F.col("id") % 2).alias("film")
        )
        for name, table_df in {
            "bucketed_rows": df,
            "bucketed_copies": copies_df,
        }.items():
            table_df.coalesce(1).write.bucketBy(4, "copy").saveAsTable(name)
        totals_df = roll_up(
            spark.table("bucketed_rows"),
            spark.table("bucketed_copies"),
            by=["film"],
            add=["n"],
        )
        assert "hashpartitioning(copy" not in physical_plan(totals_df)
        assert dict(collect_rows(totals_df)) == {0: 600, 1: 300}

    @pytest.mark.parametrize(
        "schema", ["other bigint", "key int", "key bigint, value bigint"]
    )
    def test_lookup_rejects_invalid_or_ambiguous_join_key(self, spark, schema):
        with pytest.raises(ValueError, match="one shared column"):
            lookup(
                spark.createDataFrame([], "key bigint, value bigint"),
                spark.createDataFrame([], schema),
            )

    def test_prunes_parent_scan_to_batch_key_range(self, spark, as_if_large):
        parent_df = stage(spark.range(1_000))
        batch_df = spark.createDataFrame([(990,), (992,), (992,), (None,)], "id bigint")
        assert to_multiset(prune_to_key_range(parent_df, batch_df)) == to_multiset(
            [(990,), (991,), (992,)]
        )
        assert "GreaterThanOrEqual(id,990)" in physical_plan(
            prune_to_key_range(parent_df, batch_df)
        )
        assert prune_to_key_range(parent_df, batch_df.filter("id IS NULL")).isEmpty()

    def test_semi_and_anti_joins_are_null_safe(self, spark):
        df = spark.createDataFrame([(1,), (2,), (None,)], "key int")
        keys_df = spark.createDataFrame([(1,), (1,), (None,)], "key int")
        assert to_multiset(semi_join(df, keys_df)) == to_multiset([(1,), (None,)])
        assert collect_rows(anti_join(df, keys_df)) == [(2,)]


class TestRunning:
    @pytest.mark.parametrize("groups", [["key"], []])
    def test_measures_are_correct_across_range_partitions(
        self, spark, as_if_large, groups
    ):
        rng = random.Random(1)
        keys = [None, None, 1, 1, 1]
        rows = [
            (rng.choice([*keys, rng.randint(2, 60)]), position, rng.randint(-9, 99))
            for position in range(300)
        ]
        measures = {
            func.__name__: func("n")
            for func in (sum_before, min_before, max_before, previous, following)
        }
        expected = []
        for key, position, n in rows:
            group = [row for row in rows if not groups or row[0] == key]
            before = [row[2] for row in group if row[1] < position]
            after = [row[2] for row in group if row[1] > position]
            min_max = min(before, default=None), max(before, default=None)
            expected.append(
                (
                    key,
                    position,
                    n,
                    sum(before),
                    *min_max,
                    [None, *before][-1],
                    [*after, None][0],
                )
            )
        df = spark.createDataFrame(rows, "key int, at int, n int")
        assert to_multiset(
            with_running_measures(df, groups, ["at"], measures)
        ) == to_multiset(expected)

    def test_spreads_skewed_group_across_partitions(self, spark, many_tasks):
        df = spark.range(9_000).withColumn("key", skewed_key("key"))
        assert (
            max_partition_share(
                with_running_measures(df, ["key"], ["id"], {"sum": sum_before("id")})
            )
            < 0.15
        )


class TestRanking:
    @pytest.fixture
    def scores(self):
        rng = random.Random(2)
        values = [
            Decimal(cents) / 100
            for cents in (
                -(10**15),
                -250,
                -1,
                0,
                1,
                2,
                10_000,
                10_001,
                10**18,
                10**18 + 1,
            )
        ]
        return [
            (rng.choice([None, "a", "a", "b"]), rng.choice(values)) for _ in range(80)
        ]

    @staticmethod
    def rank(rows, value):
        return 1 + sum(other > value for _, other in rows)

    def test_ranks_overall_and_within_groups(self, spark, as_if_large, scores):
        df = spark.createDataFrame(scores, "key string, value decimal(22,2)")
        expected = [
            (
                key,
                value,
                self.rank(scores, value),
                self.rank([row for row in scores if row[0] == key], value),
            )
            for key, value in scores
        ]
        assert to_multiset(
            with_ranks(df, "value", {"overall": [], "within": ["key"]})
        ) == to_multiset(expected)

    def test_count_ranks_avoid_skew_when_most_rows_tie(self, spark, many_tasks):
        df = spark.range(9_000).withColumns(
            {"key": F.lit(None).cast("int"), "n": F.least("id", F.lit(2))}
        )
        ranked_df = with_count_ranks(df, ["key"], "n")
        assert to_multiset(ranked_df.groupBy("n", "rnk").count()) == to_multiset(
            [(2, 1, 8_998), (1, 8_999, 1), (0, 9_000, 1)]
        )
        assert max_partition_share(ranked_df) < 0.15

    def test_top_ranks_counts_ties_towards_limit(self, spark, scores):
        df = spark.createDataFrame(scores, "key string, value decimal(22,2)")
        ranked = [
            (key, value, self.rank([row for row in scores if row[0] == key], value))
            for key, value in scores
        ]
        assert to_multiset(top_ranks(df, ["key"], "value", 3)) == to_multiset(
            row for row in ranked if row[2] <= 3
        )

    def test_top_rows_applies_limit_before_shuffle(self, spark):
        plan = physical_plan(
            top_rows(
                spark.range(100).withColumn("key", skewed_key("key")),
                ["key"],
                ["id"],
                2,
            )
        )
        assert "WindowGroupLimit" in plan.split("Exchange")[-1]


class TestAverages:
    def test_mean_is_not_rounded(self, spark):
        price = F.when(F.col("id") == 0, 0.99).otherwise(1).cast("decimal(4,2)")
        prices_df = spark.range(30_000).select(
            F.lit(1).alias("key"), price.alias("price")
        )
        assert filter_above_mean(prices_df, "price").count() == 29_999
        assert (
            filter_above_group_mean(prices_df, "key", "price", mean="mean").count()
            == 29_999
        )

    @pytest.mark.parametrize("values", [[], [None, None], [5, 5]])
    def test_returns_no_rows_for_empty_null_or_constant_input(self, spark, values):
        assert filter_above_mean(
            spark.createDataFrame([(value,) for value in values], "value int"), "value"
        ).isEmpty()


class TestGraphs:
    @pytest.mark.parametrize("edges_per_merge", [1, 1_000])
    def test_connected_components_with_long_chain_hub_and_self_loop(
        self, spark, edges_per_merge
    ):
        chain = random.Random(3).sample(range(100, 400), 150)
        edges = [
            *zip(chain, chain[1:]),
            *((50, spoke) for spoke in range(1, 40)),
            (500, 500),
            (1, 50),
        ]
        expected = {node: min(chain) for node in chain} | {
            node: 1 for node in [*range(1, 40), 50]
        }
        with session_settings(
            spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}
        ):
            roots_df = connected_components(
                spark.createDataFrame(edges, "a bigint, b bigint"), edges_per_merge
            )
        assert to_multiset(roots_df) == to_multiset(
            (node, root) for node, root in expected.items() if node != root
        )

    def test_shortest_distances_with_chain_and_hub(self, spark, as_if_large):
        chain = [(actor, film) for film in range(4) for actor in (film, film + 1)]
        hub = [(actor, 100) for actor in (1, 3, *range(20, 40))]
        edges_df = stage(
            spark.createDataFrame(
                [*chain, *hub, (90, 200), (91, 200)], "actor bigint, film bigint"
            )
        )
        distances_df = shortest_distances(edges_df, spark.range(1).toDF("actor"))
        assert to_multiset(distances_df) == to_multiset(
            [
                (0, 0),
                (1, 1),
                (2, 2),
                (3, 2),
                (4, 3),
                *((actor, 2) for actor in range(20, 40)),
            ]
        )
        assert "Union" not in physical_plan(distances_df)

    @pytest.mark.parametrize("iterations", [0, 3])
    def test_page_rank_matches_power_iteration(self, spark, iterations):
        edges = [(1, 1), (1, 2), (1, 3), (2, 1), (3, 4)]
        neighbours = defaultdict(list)
        for customer, film in edges:
            neighbours["customer", customer].append(("film", film))
            neighbours["film", film].append(("customer", customer))
        scores = dict.fromkeys(neighbours, 1 / len(neighbours))
        for _ in range(iterations):
            scores = {
                node: 0.15 / len(neighbours)
                + 0.85 * sum(scores[src] / len(neighbours[src]) for src in adjacent)
                for node, adjacent in neighbours.items()
            }
        result_df = page_rank(
            spark.createDataFrame(edges, "customer bigint, film bigint"),
            "film",
            iterations,
            0.85,
        )
        assert to_multiset(result_df) == to_multiset(
            (node[1], len(neighbours[node]), scores[node])
            for node in scores
            if node[0] == "film"
        )


class TestPartners:
    @pytest.mark.parametrize(
        ("tile_size", "max_giants", "min_shared"),
        [(1_000, 63, 2), (8, 0, 2), (8, 1, 2), (8, 3, 2), (8, 3, 1), (2, 63, 2)],
        ids=[
            "plain",
            "tiles",
            "one giant",
            "giants and tiles",
            "one basket is enough",
            "nearly all giants",
        ],
    )
    def test_all_large_basket_strategies_are_exact(
        self, spark, tile_size, max_giants, min_shared
    ):
        self.assert_exact(spark, min_shared, tile_size=tile_size, max_giants=max_giants)

    def test_counts_are_exact_when_item_spans_batches_or_partitions(
        self, spark, as_if_large
    ):
        with session_settings(
            spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}
        ):
            self.assert_exact(spark, min_shared=2)

    @staticmethod
    def assert_exact(spark, min_shared, **options):
        rng = random.Random(4)
        baskets = [
            rng.sample(range(70), size) for size in [60, 50, 40, 25, 20, *[3] * 70]
        ]
        counts = Counter(pair for basket in baskets for pair in permutations(basket, 2))
        expected = []
        for item in range(70):
            ranked = sorted(
                (-counts[item, other], other)
                for other in range(70)
                if counts[item, other] >= min_shared
            )
            expected += [
                (item, rank, other, -count)
                for rank, (count, other) in enumerate(ranked[:3], start=1)
            ]
        basket_items = [
            (basket_id, item)
            for basket_id, basket in enumerate(baskets)
            for item in basket
        ]
        items_df = spark.createDataFrame(basket_items, "basket bigint, item bigint")
        assert to_multiset(
            top_cooccurrences(items_df, 3, min_shared, **options)
        ) == to_multiset(expected)

    def test_pairs_are_shuffled_in_one_direction_only(self, spark):
        num_baskets, size = 20, 100
        # Every item is in two baskets. IDs are hashed so that they do not compress.
        items_df = spark.range(num_baskets * size).select(
            F.floor(F.col("id") / size), F.xxhash64(F.col("id") % 1_000)
        )
        with session_settings(
            spark, {"spark.sql.shuffle.partitions": "100"}
        ), shuffle_sizes(spark) as sizes:
            rows = collect_rows(top_cooccurrences(items_df, limit=1, min_shared=2))
        assert [count for *_, count in rows] == [2] * 1_000
        assert sum(sizes) < 5 * num_baskets * size**2

    def test_baskets_containing_all_items_avoid_pair_explosion(self, spark):
        items_df = spark.range(400_000).select(
            F.col("id") % 2, F.floor(F.col("id") / 2)
        )
        result_df = top_cooccurrences(items_df, limit=2, min_shared=2)
        assert dict(collect_rows(result_df.groupBy("partner").count())) == {
            0: 199_999,
            1: 199_999,
            2: 2,
        }

    def test_counts_are_exact_for_partially_overlapping_oversized_baskets(self, spark):
        incidence = np.random.default_rng(0).random((30, 4_000)) < 0.5
        items_df = spark.createDataFrame(
            pa.table(dict(zip(("basket", "item"), np.nonzero(incidence))))
        )
        counts = incidence.T.astype(np.float32) @ incidence
        np.fill_diagonal(counts, 0)
        expected = zip(
            range(4_000),
            [1] * 4_000,
            counts.argmax(axis=1).tolist(),
            counts.max(axis=1).tolist(),
        )
        assert to_multiset(
            top_cooccurrences(items_df, limit=1, min_shared=2)
        ) == to_multiset(expected)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_money_sum_is_exact_when_cents_exceed_int64(spark, ansi):
    max_amount = Decimal("9999999999.99")
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert collect_rows(
            spark.range(9_400_000).agg(money_sum(F.lit(max_amount)))
        ) == [(max_amount * 9_400_000,)]
