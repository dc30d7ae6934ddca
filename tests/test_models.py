"""Evaluate the models on held-out data and check that they handle edge cases and missing input."""

import random
import string
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations, product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from reelbook.models import person_matching, recommendations
from reelbook.models.categories import film_category_prediction
from reelbook.models.churn import customer_churn_prediction
from reelbook.models.demand import category_demand_forecast
from reelbook.models.late_returns import LateReturnModel, late_return_prediction
from reelbook.models.logistic import LogisticModel
from reelbook.models.person_matching import fuzzy_person_matching
from reelbook.models.recommendations import film_recommendations, recommend
from reelbook.models.segments import customer_segments
from reelbook.scratch import stage
from reelbook.sources.tables import open_tables
from tests.support import (
    SHAPES,
    assert_has_shape,
    to_multiset,
    broadcast_plans,
    run_duckdb,
    records,
    collect_rows,
    shuffle_sizes,
    write_tables,
)

JOBS = [
    film_category_prediction,
    customer_churn_prediction,
    category_demand_forecast,
    late_return_prediction,
    fuzzy_person_matching,
    film_recommendations,
    customer_segments,
]


@pytest.fixture(scope="module")
def large(data_dir):
    return str(data_dir / "sf0.1")


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def area_under_curve(labels: pd.Series, probabilities: pd.Series) -> float:
    positives = labels.sum()
    concordant_pairs = (
        probabilities.rank()[labels].sum() - positives * (positives + 1) / 2
    )
    return concordant_pairs / (positives * (len(labels) - positives))


def assert_valid_recommendations(rows, history: dict[int, set], limit: int):
    catalogue = set().union(*history.values())
    by_customer = defaultdict(list)
    for customer, *entry in sorted(rows):
        by_customer[customer].append(entry)
    assert by_customer.keys() <= history.keys()
    for customer, seen in history.items():
        positions, films, scores = (
            zip(*by_customer[customer]) if by_customer[customer] else ((), (), ())
        )
        assert list(positions) == list(
            range(1, min(limit, len(catalogue) - len(seen)) + 1)
        )
        assert len(set(films)) == len(films) and all(
            film in catalogue and film not in seen for film in films
        )
        assert np.isfinite(scores).all() and list(scores) == sorted(
            scores, reverse=True
        )


@pytest.mark.parametrize("job", JOBS)
def test_jobs_handle_empty_and_edge_case_tables(spark, empty, awkward, job):
    empty_df = job(spark, empty)
    edge_case_df = job(spark, awkward)
    assert collect_rows(empty_df) == [] and empty_df.dtypes == edge_case_df.dtypes
    if job.__name__ in SHAPES:
        assert_has_shape(edge_case_df, to_multiset(edge_case_df), SHAPES[job.__name__])
    assert all(
        row[-1] is not None and np.isfinite(row[-1])
        for row in collect_rows(edge_case_df)
    )


@pytest.mark.parametrize(
    ("outcomes", "low", "high"),
    [([], 0.49, 0.51), ([True] * 20, 0.9, 1), ([False] * 20, 0, 0.1)],
)
def test_logistic_model_fits_empty_or_single_class_data(spark, outcomes, low, high):
    train_df = spark.createDataFrame(
        [(0.0, outcome) for outcome in outcomes], "x double, outcome boolean"
    )
    model = LogisticModel.fit(train_df, ["x"], "outcome")
    assert low < spark.range(1).toDF("x").select(model.probability()).first()[0] < high


class TestLateReturns:
    def test_auc_and_calibration_on_held_out_rentals(self, spark, sample):
        scored = to_pandas(late_return_prediction(spark, sample))
        query = """
            SELECT rental_id, return_date > rental_date + to_days(rental_duration)
            FROM rental JOIN inventory USING (inventory_id) JOIN film USING (film_id)
            WHERE rental_date >= '2024-10-01' AND rental_duration IS NOT NULL
        """
        assert to_multiset(zip(scored.rental_id, scored.late)) == to_multiset(
            run_duckdb(sample, query).fetchall()
        )
        labelled = scored.dropna().astype({"late": bool})
        assert area_under_curve(labelled.late, labelled.probability) >= 0.70
        assert labelled.probability.mean() == pytest.approx(
            labelled.late.mean(), abs=0.03
        )

    def test_saved_model_reproduces_scores_without_label_leakage(
        self, spark, awkward, tmp_path
    ):
        tables = open_tables(spark, awkward)
        masked_return_date = F.expr("if(rental_date < '2024-10-01', return_date, NULL)")
        masked_df = tables.read("rental").withColumn("return_date", masked_return_date)
        late_return_prediction(
            spark, tables.replacing(rental=masked_df), output=str(tmp_path)
        )
        checkouts_df = masked_df.join(tables.read("inventory"), "inventory_id").join(
            tables.read("film"), "film_id"
        )
        checkouts_df = checkouts_df.where(
            "rental_date >= '2024-10-01' AND rental_duration IS NOT NULL"
        )
        actual_df = LateReturnModel.load(spark, str(tmp_path)).score(checkouts_df)
        expected_df = late_return_prediction(spark, awkward)
        probabilities = [
            dict(collect_rows(df.select("rental_id", "probability")))
            for df in (actual_df, expected_df)
        ]
        assert probabilities[0] and probabilities[0] == pytest.approx(probabilities[1])


class TestChurn:
    def test_auc_and_calibration_on_held_out_quarter(self, spark, sample):
        scored = to_pandas(customer_churn_prediction(spark, sample))
        query = """
            SELECT customer_id, count(*) FILTER (rental_date < '2024-10-01') AS past,
                count(*) FILTER (rental_date >= '2024-10-01' AND rental_date < '2025-01-01') = 0
            FROM rental WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING past > 0
        """
        assert to_multiset(
            zip(scored.customer_id, scored.past_rentals, scored.churned)
        ) == to_multiset(run_duckdb(sample, query).fetchall())
        assert area_under_curve(scored.churned, scored.probability) >= 0.85
        assert scored.probability.mean() == pytest.approx(
            scored.churned.mean(), abs=0.06
        )

    def test_no_leakage_from_rentals_after_cutoff(self, spark, awkward):
        tables = open_tables(spark, awkward)
        truncated_tables = tables.replacing(
            rental=tables.read("rental").where("rental_date < '2024-10-01'")
        )
        predictions = (
            customer_churn_prediction(spark, source)
            for source in (tables, truncated_tables)
        )
        full_df, truncated_df = (
            df.select("customer_id", "probability") for df in predictions
        )
        assert dict(collect_rows(full_df)) == pytest.approx(
            dict(collect_rows(truncated_df))
        )


class TestSegments:
    def test_clusters_are_compact_and_match_nearest_centroid(self, spark, sample):
        customers = to_pandas(customer_segments(spark, sample))
        query = """
            SELECT customer_id, count(*),
                (SELECT coalesce(sum(amount), 0) FROM payment WHERE customer_id = rental.customer_id),
                DATE '2025-01-01' - max(rental_date)::DATE
            FROM rental WHERE customer_id IS NOT NULL AND rental_date IS NOT NULL GROUP BY customer_id
        """
        assert to_multiset(
            customers.drop(columns="segment").itertuples(index=False)
        ) == to_multiset(run_duckdb(sample, query).fetchall())
        features = np.log1p(
            customers[["rentals", "total", "idle_days"]]
            .astype(float)
            .clip(lower=0)
            .to_numpy()
        )
        points = (features - features.mean(axis=0)) / features.std(axis=0)
        segments = customers.segment.to_numpy()
        assert set(segments) == set(range(5))
        centroids = np.array(
            [points[segments == segment].mean(axis=0) for segment in range(5)]
        )
        assert (
            ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == segments
        ).mean() >= 0.95
        assert ((points - centroids[segments]) ** 2).sum() <= 0.3 * (points**2).sum()

    def test_identical_customers_share_one_segment(self, spark, tmp_path):
        rentals = records(
            "rental_id customer_id rental_date",
            *((i, i, "2024-05-01") for i in range(7)),
        )
        customers_df = customer_segments(spark, write_tables(tmp_path, rental=rentals))
        assert len({row.segment for row in customers_df.collect()}) == 1


class TestDemand:
    def test_outperforms_trailing_mean_baseline(self, spark, large):
        daily = to_pandas(category_demand_forecast(spark, large))
        query = """
            SELECT category_id, rental_date::DATE AS day, count(*) AS rentals
            FROM rental JOIN inventory USING (inventory_id) JOIN film_category USING (film_id) GROUP BY ALL
        """
        counts = Counter(
            {
                (category, day): rentals
                for category, day, rentals in run_duckdb(large, query).fetchall()
            }
        )
        assert len(daily) == 25 * 28 and list(daily.actual) == [
            counts[key] for key in zip(daily.category_id, daily.day)
        ]
        lookback_days = [
            date(2024, 12, 1) - timedelta(days=lag) for lag in range(1, 29)
        ]
        trailing_mean = daily.category_id.map(
            lambda category: np.mean([counts[category, day] for day in lookback_days])
        )
        assert (daily.actual - daily.forecast).abs().sum() <= 0.5 * (
            daily.actual - trailing_mean
        ).abs().sum()

    def test_no_leakage_from_rentals_after_cutoff(self, spark, awkward):
        tables = open_tables(spark, awkward)
        full_df, pre_cutoff_df, post_cutoff_df = (
            category_demand_forecast(
                spark, tables.replacing(rental=tables.read("rental").where(predicate))
            ).drop("actual")
            for predicate in (
                "true",
                "rental_date < '2024-12-01'",
                "rental_date >= '2024-12-01'",
            )
        )
        assert to_multiset(full_df) == to_multiset(pre_cutoff_df)
        assert {row.forecast for row in post_cutoff_df.collect()} == {0}


class TestCategories:
    def test_outperforms_majority_class_baseline(self, spark, large):
        query = """
            SELECT film_id, coalesce(release_year, 0) < 2020,
                coalesce(list(category_id) FILTER (category_id IS NOT NULL), [])
            FROM film LEFT JOIN (film_category JOIN category USING (category_id)) USING (film_id) GROUP BY ALL
        """
        films = run_duckdb(large, query).fetchall()
        train_counts = Counter(
            label for _, is_old, labels in films if is_old for label in labels
        )
        held_out = {
            film: labels for film, is_old, labels in films if not (is_old and labels)
        }
        predictions = collect_rows(film_category_prediction(spark, large))
        assert to_multiset(row[:2] for row in predictions) == to_multiset(
            (film, bool(labels)) for film, labels in held_out.items()
        )
        assert {category for *_, category in predictions} <= train_counts.keys()
        accuracy = np.mean(
            [
                category in held_out[film]
                for film, labelled, category in predictions
                if labelled
            ]
        )
        baseline = np.mean(
            [
                train_counts.most_common(1)[0][0] in labels
                for labels in held_out.values()
                if labels
            ]
        )
        assert accuracy >= baseline + 0.25

    @pytest.mark.parametrize(("year", "suggested"), [(1999, 7), (2021, None)])
    def test_handles_zero_or_one_training_film(self, spark, tmp_path, year, suggested):
        source = write_tables(
            tmp_path,
            film=records(
                "film_id release_year description", (1, year, None), (2, None, "words")
            ),
            category=records("category_id", (7,)),
            film_category=records("film_id category_id", (1, 7), (2, 99)),
        )
        assert (2, False, suggested) in collect_rows(
            film_category_prediction(spark, source)
        )

    def test_tokens_are_not_shuffled_per_film_and_category(
        self, spark, as_if_large, tmp_path
    ):
        # Synthetic descriptions: ten words common to all categories, plus one that identifies the category.
        rng = random.Random(4)
        films = range(6_000)
        num_categories = 60

        def make_description(film):
            return " ".join(
                [
                    *(f"word{i}" for i in rng.sample(range(30), 10)),
                    f"hint{film % num_categories}",
                ]
            )

        rows = (
            (film, 1999 if film < 3_000 else 2021, make_description(film))
            for film in films
        )
        source = write_tables(
            tmp_path,
            film=records("film_id release_year description", *rows),
            category=records("category_id", *zip(range(num_categories))),
            film_category=records(
                "film_id category_id",
                *((film, film % num_categories) for film in films),
            ),
        )
        with shuffle_sizes(spark) as sizes:
            predictions = to_multiset(film_category_prediction(spark, source))
        assert predictions == to_multiset(
            (film, True, film % num_categories) for film in films[3_000:]
        )
        assert sum(sizes) < 500 * len(films)


class TestRecommendations:
    def test_hit_rate_exceeds_popularity_baseline(self, spark, sample):
        query = """
            SELECT DISTINCT rental_date < '2024-10-01', customer_id, film_id
            FROM rental JOIN inventory USING (inventory_id) JOIN rental_customer USING (customer_id)
            WHERE account_type = 'personal' AND rental_date IS NOT NULL AND film_id IS NOT NULL
        """
        history = defaultdict(set)
        held_out = defaultdict(set)
        for is_history, customer, film in run_duckdb(sample, query).fetchall():
            (history if is_history else held_out)[customer].add(film)
        rows = collect_rows(film_recommendations(spark, sample))
        assert_valid_recommendations(rows, history, 10)
        popularity = Counter(film for films in history.values() for film in films)
        popular = sorted(popularity, key=lambda film: (-popularity[film], film))
        baseline = {
            customer: [film for film in popular if film not in seen][:10]
            for customer, seen in history.items()
        }
        hits = {customer for customer, _, film, _ in rows if film in held_out[customer]}
        assert len(hits) >= 1.3 * sum(
            not held_out[customer].isdisjoint(films)
            for customer, films in baseline.items()
        )

    @pytest.mark.parametrize("groups", [1, 6])
    def test_recommends_all_unseen_films_when_fewer_than_limit(self, spark, groups):
        history = {
            1: set(range(20)),
            2: set(range(18)),
            3: set(range(9)),
            4: {0},
            5: {19},
        }
        pairs = [
            (customer, film) for customer, films in history.items() for film in films
        ]
        result_df = recommend(
            spark.createDataFrame(pairs, "customer_id bigint, film_id bigint"),
            4,
            groups,
            passes=1,
        )
        assert_valid_recommendations(collect_rows(result_df), history, 4)

    def test_recommends_long_tail_films_to_niche_customers(self, spark):
        rng = random.Random(1)
        pairs = [
            (customer, film)
            for customer in range(400)
            for film in rng.sample(range(600), 60)
        ]
        pairs += [
            (1_000 + customer, 1_000 + film)
            for customer in range(12)
            for film in range(12)
            if customer != film
        ]
        popularity = Counter(film for _, film in pairs)
        assert min(popularity[film] for film in range(600)) > popularity[1_000]
        result_df = recommend(
            spark.createDataFrame(pairs, "customer_id bigint, film_id bigint"),
            1,
            passes=3,
        )
        assert (
            sum(
                customer == film >= 1_000
                for customer, _, film, _ in collect_rows(result_df)
            )
            >= 10
        )

    def test_rentals_are_not_shuffled_per_group_or_candidate(self, spark):
        rng = random.Random(2)
        pairs = [
            (customer, film)
            for customer in range(2_000)
            for film in rng.sample(range(200), 20)
        ]
        history_df = spark.createDataFrame(
            rng.sample(pairs, len(pairs)), "customer_id bigint, film_id bigint"
        )
        with shuffle_sizes(spark) as sizes:
            assert len(collect_rows(recommend(history_df, passes=1))) == 2_000 * 10
        assert sum(sizes) < 100 * len(pairs)

    def test_splitting_long_histories_across_tasks_preserves_results(
        self, spark, monkeypatch
    ):
        rng = random.Random(3)
        pairs = [
            (customer, film)
            for customer in range(60)
            for film in rng.sample(range(90), customer + 1)
        ]
        history_df = spark.createDataFrame(pairs, "customer_id bigint, film_id bigint")
        expected = to_multiset(recommend(history_df, 3, groups=8, passes=2))
        monkeypatch.setattr("reelbook.models.tastes.BLOCK_SIZE", 16)
        monkeypatch.setattr(recommendations, "_BROADCAST_PLACES", 12)
        assert (
            expected.total() == 60 * 3
            and to_multiset(recommend(history_df, 3, groups=8, passes=2)) == expected
        )


def test_person_matching_finds_injected_duplicates_without_false_positives(
    spark, tmp_path
):
    # All names, email addresses and phone numbers are synthetic; the misspellings are intentional.
    rng = random.Random(7)

    def random_name():
        return "".join(rng.choices(string.ascii_lowercase, k=8)).title()

    def make_account(customer_id, **overrides):
        contacts = {
            "email": f"{customer_id}@x.example",
            "phone": f"999 {customer_id:07d}",
        }
        return (
            {"first_name": random_name(), "last_name": random_name()}
            | contacts
            | overrides
            | {"customer_id": customer_id}
        )

    originals = [make_account(i) for i in range(300)]
    misspellings = [
        str.upper,
        lambda name: name[:3] + name[4:],
        lambda name: name + "é",
        lambda name: "X" + name[1:],
    ]
    duplicates = [
        make_account(
            1_000 + i,
            first_name=original["first_name"],
            last_name=misspellings[i % 4](original["last_name"]),
            **{field: original[field] for field in [[], ["email"], ["phone"]][i % 3]},
        )
        for i, original in enumerate(originals[:60])
    ]
    name_collisions = [
        make_account(2_000 + i, first_name="Ann", last_name="Lee") for i in range(200)
    ]
    placeholders = [make_account(3_000 + i, email="none@x.example") for i in range(200)]
    relative = make_account(
        4_000, last_name=originals[70]["last_name"], phone=originals[70]["phone"]
    )
    spouse = originals[71] | {"customer_id": 4_002, "first_name": random_name()}
    email_match = make_account(
        4_001, first_name="Anne", last_name="Lee", email=name_collisions[50]["email"]
    )
    source = write_tables(
        tmp_path,
        rental_customer=[
            *originals,
            *duplicates,
            *name_collisions,
            *placeholders,
            relative,
            spouse,
            email_match,
        ],
        actor=[{**originals[80], "actor_id": 1}, {"actor_id": 2}],
        staff=[
            {"staff_id": 1, "first_name": "Ann", "last_name": "Lee"},
            {"staff_id": 2},
        ],
    )
    matches_df = fuzzy_person_matching(spark, source).select(
        "role", "person_id", "match_role", "match_id"
    )
    injected_pairs = [("customer", 1_000 + i, "customer", i) for i in range(60)]
    assert to_multiset(matches_df) == to_multiset(
        [
            *injected_pairs,
            ("customer", 4_001, "customer", 2_050),
            ("customer", 80, "actor", 1),
        ]
    )


@pytest.mark.parametrize("phones", [50, 2], ids=["households", "switchboards"])
def test_person_matching_finds_duplicates_with_two_typos_and_shared_phone(
    spark, tmp_path, phones
):
    # All names, email addresses and phone numbers are synthetic; the misspellings are intentional.
    rng = random.Random(phones)
    ids = iter(rng.sample(range(10**6), 2_000))
    accounts = []
    injected_pairs = set()

    def random_name():
        return "".join(rng.choices(string.ascii_lowercase[:20], k=7))

    def add_account(first, last, **contact):
        accounts.append(
            {
                "customer_id": next(ids),
                "first_name": first,
                "last_name": last,
                **contact,
            }
        )
        return accounts[-1]["customer_id"]

    for i in range(50):
        first, last, phone = random_name(), random_name(), f"999 {i % phones:07d}"
        pair = add_account(first, last, phone=phone), add_account(
            f"x{first[1:]}", f"{last[:3]}z{last[3:]}", phone=phone
        )
        injected_pairs.add((max(pair), min(pair)))
        for _ in range(2):
            add_account(random_name(), last, phone=phone)
    for i in range(1_300):
        add_account(
            random_name(),
            random_name(),
            email="none@x.example" if i < 500 else f"{i}@x.example",
        )
    matches_df = fuzzy_person_matching(
        spark, write_tables(tmp_path, rental_customer=accounts), min_probability=0
    )
    scored = {(row.person_id, row.match_id): row for row in matches_df.collect()}
    assert {
        pair for pair, row in scored.items() if row.name_edits == 2
    } == injected_pairs
    assert len(scored) < len(accounts)
    if phones == 50:
        assert {
            pair for pair, row in scored.items() if row.probability >= 0.5
        } == injected_pairs


def test_person_matching_does_not_broadcast_name_variants(spark, tmp_path, monkeypatch):
    # The names are synthetic. Any two are within two edits, so they share many variants.
    accounts = [
        {
            "customer_id": i,
            "first_name": f"{first_initial}ristobel",
            "last_name": f"{last_initial}uckleworth",
        }
        for i, (first_initial, last_initial) in enumerate(product("bcdfghjk", repeat=2))
    ]
    broadcasts = []

    def stage_spy(df):
        broadcasts.extend(broadcast_plans(df))
        return stage(df)

    monkeypatch.setattr(person_matching, "stage", stage_spy)
    matches_df = fuzzy_person_matching(
        spark, write_tables(tmp_path, rental_customer=accounts), min_probability=0
    )
    assert to_multiset(matches_df.select("match_id", "person_id")) == to_multiset(
        combinations(range(len(accounts)), 2)
    )
    assert broadcasts and not [
        plan for plan in broadcasts if "explode(sequence" in plan
    ]
