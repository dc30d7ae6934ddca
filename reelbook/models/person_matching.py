"""Probabilistic record linkage across customers, actors and staff.

Records that share a low-frequency email or phone are compared pairwise. Other records are compared if
their names are within edit distance two, both globally and within each block of records sharing a
high-frequency email or phone. Names are deduplicated within each block first, so the cost stays linear
even for a very common name or a placeholder address.

Candidate pairs are scored following Fellegi and Sunter, "A Theory for Record Linkage" (1969), using the
likelihood of their field agreements under three hypotheses: same person, same household and unrelated.
Unrelated records agree in proportion to a value's frequency, so rare values are stronger evidence.
"""

import unicodedata
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbook.functions.columns import with_pushdown_barrier
from reelbook.functions.text import normalise_email, full_name, normalise_phone
from reelbook.operators.joins import lookup
from reelbook.operators.sizing import estimate_partitions
from reelbook.scratch import stage
from reelbook.sources.tables import Source, Tables, open_tables

MAX_EDIT_DISTANCE = 2
# Above this count, records sharing an email or phone are matched by name rather than treated as a household.
MAX_HOUSEHOLD_RECORDS = 16
# Names within two edits have prefixes that share a deletion variant, so truncating to this length loses no matches.
_BLOCKING_KEY_LENGTH = 24
_VARIANTS_PER_TASK = 2_000_000


class RelationPriors(NamedTuple):
    """Assumed probabilities for a pair of records with a given relationship."""

    # Fraction of records that have a related record of this type.
    share: float
    # Probability that the name edit distance is 0, 1, 2 or greater than 2.
    name_edits: tuple[float, float, float, float]
    # Probability that a contact field matches, applied separately to email and phone.
    same_contact: float


SAME_PERSON = RelationPriors(
    share=0.1, name_edits=(0.80, 0.14, 0.04, 0.02), same_contact=0.5
)
SAME_HOUSEHOLD = RelationPriors(
    share=0.1, name_edits=(0.005, 0.005, 0.01, 0.98), same_contact=0.3
)
# Approximate number of unrelated people at name edit distance 0, 1 and 2 for each exact name match.
SIMILAR_NAME_WEIGHTS = (1, 2, 20)
# Probability that an unrelated person has an otherwise private email or phone, due to a typo or reassigned number.
RANDOM_CONTACT_MATCH_PROB = 0.001

# Translation table from accented uppercase Latin letters to their unaccented equivalents.
_UPPERCASE_LETTERS = filter(str.isupper, map(chr, range(0xC0, 0x180)))
_ACCENTED_LETTERS = "".join(
    letter
    for letter in _UPPERCASE_LETTERS
    if not unicodedata.is_normalized("NFD", letter)
)
_UNACCENTED_LETTERS = "".join(
    unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED_LETTERS
)
_CONTACT_FIELDS = ("email", "phone")
_COMPARISON_FIELDS = ("first", "last", "spelling", *_CONTACT_FIELDS)


def fuzzy_person_matching(
    spark: SparkSession, source: Source, min_probability: float = 0.5
) -> DataFrame:
    """Return record pairs likely to be the same person, with their field comparisons and match `probability`.

    `role` and `person_id` identify a record; `match_role` and `match_id` identify its match, which sorts
    before it. Not every pair of a person's records is returned, but the pairs connect them transitively.
    `name_edits` ignores case, accents and punctuation, and is null when the edit distance exceeds two.
    """
    people = stage(
        _with_frequencies(stage(_build_person_records(open_tables(spark, source))))
    )
    record = F.struct(
        "role",
        "id",
        "name",
        *_COMPARISON_FIELDS,
        *(f"{field}_count" for field in _COMPARISON_FIELDS),
    )
    details = people.select("person", record)
    pairs = lookup(
        stage(_generate_candidate_pairs(people)),
        details.toDF("person", "one"),
        details.toDF("match", "other"),
    )
    comparisons = (
        pairs.select(
            F.greatest("one", "other").alias("a"), F.least("one", "other").alias("b")
        )
        .withColumn(
            "name_edits",
            with_pushdown_barrier(
                F.levenshtein("a.spelling", "b.spelling", MAX_EDIT_DISTANCE)
            ),
        )
        .withColumn("name_edits", F.nullif("name_edits", F.lit(-1)))
        .withColumns(
            {
                f"same_{field}": F.col(f"a.{field}") == F.col(f"b.{field}")
                for field in _CONTACT_FIELDS
            }
        )
    )
    scored_pairs = comparisons.select(
        "a.role",
        F.col("a.id").alias("person_id"),
        "a.name",
        F.col("b.role").alias("match_role"),
        F.col("b.id").alias("match_id"),
        F.col("b.name").alias("match_name"),
        "name_edits",
        "same_email",
        "same_phone",
        with_pushdown_barrier(_match_probability(people.count())).alias("probability"),
    )
    return scored_pairs.filter(F.col("probability") >= min_probability)


def _build_person_records(tables: Tables) -> DataFrame:
    name_cols = ("first_name", "last_name")
    dfs_by_role = {
        "actor": tables.read("actor", "actor_id", *name_cols),
        "customer": tables.read(
            "rental_customer", "customer_id", *name_cols, "email", "phone"
        ),
        "staff": tables.read("staff", "staff_id", *name_cols),
    }
    people = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        (
            df.withColumnRenamed(f"{role}_id", "id").withColumn("role", F.lit(role))
            for role, df in dfs_by_role.items()
        ),
    )
    return people.select(
        "role",
        "id",
        F.xxhash64("role", "id").alias("person"),
        full_name().alias("name"),
        _normalise_letters("first_name").alias("first"),
        _normalise_letters("last_name").alias("last"),
        normalise_email("email").alias("email"),
        normalise_phone("phone").alias("phone"),
    ).withColumn("spelling", F.concat("first", F.lit(" "), "last"))


def _normalise_letters(name: str) -> Column:
    return F.nullif(
        F.regexp_replace(
            F.translate(F.upper(name), _ACCENTED_LETTERS, _UNACCENTED_LETTERS),
            r"\P{L}",
            "",
        ),
        F.lit(""),
    )


def _with_frequencies(people: DataFrame) -> DataFrame:
    """Add a `<field>_count` column per comparison field with the number of records sharing that value."""
    counts = (
        people.groupBy(field).agg(F.count("*").alias(f"{field}_count"))
        for field in _COMPARISON_FIELDS
    )
    return lookup(people, *counts, how="left")


def _generate_candidate_pairs(people: DataFrame) -> DataFrame:
    """Return the deduplicated (`person`, `match`) candidate pairs to score."""
    pairs = _find_household_pairs(people).union(_find_similar_name_pairs(people))
    ordered = pairs.select(
        F.greatest("person", "match").alias("person"),
        F.least("person", "match").alias("match"),
    )
    return ordered.filter(F.col("person") != F.col("match")).distinct()


def _find_household_pairs(people: DataFrame) -> DataFrame:
    contacts = (
        F.when(F.col(f"{field}_count").between(2, MAX_HOUSEHOLD_RECORDS), F.col(field))
        for field in _CONTACT_FIELDS
    )
    members = people.select(
        "person", F.explode(F.array(*contacts)).alias("contact")
    ).dropna()
    return (
        members.hint("merge")
        .join(members.toDF("match", "contact"), "contact")
        .drop("contact")
    )


def _find_similar_name_pairs(people: DataFrame) -> DataFrame:
    """Find exact and fuzzy name matches per blocking scope: global, high-frequency email, phone, or both.

    Records with the same name in a scope link to their minimum ID; the min and max represent them in fuzzy matches.
    """
    email, phone = (
        F.when(F.col(f"{field}_count") > MAX_HOUSEHOLD_RECORDS, F.col(field))
        for field in _CONTACT_FIELDS
    )
    scopes = F.array_compact(
        F.array(F.lit(""), email, phone, F.concat(email, F.lit(" "), phone))
    )
    members = people.filter(F.isnotnull("spelling")).withColumn(
        "scope", F.explode(scopes)
    )
    members = members.select("person", F.struct("scope", "spelling").alias("name"))
    names = stage(
        members.groupBy("name").agg(
            F.array(F.min("person"), F.max("person")).alias("ends")
        )
    )
    exact_pairs = lookup(
        members, names.select("name", F.get("ends", 0).alias("match"))
    ).select("person", "match")
    fuzzy_pairs = (
        lookup(
            stage(_join_on_deletion_variants(names)),
            names.select(F.xxhash64("name").alias("one"), "name", "ends"),
            names.select(F.xxhash64("name"), "name", "ends").toDF(
                "other", "other_name", "other_ends"
            ),
        )
        .filter(
            F.levenshtein("name.spelling", "other_name.spelling", MAX_EDIT_DISTANCE)
            >= 0
        )
        .select(F.explode("ends").alias("person"), "other_ends")
        .select("person", F.explode("other_ends").alias("match"))
    )
    return exact_pairs.union(fuzzy_pairs)


def _join_on_deletion_variants(names: DataFrame) -> DataFrame:
    """Return hashes (`one`, `other`) of same-scope names whose prefixes match after up to two deletions each.

    This covers all pairs within edit distance two. The number of distinct names that can share a
    variant is bounded by the alphabet size rather than the record count.
    """
    prefix = F.substring("name.spelling", 1, _BLOCKING_KEY_LENGTH)
    prefixes = names.select(
        F.xxhash64("name").alias("one"), "name.scope", prefix.alias("start")
    )
    # Deleting at a position past the end of the string is a no-op.
    past_end_pos = F.length("start") + 1
    num_partitions = estimate_partitions(
        prefixes, past_end_pos * (past_end_pos + 1) / 2, _VARIANTS_PER_TASK
    )
    blocking_keys = (
        prefixes.repartition(num_partitions, "one")
        .withColumn("first", F.explode(F.sequence(F.lit(1), past_end_pos)))
        .withColumn("shorter", _delete_char_at("start", "first"))
        .withColumn("second", F.explode(F.sequence("first", F.length("shorter") + 1)))
        .select(
            "one",
            F.xxhash64("scope", _delete_char_at("shorter", "second")).alias("key"),
        )
        .repartition(num_partitions, "key")
    )
    # Force a sort-merge join. Spark's size estimate ignores the 100+ variants per name, so it would broadcast them.
    pairs = blocking_keys.hint("merge").join(
        blocking_keys.withColumnRenamed("one", "other"), "key"
    )
    return pairs.filter(F.col("one") < F.col("other")).select("one", "other").distinct()


def _delete_char_at(text: str, place: str) -> Column:
    return F.overlay(text, F.lit(""), place, F.lit(1))


def _match_probability(num_records: int) -> Column:
    """Return the posterior probability that records `a` and `b` refer to the same person."""
    same_person_score, same_household_score = (
        _likelihood(relation.name_edits, relation.same_contact, relation.same_contact)
        * relation.share
        / num_records
        for relation in (SAME_PERSON, SAME_HOUSEHOLD)
    )
    # Unrelated people with this name: the count expected from first and last name frequencies, plus the observed count.
    name_collisions = (_excess_frequency("first") + 1) / num_records * (
        _excess_frequency("last") + 1
    ) + _excess_frequency("spelling")
    unrelated_score = _likelihood(
        [
            *(
                F.least(weight * name_collisions / num_records, F.lit(1.0))
                for weight in SIMILAR_NAME_WEIGHTS
            ),
            1.0,
        ],
        *(
            (_excess_frequency(field) + RANDOM_CONTACT_MATCH_PROB) / num_records
            for field in _CONTACT_FIELDS
        ),
    )
    return same_person_score / (
        same_person_score + same_household_score + unrelated_score
    )


def _likelihood(
    name_edits: Sequence[Column | float],
    email_prob: Column | float,
    phone_prob: Column | float,
) -> Column:
    """Return a pair's likelihood given the per-field agreement probabilities. Null fields are ignored."""
    has_names = F.col("a.spelling").isNotNull() & F.col("b.spelling").isNotNull()
    name_prob = F.get(
        F.array(*map(F.lit, name_edits)),
        F.coalesce("name_edits", F.lit(MAX_EDIT_DISTANCE + 1)),
    )
    likelihood = F.when(has_names, name_prob).otherwise(1.0)
    for is_match, match_prob in (
        (F.col("same_email"), email_prob),
        (F.col("same_phone"), phone_prob),
    ):
        likelihood *= (
            F.when(is_match, match_prob).when(~is_match, 1 - match_prob).otherwise(1.0)
        )
    return likelihood


def _excess_frequency(field: str) -> Column:
    """Return the higher of the pair's value counts for `field`, minus two for the pair itself, floored at zero."""
    return F.greatest(f"a.{field}_count", f"b.{field}_count", F.lit(2)) - 2
