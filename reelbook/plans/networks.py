"""Graph analytics on linked accounts, co-starring actors and customer-film rentals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbook.functions.text import normalise_email, normalise_phone
from reelbook.operators.bipartite import shortest_distances, page_rank
from reelbook.operators.components import connected_components
from reelbook.operators.joins import lookup
from reelbook.plans import chains
from reelbook.scratch import stage
from reelbook.sources.tables import Source, open_tables


def duplicate_customer_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster accounts that share an email or phone number, directly or transitively.

    Each account is labelled with its cluster's lowest `customer_id` and the cluster size.
    """
    accounts = open_tables(spark, source).read(
        "rental_customer", "customer_id", "email", "phone"
    )
    contact = F.explode(F.array(normalise_email("email"), normalise_phone("phone")))
    contacts = stage(accounts.select("customer_id", contact.alias("contact")).dropna())
    # Linking each account to the lowest ID per contact yields the same components as linking all pairs.
    min_ids = contacts.groupBy("contact").agg(F.min("customer_id").alias("first"))
    edges = (
        lookup(contacts, min_ids)
        .filter(F.col("customer_id") != F.col("first"))
        .select("customer_id", "first")
    )
    members = connected_components(edges.distinct()).toDF("customer_id", "cluster_id")
    sizes = members.groupBy("cluster_id").agg((F.count("*") + 1).alias("cluster_size"))
    clustered = lookup(members, sizes).unionByName(
        sizes.withColumn("customer_id", F.col("cluster_id"))
    )
    return accounts.join(clustered, "customer_id", "left").select(
        "customer_id",
        F.coalesce("cluster_id", "customer_id").alias("cluster_id"),
        F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
    )


def actor_degrees_of_separation(spark: SparkSession, source: Source) -> DataFrame:
    """Return each actor's shortest co-star distance from the actor with the most films, or null if unreachable."""
    tables = open_tables(spark, source)
    actors = tables.read("actor", "actor_id")
    edges = stage(lookup(tables.read("film_actor", "actor_id", "film_id"), actors))
    start_actor = (
        edges.groupBy("actor_id")
        .count()
        .orderBy(F.desc("count"), "actor_id")
        .limit(1)
        .select("actor_id")
    )
    return actors.join(shortest_distances(edges, start_actor), "actor_id", "left")


def film_centrality(
    spark: SparkSession, source: Source, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Return each rented film's distinct customer count and its PageRank in the customer-film graph.

    Unlike a rental count, PageRank gives little weight to an account that rents everything.
    """
    tables = open_tables(spark, source)
    film_rentals = lookup(
        tables.read("rental", "customer_id", "inventory_id"), chains.copy_films(tables)
    )
    edges = film_rentals.select("customer_id", "film_id").dropna().distinct()
    return page_rank(edges, "film_id", iterations, damping).withColumnRenamed(
        "edges", "customers"
    )
