"""Connected components, and customer identity linking built on them.

Components are found by alternating two star operations on the edge list:
every node's larger neighbours are hooked to its least neighbour, then its
smaller ones are. The edge list shrinks towards one star per component, whose
centre is the component's least node, in about log(nodes) rounds. A round is
made of grouped minima (combined map-side) and joins against them, so a node
with very many edges is never gathered in one task; adaptive execution splits
the rows of such a node in the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from checkup_analytics.session import work_root


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of edges (two columns of one type).

    The component is its least node. Edges may repeat, point either way or
    be loops; rows with a NULL end are ignored. The rounds end when the edge
    list no longer changes: labels only fall, so it always ends.
    """
    work_root(edges.sparkSession)  # ensures a checkpoint folder is set
    a, b = edges.columns
    pairs = edges.select(F.col(a).alias("u"), F.col(b).alias("v")).filter(F.col("u").isNotNull() & F.col("v").isNotNull()).distinct().checkpoint()
    loops = pairs.filter(F.col("u") == F.col("v"))
    stars, before = pairs.filter(F.col("u") != F.col("v")), None
    while (state := _state(stars)) != before:
        stars, before = _small_star(_large_star(stars)).checkpoint(), state
    leaves = stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
    centres = stars.select(F.col("v").alias("node"), F.col("v").alias("component"))
    alone = loops.select(F.col("u").alias("node"), F.col("u").alias("component"))
    return leaves.union(centres).union(alone).groupBy("node").agg(F.min("component").alias("component"))


def _state(stars: DataFrame) -> tuple:
    """A digest of an edge list without repeats."""
    return tuple(stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.filter(F.col("v") > F.col("u")).join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = down.groupBy("u").agg(F.min("v").alias("m"))
    hooked = down.join(least, "u").filter(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return hooked.union(least.select("u", F.col("m").alias("v"))).distinct()


def card_links(bookings: DataFrame) -> DataFrame:
    """Distinct (cid, card) pairs with a non-NULL, non-empty card."""
    card = F.col("bz_sfzhm")
    return bookings.filter(card.isNotNull() & (card != "")).select("cid", card.alias("card")).distinct()


def connected_customers(bookings: DataFrame) -> DataFrame:
    """One row per cid: person_id (least cid of its component) and component_size.

    Customers who share an id card are linked through the least customer id
    on that card, so a card shared by many adds one link for each of them.
    """
    cards = card_links(bookings)
    first = cards.groupBy("card").agg(F.min("cid").alias("first_cid"))
    linked = connected_components(cards.join(first, "card").select("cid", "first_cid"))
    people = (
        bookings.select("cid").distinct()
        .join(linked, F.col("cid") == F.col("node"), "left")
        .select("cid", F.coalesce("component", "cid").alias("person_id"))
    )
    sizes = people.groupBy("person_id").agg(F.count(F.lit(1)).alias("component_size"))
    return people.join(sizes, "person_id").select("cid", "person_id", "component_size")
