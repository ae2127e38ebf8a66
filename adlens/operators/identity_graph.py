"""Identity graph: device identifiers linked by co-occurrence in an event.

Connected components are found with the alternating large-star / small-star
algorithm (Kiveris et al., "Connected Components in MapReduce and Beyond",
SoCC 2014), which converges in O(log^2 n) rounds whatever the graph's
diameter. Every round is a few joins and aggregations over the edge table;
the edge table is checkpointed to the session's checkpoint folder each
round, so lineage stays short and a lost executor only costs the current
round. Hot identifiers (placeholder device IDs) are handled by map-side
partial aggregation and adaptive skew-join splitting; they get no special
treatment in the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.arrays import explode_rows
from adlens.functions.identity import device_ids, has_device_id
from adlens.session import checkpointed


def event_links(log: DataFrame) -> DataFrame:
    """Each identifier of an event with the event's smallest one, itself included: distinct (identifier, low)."""
    events = log.where(has_device_id()).select(device_ids().alias("ids"))
    return explode_rows(events.withColumn("low", F.array_min("ids")), F.col("ids"), "identifier", "low").distinct()


# Pieces that the neighbours of every node are dealt into before they meet the
# node's minimum, so that one node's edges never land in a single task.
SALTS = 16


def _lowest_by_salt(salted: DataFrame, node: str, neighbour: str) -> DataFrame:
    """Each node's smallest neighbour as `low`, once for every salt that the node's rows have."""
    low = salted.groupBy(node).agg(F.min(neighbour).alias("low"), F.bit_or(F.expr("shiftleft(1, salt)")).alias("_salts"))
    used = F.filter(F.array(*[F.lit(i) for i in range(SALTS)]), lambda i: F.getbit("_salts", i) == 1)
    return explode_rows(low, used, "salt", node, "low")


def _with_lowest(pairs: DataFrame, node: str, neighbour: str) -> DataFrame:
    """`pairs` with the smallest neighbour of each row's node as `low`, joined by node and salt."""
    salted = pairs.withColumn("salt", F.pmod(F.xxhash64(neighbour), F.lit(SALTS)).cast("int"))
    return salted.join(_lowest_by_salt(salted, node, neighbour), [node, "salt"])


def _large_star(edges: DataFrame) -> DataFrame:
    """Each node links its larger neighbours to the smallest node of its
    neighbourhood (itself included)."""
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return (_with_lowest(both, "src", "dst").where(F.col("dst") > F.col("src"))
            .select(F.col("dst").alias("src"), F.least("low", "src").alias("dst")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Each node links itself and its smaller neighbours to the smallest of them."""
    linked = _with_lowest(edges, "src", "dst")
    return (linked.select(F.explode(F.array(F.struct(F.col("dst").alias("src"), F.col("low").alias("dst")),
                                            F.struct(F.col("src"), F.col("low").alias("dst")))).alias("e"))
            .select("e.src", "e.dst").where(F.col("src") != F.col("dst")).distinct())


def connected_components(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """(node, component) for every node that has an edge; the component is
    the smallest node of its connected group.

    Nodes can be of any ordered type. `max_rounds` only guards against an
    endless loop: the algorithm needs far fewer rounds, and reaching the
    limit raises an error rather than returning unfinished groups.
    """
    oriented = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    current = checkpointed(oriented.where(F.col("src") != F.col("dst")).distinct())
    for _ in range(max_rounds):
        current = checkpointed(_small_star(_large_star(current)))
        # Converged when the edges form stars: every node has at most one
        # outgoing edge, and no node has both outgoing and incoming edges.
        # One aggregation by node checks both.
        ends = current.select(F.col("src").alias("node"), F.col("dst").alias("out")).unionByName(
            current.select(F.col("dst").alias("node"), F.lit(None).alias("out")))
        per_node = ends.groupBy("node").agg(F.min("out").alias("first"), F.max("out").alias("last"),
                                            F.bool_or(F.col("out").isNull()).alias("inc"))
        if per_node.where((F.col("first") != F.col("last")) | (F.col("first").isNotNull() & F.col("inc"))).isEmpty():
            break
    else:
        raise RuntimeError(f"identity graph did not converge in {max_rounds} rounds")
    roots = current.select(F.col("dst").alias("node")).distinct()
    members = current.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    return members.unionByName(roots.withColumn("component", F.col("node")))


def identity_components(log: DataFrame) -> DataFrame:
    """(identifier, component) for every prefixed identifier in the log.

    Identifiers are numbered in their own order, so that the rounds move
    short numbers instead of texts and a group's smallest number stands for
    its smallest identifier.
    """
    links = checkpointed(event_links(log))
    numbers = checkpointed(links.select("identifier").distinct().orderBy("identifier")
                           .withColumn("number", F.monotonically_increasing_id()))
    lows = numbers.select(F.col("identifier").alias("low"), F.col("number").alias("dst"))
    edges = (links.where(F.col("identifier") != F.col("low")).join(numbers, "identifier")
             .select(F.col("number").alias("src"), "low").join(lows, "low").select("src", "dst"))
    groups = connected_components(edges).withColumnRenamed("node", "number")
    names = numbers.select(F.col("number").alias("component"), F.col("identifier").alias("_name"))
    named = groups.where(F.col("number") != F.col("component")).join(names, "component").select("number", "_name")
    return numbers.join(named, "number", "left").select(
        "identifier", F.coalesce("_name", "identifier").alias("component"))
