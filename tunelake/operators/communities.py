"""Communities of nodes that appear in groups together, found by raising modularity (Blondel et al. 2008).

Each two members of a group are tied. Small groups tie about equally strongly, and the ties of a large one are so
weak that it gives no member a total weight above 1. Ties are never listed: all that is needed is how many members
of each community a group has.

Every node starts as a community of its own. Nodes move to the community that suits them best, then communities
become nodes and move as a whole, and so on. Quick passes, which look at each group's strongest communities, do most
of this. Exact passes then weigh all ties, until no move of a node or of a community gains anything. All state lies
in DataFrames.

Memberships far outnumber nodes, so they are stored once, in buckets by group. A pass brings the labels to them and
shuffles only sums per node and community.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from tunelake import workspace
from tunelake.functions.events import present
from tunelake.operators.combine import fits_broadcast
from tunelake.operators.ranking import first_per_group, top_per_group

# A group in which a member meets this many others ties half as strongly as the smallest.
_SMALL_GROUP = 16
# The sum of a member's ties in one group.
_STRENGTH = f"(1 - {_SMALL_GROUP} * tie)"
# In a quick pass, a group invites its members to this many of its communities: the strongest, and others by turns.
_INVITATIONS = 16
# Once a quick pass adds less modularity than this, moving whole communities gets further than moving their nodes.
_WORTH_ANOTHER_PASS = 0.02
_ROUNDING = 1e-9
# A bucket of memberships should be worth a task, and be sorted and summed in that task's memory.
_MIN_BUCKET_ROWS = 10_000
_MAX_BUCKET_ROWS = 1_000_000


@dataclass(frozen=True)
class Communities:
    """``rows`` has each ``node``, a label ``community``, and ``loyalty``, the share of its ties that stay inside."""

    rows: DataFrame
    modularity: float


class _Graph:
    """The ``members`` of all groups of two or more. Nodes are numbered in the order of their ``names``."""

    def __init__(self, memberships: DataFrame, scratch: workspace.Scratch) -> None:
        memberships = workspace.materialize(
            memberships.filter(present("group")).selectExpr("group", "node AS name")
        )
        in_order = (
            memberships.select("name")
            .filter(present("name"))
            .distinct()
            .orderBy("name")
        )
        self.names = workspace.materialize(
            in_order.withColumn("node", monotonically_increasing_id())
        )
        self._few_nodes = fits_broadcast(self.names.select("node"))
        rows = memberships.count()
        cores = memberships.sparkSession.sparkContext.defaultParallelism
        self._scratch = scratch
        self._buckets = min(
            1 + rows // _MIN_BUCKET_ROWS,
            cores * (1 + rows // (cores * _MAX_BUCKET_ROWS)),
        )
        self.members = self.by_group(
            memberships.join(self.names, "name", "left")
            .repartition(self._buckets, "group")
            .withColumn("size", F.count("*").over(Window.partitionBy("group")))
            .filter("size > 1")
            .selectExpr(
                "group",
                f"1 / (size - 1 + {_SMALL_GROUP}) AS tie",
                "node",
                "1L AS amount",
            )
        )

    def by_group(self, members: DataFrame) -> DataFrame:
        """Store members so that every pass finds those of a group together."""
        return self._scratch.bucketed(members, "group", self._buckets)

    def joined(
        self, rows: DataFrame, per_node: DataFrame, on: str = "node"
    ) -> DataFrame:
        """Join a few numbers per node to ``rows``. These stay where they are, unless the nodes are too many to send."""
        return rows.join(broadcast(per_node) if self._few_nodes else per_node, on)

    def with_lot(self, rows: DataFrame, node: str, turn: int) -> DataFrame:
        """Add the ``lot`` that the column ``node`` draws in this turn. It follows from the name, not the number."""
        lots = self.names.select(
            col("node").alias(node), xxhash64("name", lit(turn)).alias("lot")
        )
        return self.joined(rows, lots, node)


class _Division:
    """One way to divide nodes into communities. A node stands for ``amount`` members of a group."""

    def __init__(self, graph: _Graph, members: DataFrame, labels: DataFrame) -> None:
        self.graph = graph
        self.members = members
        self.labels = labels
        self.placed = graph.joined(members, labels.select("node", "label"))
        self.counts = self.placed.groupBy("group", "tie", "label").agg(
            F.sum("amount").alias("count")
        )
        inside = F.sum(col("tie") * col("count") * (col("count") - 1)).alias("inside")
        volumes = self.counts.groupBy("label").agg(
            expr(f"sum({_STRENGTH} * count) AS volume"), inside
        )
        totals = Observation()
        sums = {
            "all": col("volume"),
            "inside": col("inside"),
            "squares": F.pow("volume", 2),
        }
        self.volumes = workspace.materialize(
            volumes.observe(totals, *(F.sum(v).alias(k) for k, v in sums.items()))
        )
        self.total, inside, squares = (totals.get.get(name) or 0 for name in sums)
        self.modularity = (
            inside / self.total - squares / self.total**2 if self.total else 0.0
        )

    def own_ties(self) -> DataFrame:
        """Each membership with its ``weight`` towards the rest of its own community."""
        weight = col("tie") * col("amount") * (col("count") - col("amount"))
        count = F.sum("amount").over(Window.partitionBy("group", "label"))
        return self.placed.withColumn("count", count).withColumn("weight", weight)

    def best_moves(self, turn: int, exact: bool) -> DataFrame:
        """Each ``node`` with its ``own`` community, the ``label`` that suits it best and the ``gain`` of moving."""
        invitations = self.counts
        if not exact:
            drawn = self.graph.with_lot(self.counts, "label", turn)
            invitations = top_per_group(
                drawn, ["group"], [desc("count"), "lot"], _INVITATIONS
            )
        elsewhere = (
            self.placed.withColumnRenamed("label", "own")
            .join(invitations.select("group", "label", "count").hint("merge"), "group")
            .filter(col("label") != col("own"))
            .selectExpr("node", "label", "tie * amount * count AS weight")
        )
        at_home = self.own_ties().select("node", "label", "weight")
        weights = (
            elsewhere.union(at_home)
            .groupBy("node", "label")
            .agg(F.sum("weight").alias("weight"))
        )
        offers = self.graph.joined(
            weights, self.labels.selectExpr("node", "label AS own", "degree")
        )
        is_home = col("label") == col("own")
        by_chance = (
            col("degree")
            / self.total
            * (col("volume") - when(is_home, col("degree")).otherwise(0))
        )
        surplus = (
            col("weight")
            - by_chance
            + when(is_home, _ROUNDING * col("degree")).otherwise(0)
        )
        return workspace.materialize(
            self.graph.joined(offers, self.volumes, "label")
            .groupBy("node", "own", "degree")
            .agg(
                F.max(struct(F.round(surplus, 12).alias("surplus"), "label")).alias(
                    "best"
                ),
                F.max(when(is_home, surplus)).alias("at_home"),
            )
            .selectExpr(
                "node", "own", "best.label", "degree", "best.surplus - at_home AS gain"
            )
        )

    def after(self, moves: DataFrame, turn: int) -> _Division:
        """The division after the moves, which always has a higher modularity.

        Nodes move at once, but a different quarter waits each turn so that two neighbours don't swap for ever. If
        moves still spoil each other, only the best one at each community is made; then their gains add up exactly.
        """
        waits = pmod("lot", lit(4)) == 0
        label = when(waits, col("own")).otherwise(col("label"))
        drawn = self.graph.with_lot(moves, "node", turn)
        bold = _Division(
            self.graph,
            self.members,
            drawn.select("node", label.alias("label"), "degree"),
        )
        if bold.modularity > self.modularity + _ROUNDING:
            return bold
        ends = moves.filter("label <> own").withColumn(
            "end", explode(array("own", "label"))
        )
        unrivalled = (
            first_per_group(ends, ["end"], [desc("gain"), "node"])
            .groupBy("node")
            .count()
        )
        careful = moves.join(unrivalled, "node", "left")
        labels = workspace.materialize(
            careful.selectExpr("node", "if(count = 2, label, own) AS label", "degree")
        )
        return _Division(self.graph, self.members, labels)

    def merged(self) -> _Division:
        """The same division, with every community as a single node."""
        members = self.counts.selectExpr(
            "group", "tie", "label AS node", "count AS amount"
        )
        labels = self.volumes.selectExpr("label AS node", "label", "volume AS degree")
        return _Division(self.graph, self.graph.by_group(members), labels)


@workspace.tidy
def find_communities(memberships: DataFrame) -> Communities:
    """The communities of the nodes that share a group with another, from distinct ``(group, node)`` rows."""
    with workspace.Scratch(memberships.sparkSession) as scratch:
        return _communities_of(_Graph(memberships, scratch))


def _communities_of(graph: _Graph) -> Communities:
    degrees = graph.members.groupBy("node").agg(
        expr(f"round(sum({_STRENGTH}), 12) AS degree")
    )
    nodes = workspace.materialize(degrees.selectExpr("node", "node AS label", "degree"))

    division, turn, moved = _improved(_Division(graph, graph.members, nodes), 0)
    while moved:
        nodes = _carried_along(nodes, division)
        division, turn, moved = _improved(division.merged(), turn)
    while True:
        # Single nodes may have been carried along into a community that doesn't suit them.
        division, turn, _ = _improved(
            _Division(graph, graph.members, nodes), turn, exact=True
        )
        merged, turn, moved = _improved(division.merged(), turn, exact=True)
        if not moved:
            break
        nodes = _carried_along(division.labels, merged)

    inside = division.own_ties().groupBy("node").agg(F.sum("weight").alias("inside"))
    rows = (
        inside.join(division.labels, "node")
        .join(graph.names, "node")
        .join(graph.names.selectExpr("node AS label", "name AS community"), "label")
        .selectExpr("name AS node", "community", "round(inside / degree, 9) AS loyalty")
    )
    return Communities(workspace.materialize(rows), division.modularity)


def _carried_along(nodes: DataFrame, merged: _Division) -> DataFrame:
    """The nodes, each with the label that ``merged`` gives to its community."""
    renamed = merged.labels.selectExpr("node AS label", "label AS renamed")
    return workspace.materialize(
        nodes.join(renamed, "label").selectExpr("node", "renamed AS label", "degree")
    )


def _improved(
    division: _Division, turn: int, exact: bool = False
) -> tuple[_Division, int, bool]:
    """Move nodes while that pays well or, if ``exact``, until no move gains.

    Returns the division, the next turn, and whether any node moved.
    """
    start = division
    while (
        not (moves := division.best_moves(turn := turn + 1, exact))
        .filter("label <> own")
        .isEmpty()
    ):
        before = division
        division = division.after(moves, turn)
        if not exact and division.modularity - before.modularity < _WORTH_ANOTHER_PASS:
            break
    return division, turn, division is not start
