"""Graph traversals over links between units, loans and parties.

The number of iterations is logarithmic in the length of the longest path. Every iteration is staged
as a table, which truncates the lineage and gives the optimizer accurate size statistics for the
next one. A node's neighbours are never collected into an adjacency list.
"""

from pyspark.sql import DataFrame

from loanflow.operators.frames import (
    null_safe_join,
    aggregate_scalar,
    project_columns,
    salted_join,
    summarize,
)
from loanflow.sources.workspace import stage

HUB_LINKS = 100_000


def find_ancestors(parents: DataFrame) -> DataFrame:
    """Return the transitive closure of (`node`, `parent`) as (`node`, `ancestor`) pairs.

    Each node is also its own ancestor. A path ends at a parent that is not listed as a node, and
    each node in a cycle appears once. Every iteration extends a node's ancestors with those of its
    farthest known ancestor.
    """
    nodes = project_columns(parents, ancestor="node")
    initial_pairs = project_columns(
        parents, "node", "posexplode(array_distinct(array(node, parent)))"
    )
    pairs = stage(
        initial_pairs.toDF("node", "hops", "ancestor").join(nodes, "ancestor", "semi")
    )
    max_hops = 1
    while aggregate_scalar(pairs, "max(hops)") == max_hops:
        frontier = project_columns(
            pairs.filter(f"hops = {max_hops}"), "node", via="ancestor"
        )
        extensions = project_columns(
            pairs, "ancestor", via="node", hops=f"hops + {max_hops}"
        )
        extended_pairs = pairs.unionByName(
            null_safe_join(frontier, extensions, ["via"], "inner").drop("via")
        )
        pairs = stage(summarize(extended_pairs, ["node", "ancestor"], hops="min(hops)"))
        max_hops *= 2
    return project_columns(pairs, "node", "ancestor")


def find_roots(parents: DataFrame) -> DataFrame:
    """Find the `root` of each (`node`, `parent`) and the `hops` to it, using pointer jumping.

    A root is a node whose parent is null or not listed as a node. Both columns are null for paths
    that enter a cycle. Every iteration advances each unresolved node to its target's target. If an
    iteration resolves no node, only paths into cycles remain.
    """
    known_nodes = project_columns(parents, parent="node", known="true")
    pointers = active = stage(
        project_columns(
            null_safe_join(parents, known_nodes, ["parent"], "left"),
            "node",
            root="if(known, parent, node)",
            hops="if(known, 1L, 0L)",
            finished="known IS NULL",
        )
    )
    while aggregate_scalar(active, "bool_or(finished) AND bool_or(NOT finished)"):
        targets = project_columns(
            pointers, root="node", onward="struct(root, hops, finished)"
        )
        joined = null_safe_join(
            active.filter("NOT finished"), targets, ["root"], "inner"
        )
        active = stage(
            project_columns(
                joined,
                "node",
                "onward.root",
                "onward.finished",
                hops="hops + onward.hops",
            )
        )
        pointers = pointers.filter("finished").unionByName(active)
    result_exprs = {name: f"if(finished, {name}, NULL)" for name in ("root", "hops")}
    return project_columns(pointers, "node", **result_exprs)


def find_connected_components(links: DataFrame) -> DataFrame:
    """Map each non-root `node` of the edges (`a`, `b`) to its component's smallest node, `root`.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014), until every component is a star around its smallest node.
    An iteration salts its joins if any node's degree exceeds `HUB_LINKS`.
    """
    edges = project_columns(
        links.filter("a <> b"), high="greatest(a, b)", low="least(a, b)", moved="true"
    )
    edges = stage(edges.distinct())
    while max_degree := _max_degree_unless_converged(edges):
        use_salting = max_degree > HUB_LINKS
        relinked = _large_star(edges, use_salting)
        relinked = _small_star(
            stage(relinked) if use_salting else relinked, use_salting
        )
        edges = stage(summarize(relinked, ["high", "low"], moved="bool_or(moved)"))
    return project_columns(edges, node="high", root="low")


def _max_degree_unless_converged(edges: DataFrame) -> int | None:
    """Return the maximum node degree, or None if no edge changed in the last iteration."""
    endpoints = project_columns(edges, "moved", node="explode(array(high, low))")
    degrees = summarize(endpoints, ["node"], links="count(*)", moved="bool_or(moved)")
    return aggregate_scalar(degrees, "if(bool_or(moved), max(links), NULL)")


def _with_min_neighbour(edges: DataFrame, end: str, use_salting: bool) -> DataFrame:
    """Add `lowest`, the smallest neighbour of each edge's `end` node, or null if none is smaller."""
    min_neighbours = summarize(edges, ["high"], lowest="min(low)").withColumnRenamed(
        "high", end
    )
    if use_salting:
        return salted_join(edges, min_neighbours, end, "left", vary=["high", "low"])
    return null_safe_join(edges, min_neighbours, [end], "left")


def _large_star(edges: DataFrame, use_salting: bool) -> DataFrame:
    """Link each node's larger neighbours to its smallest one."""
    return project_columns(
        _with_min_neighbour(edges, "low", use_salting),
        "high",
        low="coalesce(lowest, low)",
        moved="lowest IS NOT NULL",
    )


def _small_star(edges: DataFrame, use_salting: bool) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    return project_columns(
        _with_min_neighbour(edges, "high", use_salting),
        high="if(low = lowest, high, low)",
        low="lowest",
        moved="moved OR low <> lowest",
    )
