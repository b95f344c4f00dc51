"""Connected components by randomised contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from itertools import count

from pyspark.sql import DataFrame

from isotherm.operators.grouping import aggregate, fan_out
from isotherm.sources.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected ``edges (a, b)`` with its ``component`` representative.

    Each step maps every node to its lowest-ranked neighbour (itself included) and drops the
    resulting self-loops. Two steps with the same ranks fully contract any star. Ranks are then
    rehashed, so a constant fraction of the nodes is eliminated on average and even a long chain
    takes only a logarithmic number of steps. The initial ranks are the node ids.

    The only per-node operation is a minimum, which is partially aggregated before the shuffle, so
    nodes can have arbitrarily high degree.
    """
    mappings = []
    for step in count():
        rank = f"xxhash64(neighbour, {step // 2})" if step > 1 else "neighbour"
        endpoint_pairs = (
            f"{src} AS node, {dst} AS neighbour" for src in "ab" for dst in "ab"
        )
        mapping = materialize(
            aggregate(
                fan_out(edges, endpoint_pairs),
                ["node"],
                f"min_by(neighbour, {rank}) AS component",
            )
        )
        mappings.append(mapping)
        edges = materialize(_contract_edges(edges, mapping))
        if edges.isEmpty():
            break

    labels = mappings.pop()
    for mapping in reversed(mappings):
        joined = mapping.join(labels.toDF("component", "later"), "component", "left")
        labels = joined.selectExpr("node", "coalesce(later, component) AS component")
    return labels


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    relabelled = edges.join(mapping.toDF("a", "to_a"), "a").join(
        mapping.toDF("b", "to_b"), "b"
    )
    remaining = relabelled.filter("to_a != to_b")
    return remaining.selectExpr(
        "least(to_a, to_b) AS a", "greatest(to_a, to_b) AS b"
    ).distinct()
