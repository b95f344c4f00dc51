"""Near-duplicate document clustering using LSH banding over min-max hash signatures.

Documents with identical shingle sets are collapsed into one *node*, and nodes with a matching band
share a *bucket*. Buckets are never truncated or expanded into all pairs. Instead, they are resolved
in three steps:

1. Compare each member with the bucket's *centre*, the member with the most collisions across all
   its buckets. This connects a cluster of near duplicates of any size in linear time.
2. If a bucket still spans multiple components, apply prefix filtering: re-bucket its members by
   their rarest shingles, at least one of which any matching pair must share (Xiao, Wang, Lin and
   Yu, "Efficient similarity joins for near duplicate detection", WWW 2008). This prunes false
   candidates caused by shared boilerplate.
3. In each shingle bucket, compare members outside the leader's component with members of other
   components that pass the size filter. Large candidate sets are processed in batches, skipping
   pairs that earlier batches have already connected.

Two members of a bucket therefore end up in different components only if their similarity is
provably below the threshold.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col

from isotherm.llm.frames import (
    join_as_struct,
    lookup_join,
    row_digest,
    clean_text,
    with_results,
)
from isotherm.llm.minmax import MinMaxHash
from isotherm.operators.components import connected_components
from isotherm.operators.grouping import aggregate
from isotherm.operators.skew import salted_join, with_group_totals
from isotherm.sources.storage import materialize

SKETCH_SCHEMA = "node binary, size long, buckets array<long>"

# Initial candidate pair budget per member in step 3, and its growth factor per iteration.
PAIRS_PER_MEMBER, GROWTH = 32, 8

# Deterministic value in [0, 1) used to assign each node to a batch.
NODE_HASH_FRACTION = "pmod(xxhash64(node), 1e9) / 1e9"


def near_duplicates(
    docs: DataFrame, min_percent: int = 75, hasher: MinMaxHash = MinMaxHash()
) -> DataFrame:
    """Add ``n_shingles``, ``component_id``, ``kept`` and ``n_rows`` to ``docs``.

    Two documents share an edge if the Jaccard similarity of their full shingle sets is at least
    ``min_percent``. ``component_id`` is the smallest id in the connected component, and that
    document is marked ``kept``.

    A text shorter than a shingle counts as one shingle. Null and blank texts never match.
    Rows with the same id and text get the same result, and ``n_rows`` is their count. Rows with
    a null id are clustered, but kept only if every id in their component is null. Empty input
    returns an empty DataFrame.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be above 0 and at most 100")
    sketch = arrow_udf(lambda texts: hasher.sketches(texts), SKETCH_SCHEMA)(
        clean_text()
    )
    sketches = docs.select("doc_id", row_digest().alias("row"), sketch.alias("sketch"))
    sketches = materialize(sketches.select("doc_id", "row", "sketch.*"))
    agg_exprs = (
        "min(doc_id) AS doc_id",
        "min(row) AS row",
        "first(buckets) AS buckets",
    )
    nodes = aggregate(
        sketches.filter("size > 0"), ["node", "size"], "count(*) AS copies", *agg_exprs
    )
    nodes = materialize(nodes)

    members = _get_bucket_members(nodes)
    candidates = nodes.join(members, "node", "left_semi").select("row", "node")
    texts = docs.select(row_digest().alias("row"), clean_text().alias("text")).join(
        candidates, "row"
    )
    texts = materialize(texts.dropDuplicates(["row", "node"]).select("node", "text"))
    components = _DuplicateLinker(texts, min_percent, hasher).groups(members)

    rows, canonical = lookup_join(
        sketches, _get_canonical_ids(nodes, components), col("row"), node=col("node")
    )
    component_id = coalesce(canonical["first_id"], "doc_id")
    results = rows.groupBy(
        "doc_id", "row", "size", component_id.alias("component_id")
    ).count()
    docs, result = join_as_struct(docs, results, doc_id=col("doc_id"), row=row_digest())
    return with_results(
        docs,
        n_shingles=result["size"],
        component_id=result["component_id"],
        kept=col("doc_id").eqNullSafe(result["component_id"]),
        n_rows=result["count"],
    )


def _get_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return members of non-singleton buckets, with each node's total collisions as ``company``."""
    entries = nodes.selectExpr("node", "size", "explode(buckets) AS bucket")
    shared_buckets = materialize(
        aggregate(entries, ["bucket"], "count(*) AS n").filter("n > 1")
    )
    collisions_expr = "sum(n - 1) OVER (PARTITION BY node) AS company"
    members = salted_join(entries, shared_buckets, ["bucket"])
    return materialize(members.selectExpr("bucket", "node", "size", collisions_expr))


def _get_canonical_ids(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Map each node that has duplicates to the smallest document id in its component."""
    duplicates = nodes.join(components, "node", "left").filter(
        "copies > 1 OR component IS NOT NULL"
    )
    duplicates = duplicates.selectExpr(
        "node", "doc_id", "coalesce(component, node) AS component"
    )
    canonical_ids = with_group_totals(
        duplicates, ["component"], "node", first_id=("min", "doc_id")
    )
    return canonical_ids.select("node", "first_id")


def _with_bucket_totals(
    materialized_members: DataFrame, **aggs: tuple[str, str]
) -> DataFrame:
    return with_group_totals(
        materialized_members, ["bucket"], "node", stored=True, **aggs
    )


def _get_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return members of buckets that span multiple components, with each bucket's ``leader``."""
    labelled = members.drop("component", "leader").join(components, "node", "left")
    totals = _with_bucket_totals(
        materialize(labelled.withColumn("component", coalesce("component", "node"))),
        low=("min", "component"),
        high=("max", "component"),
        leader=("max", "struct(company, node, component)"),
    )
    return materialize(totals.filter("low != high").drop("low", "high"))


@dataclass(frozen=True)
class _DuplicateLinker:
    """Resolves LSH buckets into connected components by comparing node ``texts``."""

    texts: DataFrame
    percent: int
    hashing: MinMaxHash

    def groups(self, members: DataFrame) -> DataFrame:
        """Return the ``component`` of every ``node`` with at least one edge."""
        members = materialize(
            _with_bucket_totals(members, centre=("max", "struct(company, node, size)"))
        )
        members = members.filter("node != centre.node")
        candidates = members.filter(
            self._enough("least(size, centre.size)", "size + centre.size")
        )
        pairs = candidates.selectExpr(
            "node AS a", "centre.node AS b", "size + centre.size AS sizes"
        )
        edges = self._confirmed(pairs)
        components = materialize(connected_components(edges))

        members = _get_unresolved_members(members.drop("centre"), components)
        if members.isEmpty():
            return components
        return self._in_turns(self._by_rare_shingles(members), edges, components)

    def _in_turns(
        self, members: DataFrame, edges: DataFrame, components: DataFrame
    ) -> DataFrame:
        """Run step 3 in batches. Nodes with ``turn`` below ``progress`` are fully processed."""
        progress, pair_budget = 0.0, PAIRS_PER_MEMBER
        while progress < 1:
            members = _get_unresolved_members(members, components)
            probes = materialize(self._probes(members).filter(col("turn") >= progress))
            n_pending = probes.agg(F.sum("partners")).first()[0]
            if not n_pending:
                break
            progress += (1 - progress) * pair_budget * members.count() / n_pending
            pair_budget *= GROWTH
            new_edges = self._confirmed(
                self._pairs(probes.filter(col("turn") < progress), members)
            )
            if not new_edges.isEmpty():
                edges = edges.union(new_edges)
                components = materialize(connected_components(edges))
        return components

    def _enough(self, overlap: str, size_sum: str) -> str:
        """Build a SQL predicate for the Jaccard threshold from the overlap and summed set sizes."""
        return f"{100 + self.percent} * {overlap} >= {self.percent} * ({size_sum})"

    def _probes(self, members: DataFrame) -> DataFrame:
        """Pair members outside the leader's component with each compatible size in their bucket."""
        size_counts = aggregate(members, ["bucket", "size"], "count(*) AS partners")
        probe_nodes = members.filter("component != leader.component").selectExpr(
            "bucket",
            "struct(node, size, component, most) AS other",
            f"{NODE_HASH_FRACTION} AS turn",
        )
        size_filter = self._enough("least(size, other.most)", "size + other.size")
        return probe_nodes.join(size_counts, "bucket").filter(size_filter)

    def _pairs(self, probes: DataFrame, members: DataFrame) -> DataFrame:
        return (
            salted_join(members, probes, ["bucket", "size"])
            .filter("component != other.component")
            .filter(self._enough("most", "size + other.size"))
            .selectExpr("node AS a", "other.node AS b", "size + other.size AS sizes")
        )

    def _confirmed(self, pairs: DataFrame) -> DataFrame:
        """Filter ``pairs`` by exact Jaccard similarity. The join key ``b`` may be skewed."""
        hasher = self.hashing
        overlap_udf = arrow_udf(
            lambda left, right: hasher.overlaps(left, right), "long"
        )
        pairs = salted_join(
            materialize(pairs.distinct()), self.texts.toDF("b", "right"), ["b"]
        )
        pairs = pairs.join(self.texts.toDF("a", "left"), "a")
        overlaps = pairs.select(
            "a", "b", "sizes", overlap_udf("left", "right").alias("common")
        )
        return materialize(
            overlaps.filter(self._enough("common", "sizes")).select("a", "b")
        )

    def _by_rare_shingles(self, members: DataFrame) -> DataFrame:
        """Re-bucket ``members`` by the shingles that pass the prefix filter.

        Only shingles that occur in multiple components are considered. ``most`` is an upper bound
        on the overlap of two nodes whose rarest shared shingle is this one: it counts that shingle
        and the node's more frequent ones.
        """
        hasher = self.hashing

        @arrow_udf("array<long>")
        def extract_shingles(texts: pa.Array) -> pa.Array:
            shingle_sets = [shingles.view(np.int64) for shingles in hasher.sets(texts)]
            return pa.array(shingle_sets, pa.list_(pa.int64()))

        nodes = members.selectExpr(
            "node", "size", "company", "xxhash64(component) AS owner"
        )
        node_shingles = self.texts.join(nodes.distinct(), "node").withColumn(
            "text", extract_shingles("text")
        )
        entries = materialize(node_shingles).selectExpr(
            "* EXCEPT (text)", "explode(text) AS bucket"
        )
        counts = aggregate(
            entries, ["bucket"], "count(*) AS n", "min(owner) != max(owner) AS shared"
        )
        shared_shingles = materialize(counts.filter("shared").drop("shared"))
        max_overlap_expr = (
            "row_number() OVER (PARTITION BY node ORDER BY n DESC, bucket) AS most"
        )
        ranked = salted_join(
            entries.drop("owner"), shared_shingles, ["bucket"]
        ).selectExpr("*", max_overlap_expr)
        return ranked.filter(f"100 * most >= {self.percent} * size").drop("n")
