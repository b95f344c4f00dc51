"""Skew-aware ordered window functions that never process a hot key in a single task.

``PARTITION BY station ORDER BY ts`` sorts a station's whole history in a single task. A
:class:`Timeline` range-partitions each hot key into slices of roughly equal size, evaluates the
window within each slice, and combines the result with aggregates from the key's other slices::

    timeline = Timeline.of(readings, ["station_id"], ["ts", "seq"])
    timeline.add(before=previous("temp"), peak=running("max", "temp")).rows()

The rows are shuffled once. The range boundaries and carry-over aggregates have one entry per slice
of a hot key, so both are bounded by ``skew.MAX_SPLITS`` and are broadcast.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from isotherm.operators.grouping import aggregate
from isotherm.operators.skew import sample_splits
from isotherm.sources.storage import materialize

FRAME_THROUGH_CURRENT_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
FRAME_BEFORE_CURRENT_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

# SQL templates that combine a slice's local result with the carry-over from earlier slices.
COMBINE_TEMPLATES = {
    "sum": "coalesce({here} + {carried}, {here}, {carried})",
    "min": "least({here}, {carried})",
    "max": "greatest({here}, {carried})",
    "last": "coalesce({here}, {carried})",
}


@dataclass(frozen=True)
class Scan:
    """A window function spec, created by :func:`running`, :func:`previous` or :func:`following`."""

    fold: str
    value: str
    backward: bool = False
    neighbour: bool = False


def running(agg_func: str, expr: str, backward: bool = False) -> Scan:
    """Define a cumulative ``sum``, ``min``, ``max`` or ``last`` over non-null values of ``expr``.

    The current row is included. With ``backward``, the scan starts at the key's last row.
    """
    if agg_func not in COMBINE_TEMPLATES:
        raise ValueError(
            f"fold must be one of {sorted(COMBINE_TEMPLATES)}, not {agg_func!r}"
        )
    return Scan(agg_func, expr, backward)


def previous(expr: str) -> Scan:
    """Define ``lag(expr)``. ``expr`` must never be null; wrap nullable values in a struct."""
    return Scan("last", expr, neighbour=True)


def following(expr: str) -> Scan:
    """Define ``lead(expr)``. ``expr`` must never be null; wrap nullable values in a struct."""
    return Scan("last", expr, backward=True, neighbour=True)


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by ``keys`` and sorted within each key by the ``order`` columns.

    Use :meth:`of`. The plain constructor does not split hot keys and is for groups of known
    bounded size.
    """

    frame: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    is_cut: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        stored: bool = False,
    ) -> "Timeline":
        """Detect the hot keys in ``df`` and range-partition them into slices.

        This takes several passes over a few columns, so ``df`` is materialized first unless
        ``stored`` indicates that it is read directly from files. End ``order_by`` with a unique
        tiebreaker column so that rows with equal timestamps can be split across slices.
        """
        df = df if stored else materialize(df)
        boundaries, max_boundaries = _compute_range_boundaries(df, keys, order_by)
        if not max_boundaries:
            return cls(df, keys, order_by)
        df = _broadcast_left_join(df, boundaries, keys).selectExpr(
            "*",
            "_cuts IS NOT NULL AS _hot",
            f"struct({', '.join(order_by)}) AS _at",
            "0 AS _slice",
        )
        # Binary search over the key's range boundaries, unrolled to stay in generated code.
        for step in (1 << bit for bit in reversed(range(max_boundaries.bit_length()))):
            slice_expr = (
                f"_slice + IF(get(_cuts, _slice + {step - 1}) <= _at, {step}, 0)"
            )
            df = df.withColumn("_slice", F.expr(slice_expr))
        # explode() stops the optimizer from inlining the steps into an exponential-size expression.
        df = df.selectExpr(
            "* EXCEPT (_cuts, _at, _slice)", "explode(array(_slice)) AS _slice"
        )
        return cls(df, keys, order_by, is_cut=True)

    def add(self, **scans: Scan) -> "Timeline":
        """Add one column per scan. Later calls may reference columns added by earlier ones."""
        df = self.frame.selectExpr(
            "*",
            *(f"{self._within_slice(scan)} AS {name}" for name, scan in scans.items()),
        )
        if not self.is_cut:
            return replace(self, frame=df)
        combined_exprs = (
            f"{COMBINE_TEMPLATES[scan.fold].format(here=name, carried=f'_carried_{name}')} AS {name}"
            for name, scan in scans.items()
        )
        df = _broadcast_left_join(df, self._carried(scans), [*self.keys, "_slice"])
        return replace(self, frame=df.selectExpr(*self.frame.columns, *combined_exprs))

    def rows(self) -> DataFrame:
        """Return the DataFrame with all added columns, dropping the internal ones."""
        return self.frame.drop("_hot", "_slice")

    def _within_slice(self, scan: Scan) -> str:
        # Partitioning by _hot allows a filter on it to be pushed down below this window.
        partition_by = [*self.keys, "_hot", "_slice"] if self.is_cut else self.keys
        if scan.neighbour:
            offset_func = "lead" if scan.backward else "lag"
            return (
                f"{offset_func}({scan.value}) {_over_clause(partition_by, self.order)}"
            )
        window = _over_clause(
            partition_by, self.order, scan.backward, FRAME_THROUGH_CURRENT_ROW
        )
        return f"{_aggregate_sql(scan.fold, scan.value)} {window}"

    def _carried(self, scans: dict[str, Scan]) -> DataFrame:
        """For each slice of a hot key, aggregate all slices that precede it in scan order."""
        agg_exprs, carry_exprs = [], []
        for name, scan in scans.items():
            agg_expr = f"{scan.fold}({scan.value})"
            if scan.fold == "last":
                sort_key = (
                    f"IF(({scan.value}) IS NULL, NULL, struct({', '.join(self.order)}))"
                )
                agg_expr = f"{'min_by' if scan.backward else 'max_by'}({scan.value}, {sort_key})"
            agg_exprs.append(f"{agg_expr} AS {name}")
            window = _over_clause(
                self.keys, ["_slice"], scan.backward, FRAME_BEFORE_CURRENT_ROW
            )
            carry_exprs.append(
                f"{_aggregate_sql(scan.fold, name)} {window} AS _carried_{name}"
            )
        slice_aggs = aggregate(
            self.frame.filter("_hot"), [*self.keys, "_slice"], *agg_exprs
        )
        return slice_aggs.selectExpr(*self.keys, "_slice", *carry_exprs)


def _compute_range_boundaries(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return each hot key's sorted boundary array (``_cuts``) and the maximum array length."""
    sample = sample_splits(df.selectExpr(*keys, *order_by))
    ranked = sample.rows.selectExpr(
        "*", f"row_number() {_over_clause(keys, order_by)} - 1 AS _rank"
    )
    boundaries = aggregate(
        ranked.filter(f"_rank > 0 AND pmod(_rank, {sample.stride}) = 0"),
        keys,
        f"sort_array(collect_list(struct({', '.join(order_by)}))) AS _cuts",
    )
    # Collect once so that every later pass and task retry sees the same boundaries.
    arrow_table = boundaries.toArrow()
    max_boundaries = max((len(bounds) for bounds in arrow_table["_cuts"]), default=0)
    return (
        df.sparkSession.createDataFrame(arrow_table, boundaries.schema),
        max_boundaries,
    )


def _broadcast_left_join(
    df: DataFrame, small_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Broadcast and left-join a table of bounded size, using null-safe key equality."""
    aliases = {key: f"_their_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    joined = df.join(
        broadcast(small_df.withColumnsRenamed(aliases)), join_condition, "left"
    )
    return joined.drop(*aliases.values())


def _aggregate_sql(agg_func: str, expr: str) -> str:
    return f"last({expr}, true)" if agg_func == "last" else f"{agg_func}({expr})"


def _over_clause(
    partition_by: Sequence[str],
    order_by: Sequence[str],
    backward: bool = False,
    frame: str = "",
) -> str:
    order_sql = ", ".join(
        f"{column} DESC" if backward else column for column in order_by
    )
    return f"OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {order_sql} {frame})"
