"""Sigma-clipped means, computed by iteratively removing outliers until convergence."""

from pyspark.sql import DataFrame

from isotherm.operators.grouping import aggregate, union_by_name
from isotherm.sources.storage import materialize

# Prevents floating-point error from marking identical values (zero variance) as outliers.
TOLERANCE = 1e-6

# Keys with more distinct temperatures than this fall back to distributed clipping.
MAX_VALUES_PER_ROW = 10_000


def compute_sigma_clipped_means(
    readings: DataFrame,
    key: str,
    sigma: float = 3.0,
    most_values: int = MAX_VALUES_PER_ROW,
) -> DataFrame:
    """Return ``reading_count``, ``kept_count``, ``avg_temp`` and ``rounds`` per non-null ``key``.

    Each iteration drops all values more than ``sigma`` population standard deviations from the
    mean; ``rounds`` counts the iterations that dropped any. Clipping runs on a histogram, which
    even for a high-volume station usually has a few hundred entries and fits in one row.
    """
    histogram = materialize(aggregate(readings, [key, "temp"], "count(*) AS n"))
    sizes = aggregate(histogram, [key], "count(*) AS size", "sum(n) AS reading_count")
    large_keys = sizes.filter(f"size > {most_values}").drop("size")
    if large_keys.isEmpty():
        return _clip_in_rows(histogram, key, sigma)
    large_keys = materialize(large_keys)
    in_row_means = _clip_in_rows(
        histogram.join(large_keys, key, "left_anti"), key, sigma
    )
    distributed_means = _clip_across_tasks(
        histogram.join(large_keys, key, "left_semi"), key, sigma
    )
    return union_by_name(in_row_means, distributed_means.join(large_keys, key))


def _clip_in_rows(histogram: DataFrame, key: str, sigma: float) -> DataFrame:
    """Clip each key's histogram within one row, folding over the worst-case iteration count."""

    def count_sql(entries: str) -> str:
        return f"aggregate({entries}, 0L, (so_far, v) -> so_far + v.n)"

    def mean_sql(entries: str, expr: str = "v.temp") -> str:
        return f"aggregate({entries}, 0D, (so_far, v) -> so_far + v.n * {expr}) / {count_sql(entries)}"

    def let_sql(name: str, value: str, body: str) -> str:
        return f"transform(array({value}), {name} -> {body})[0]"

    threshold = f"{sigma}D * sqrt({mean_sql('s.kept', 'pow(v.temp - centre, 2)')}) + {TOLERANCE}D"
    inlier_filter = "filter(s.kept, v -> abs(v.temp - centre) <= reach)"
    inliers = let_sql(
        "centre", mean_sql("s.kept"), let_sql("reach", threshold, inlier_filter)
    )
    next_state = let_sql(
        "rest",
        inliers,
        "struct(rest AS kept, s.rounds + int(size(rest) < size(s.kept)) rounds)",
    )
    clip_expr = (
        "aggregate(sequence(0, size(entries)), struct(entries AS kept, 0 AS rounds),"
        f" (s, tried) -> IF(s.rounds < tried, s, {next_state}))"
    )
    grouped = aggregate(
        histogram, [key], "sort_array(collect_list(struct(temp, n))) AS entries"
    )
    return grouped.selectExpr("*", f"{clip_expr} AS outcome").selectExpr(
        key,
        f"{count_sql('entries')} AS reading_count",
        f"{count_sql('outcome.kept')} AS kept_count",
        f"{mean_sql('outcome.kept')} AS avg_temp",
        "outcome.rounds",
    )


def _clip_across_tasks(histogram: DataFrame, key: str, sigma: float) -> DataFrame:
    """Clip with one set of Spark jobs per iteration. Converged keys skip later iterations."""
    results = []
    while not histogram.isEmpty():
        means = materialize(
            aggregate(histogram, [key], "sum(n * temp) / sum(n) AS avg_temp")
        )
        stddev = "sqrt(sum(n * pow(temp - avg_temp, 2)) / sum(n))"
        stats = aggregate(
            histogram.join(means, key),
            [key, "avg_temp"],
            "sum(n) AS kept_count",
            f"{sigma}D * {stddev} + {TOLERANCE}D AS reach",
            "max(abs(temp - avg_temp)) AS furthest",
        )
        stats = materialize(stats)
        converged = stats.filter("furthest <= reach")
        results.append(
            converged.selectExpr(
                key, "kept_count", "avg_temp", f"{len(results)} AS rounds"
            )
        )
        unconverged = histogram.join(stats.filter("furthest > reach"), key)
        inliers = unconverged.filter("abs(temp - avg_temp) <= reach")
        histogram = materialize(inliers.selectExpr(key, "temp", "n"))
    return union_by_name(*results)
