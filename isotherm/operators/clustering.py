"""Lloyd's k-means on two columns, with deterministic initialisation and no empty clusters.

MLlib's ``KMeans`` does not accept initial centres and may return fewer clusters than requested.
Initialising from quantile buckets along ``x`` makes runs reproducible, and since no iteration
increases the squared error, the result is at least as good as that initial split.
"""

from math import dist

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from isotherm.operators.grouping import aggregate

Point = tuple[float, float]


def k_means(
    points: DataFrame, x: str, y: str, k: int, tolerance: float = 0.02
) -> DataFrame:
    """Add ``cluster``, ``center_x`` and ``center_y``. Scans ``points`` once per iteration.

    Produces ``k`` clusters, or one per distinct point if that is fewer. Each point is assigned to
    its nearest centre, and each centre is within ``tolerance`` of the mean of its points.
    """
    quantiles = points.approxQuantile(x, [i / k for i in range(1, k)], 1e-4)
    bucket_expr = " + ".join(
        ["0", *(f"int({x} > {quantile!r}D)" for quantile in quantiles)]
    )
    centers = _compute_centroids(
        points.selectExpr(x, y, f"{bucket_expr} AS cluster"), x, y
    )
    while centers:
        if len(centers) < k and (
            furthest_point := _find_furthest_point(points, x, y, centers)
        ):
            centers.append(furthest_point)
            continue
        new_centers = _compute_centroids(_assign_clusters(points, x, y, centers), x, y)
        if (
            len(new_centers) == len(centers)
            and max(map(dist, centers, new_centers)) <= tolerance
        ):
            break
        centers = new_centers
    return _assign_clusters(points, x, y, centers or [(0.0, 0.0)]).drop("distance")


def _assign_clusters(
    points: DataFrame, x: str, y: str, centers: list[Point]
) -> DataFrame:
    candidates = ", ".join(
        f"struct(pow({x} - {cx!r}D, 2) + pow({y} - {cy!r}D, 2) AS distance, {index} AS cluster,"
        f" {cx!r}D AS center_x, {cy!r}D AS center_y)"
        for index, (cx, cy) in enumerate(centers)
    )
    nearest = points.selectExpr("*", f"array_min(array({candidates})) AS nearest")
    return nearest.selectExpr(*points.columns, "nearest.*")


def _compute_centroids(assignments: DataFrame, x: str, y: str) -> list[Point]:
    """Return each non-empty cluster's mean, clamped so that it is exact for identical points."""
    mean_exprs = (
        f"least(greatest(avg({axis}), min({axis})), max({axis}))" for axis in (x, y)
    )
    return [
        (cx, cy)
        for _, cx, cy in sorted(
            aggregate(assignments, ["cluster"], *mean_exprs).collect()
        )
    ]


def _find_furthest_point(
    points: DataFrame, x: str, y: str, centers: list[Point]
) -> Point | None:
    """Return the point furthest from its nearest centre, or ``None`` if every point is a centre."""
    candidates = _assign_clusters(points, x, y, centers).filter("distance > 0")
    furthest = candidates.orderBy(desc("distance"), x, y).first()
    return (furthest[x], furthest[y]) if furthest else None
