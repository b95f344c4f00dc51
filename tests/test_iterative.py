"""Tests for operators that iterate until convergence."""

import random
import statistics

import pytest

from isotherm.operators.clipping import compute_sigma_clipped_means
from isotherm.operators.components import connected_components
from tests.comparing import assert_same_rows


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = [(node, node + 1) for node in range(1000, 1200)]
    edges += [(2999, leaf) for leaf in range(2000, 2300)]
    edges += [(rng.randrange(-150, 150), rng.randrange(-150, 150)) for _ in range(140)]
    edges += [(5000, 5000), edges[0]]

    expected: list[set[int]] = []
    for edge in edges:
        overlapping = [component for component in expected if component & set(edge)]
        expected = [component for component in expected if component not in overlapping]
        expected.append(set(edge).union(*overlapping))

    actual: dict[int, list[int]] = {}
    for row in connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect():
        actual.setdefault(row.component, []).append(row.node)
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))


def compute_expected_sigma_clip(temps):
    remaining, iterations = temps, 0
    while True:
        mean, threshold = (
            statistics.mean(remaining),
            3 * statistics.pstdev(remaining) + 1e-6,
        )
        inliers = [temp for temp in remaining if abs(temp - mean) <= threshold]
        if inliers == remaining:
            return len(temps), len(remaining), mean, iterations
        remaining, iterations = inliers, iterations + 1


@pytest.mark.parametrize("most_values", [10_000, 4], ids=["in rows", "across tasks"])
def test_sigma_clipping_matches_reference_implementation(spark, most_values):
    rng = random.Random(0)
    temps_by_station = {
        "single": [3.0],
        "constant": [0.1] * 30,
        "nested": [20.0, 20.5] * 15 + [30.0, 90.0, 1e12],
        "": [rng.gauss(0, 1) for _ in range(400)] + [8.0, -9.0],
    }
    rows = [
        (station, temp) for station, temps in temps_by_station.items() for temp in temps
    ]
    readings_df = spark.createDataFrame(rows, "station string, temp double")
    assert_same_rows(
        list(
            map(
                tuple,
                compute_sigma_clipped_means(
                    readings_df, "station", most_values=most_values
                ).collect(),
            )
        ),
        [
            (station, *compute_expected_sigma_clip(temps))
            for station, temps in temps_by_station.items()
        ],
    )
