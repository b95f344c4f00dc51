"""Express the time ranges covered by a DataFrame as a predicate for Parquet data skipping."""

from bisect import bisect_left
from dataclasses import dataclass
from datetime import timedelta
from heapq import nlargest
from itertools import pairwise

from pyspark.sql import DataFrame

from isotherm.functions.clock import HOUR, bucket, to_micros
from isotherm.operators.grouping import aggregate

# Maximum number of ranges in a predicate. Beyond that, ranges are merged across the smallest gaps.
MAX_RANGES = 32

# Hour buckets are clamped to this many hours (over a century) on either side of the Unix epoch.
MAX_HOUR = 1_000_000


@dataclass(frozen=True)
class Stretches:
    """Sorted, disjoint time ranges. ``spans`` holds their inclusive bounds in epoch microseconds."""

    spans: list[tuple[int, int]]

    @classmethod
    def near(
        cls, df: DataFrame, margin: timedelta, ts_column: str = "ts"
    ) -> "Stretches":
        """Build ranges covering ``margin`` around every row. Collects one min/max pair per hour."""
        hour_expr = (
            f"least(greatest({bucket(ts_column, HOUR)}, -{MAX_HOUR}), {MAX_HOUR})"
        )
        bounds_df = aggregate(
            df,
            [hour_expr],
            f"unix_micros(min({ts_column}))",
            f"unix_micros(max({ts_column}))",
        )
        spans: list[tuple[int, int]] = []
        for _, min_ts, max_ts in sorted(bounds_df.collect()):
            start = min_ts - to_micros(margin)
            end = max_ts + to_micros(margin)
            spans.append(
                (spans.pop()[0] if spans and start <= spans[-1][1] else start, end)
            )
        return cls(spans)

    def touch(self, start: float, end: float) -> bool:
        index = bisect_left(self.spans, start, key=lambda span: span[1])
        return index < len(self.spans) and self.spans[index][0] <= end

    def condition(self, ts_column: str = "ts") -> str:
        if not self.spans:
            return "false"
        gaps = ((earlier[1], later[0]) for earlier, later in pairwise(self.spans))
        largest_gaps = sorted(
            nlargest(MAX_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
        )
        bounds = [
            self.spans[0][0],
            *(bound for gap in largest_gaps for bound in gap),
            self.spans[-1][1],
        ]
        return " OR ".join(
            f"{ts_column} >= timestamp_micros({start}L) AND {ts_column} <= timestamp_micros({end}L)"
            for start, end in zip(bounds[::2], bounds[1::2])
        )
