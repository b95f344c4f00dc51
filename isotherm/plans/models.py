"""Climate and alert models for the station network. All exclude sensor fault values."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from isotherm.functions.clock import days_ago, instant, utc_day, utc_hour_of_day
from isotherm.operators.clustering import k_means
from isotherm.operators.grouping import aggregate
from isotherm.operators.matching import (
    HAS_STATION_ID,
    join_within_window,
    compute_match_stats,
)
from isotherm.operators.regression import fit_least_squares, fit_logistic_regression
from isotherm.operators.tallies import tally
from isotherm.rules import DEFAULT_RULES, Rules
from isotherm.sources.inputs import load_alerts, load_working_readings
from isotherm.sources.storage import materialize

# Default number of most recent days held out from training and used for scoring.
HOLDOUT_DAYS = 7


def daily_cycle_by_location(
    spark: SparkSession, source: str, min_hours: int = 12
) -> DataFrame:
    """Fit each location's diurnal cycle: an intercept plus cosine and sine terms of the UTC hour.

    ``base_temp`` is a mean that is not biased by uneven reporting hours. The coefficients are
    null where the readings cover fewer than ``min_hours`` distinct hours of the day.
    """
    hour_expr = f"{utc_hour_of_day('ts')} AS hour"
    hourly = tally(
        load_working_readings(spark, source), ["location", hour_expr], ["n", "total"]
    )
    hourly = hourly.selectExpr(
        "*",
        "cos(radians(15 * hour)) AS c",
        "sin(radians(15 * hour)) AS s",
        "total / n AS t",
    )

    def weighted_mean(expr: str) -> str:
        return f"sum(n * {expr}) / sum(n)"

    moments = aggregate(
        hourly,
        ["location"],
        "sum(n) AS reading_count",
        "count(*) AS hours",
        *(f"{weighted_mean(a)} AS mean_{a}" for a in "cst"),
        *(
            f"{weighted_mean(f'{a} * {b}')} - {weighted_mean(a)} * {weighted_mean(b)} AS cov_{a}{b}"
            for a, b in ("cc", "cs", "ss", "ct", "st")
        ),
    )
    # Solve the two normal equations with Cramer's rule.
    determinant = f"IF(hours >= {min_hours}, cov_cc * cov_ss - cov_cs * cov_cs, NULL)"
    fitted = moments.selectExpr(
        "*",
        f"try_divide(cov_ct * cov_ss - cov_st * cov_cs, {determinant}) AS cos_weight",
        f"try_divide(cov_st * cov_cc - cov_ct * cov_cs, {determinant}) AS sin_weight",
    )
    intercept = "mean_t - cos_weight * mean_c - sin_weight * mean_s AS base_temp"
    return fitted.selectExpr(
        "location", "reading_count", intercept, "cos_weight", "sin_weight"
    )


def red_alert_model(
    spark: SparkSession,
    source: str,
    rules: Rules = DEFAULT_RULES,
    train_until: datetime | None = None,
) -> DataFrame:
    """Model red-alert probability from the matched reading's temperature and score holdout pairs.

    The logistic regression is trained on a histogram of pair counts in 0.1-degree bins. The valid
    temperature range limits it to about 600 rows, and the training pairs are never materialized.
    """
    train_until = train_until or days_ago(HOLDOUT_DAYS)
    readings = load_working_readings(spark, source).filter(HAS_STATION_ID)
    readings = materialize(readings.selectExpr("seq", "station_id", "ts", "temp"))
    alerts = load_alerts(spark, source, rules)
    alerts = materialize(alerts.selectExpr("seq", "station_id", "ts", "is_red"))

    match_stats = compute_match_stats(
        readings.filter(f"ts < {instant(train_until + rules.window)}"),
        alerts.filter(f"ts < {instant(train_until)}"),
        rules.window,
        {"alerts": "true", "reds": "is_red"},
        by=["floor(temp * 10 + 0.5) AS tenth"],
    )
    histogram = aggregate(
        match_stats.filter("alerts > 0"),
        ["tenth"],
        "sum(total * alerts) / sum(n * alerts) AS temp",
        "sum(n * alerts) AS trials",
        "sum(n * reds) AS successes",
    )
    p_red = fit_logistic_regression(histogram, "temp")

    holdout = join_within_window(
        readings.filter(f"ts >= {instant(train_until - rules.window)}"),
        alerts.filter(f"ts >= {instant(train_until)}"),
        rules.window,
        ["station_id", "ts", "seq AS reading_seq", "temp"],
        ["station_id", "ts AS alert_ts", "seq AS alert_seq", "is_red"],
    )
    return holdout.selectExpr(
        "alert_seq", "reading_seq", "temp", "is_red", f"{p_red} AS p_red"
    )


def station_climate_clusters(
    spark: SparkSession, source: str, num_clusters: int = 4
) -> DataFrame:
    """Cluster stations by temperature mean and standard deviation using k-means."""
    features = aggregate(
        load_working_readings(spark, source).filter(HAS_STATION_ID),
        ["station_id"],
        # Round so that floating-point summation order does not make identical stations differ.
        "round(avg(temp), 11) AS avg_temp",
        "round(stddev_pop(temp), 11) AS sd_temp",
    )
    clustered = k_means(materialize(features), "avg_temp", "sd_temp", num_clusters)
    return clustered.withColumnsRenamed(
        {"center_x": "center_avg", "center_y": "center_sd"}
    )


def next_day_temp_forecast(
    spark: SparkSession, source: str, train_until: datetime | None = None
) -> DataFrame:
    """Forecast each location's daily mean from the previous two days, alongside the actual value.

    A single linear model is shared by all locations and trained on the days before ``train_until``.
    """
    daily_means = aggregate(
        load_working_readings(spark, source),
        ["location", f"{utc_day('ts')} AS day"],
        "avg(temp) AS avg_temp",
    )
    window = "OVER (PARTITION BY location ORDER BY day)"
    features = daily_means.selectExpr(
        "*",
        f"lag(avg_temp, 1) {window} AS one_before",
        f"lag(avg_temp, 2) {window} AS two_before",
        f"lag(day, 2) {window} = date_sub(day, 2) AS is_unbroken",
    )
    features = materialize(features.filter("is_unbroken"))
    holdout_start = utc_day(instant(train_until or days_ago(HOLDOUT_DAYS)))
    training = features.filter(f"day < {holdout_start}")
    forecast_expr = fit_least_squares(
        training, ["one_before", "two_before"], "avg_temp"
    )
    return features.filter(f"day >= {holdout_start}").selectExpr(
        "location", "day", "avg_temp", f"{forecast_expr} AS forecast_temp"
    )
