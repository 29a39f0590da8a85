"""Volume anomaly detection using row counts forecast from earlier loads."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from tablecraft.functions.sqltext import quote

# Half-width of the tolerance band around the expected count, in standard deviations.
_TOLERANCE_SIGMAS = 3.0
# Relative forecast error allowed at any volume, in addition to count noise.
_FORECAST_ERROR = 0.05


def compute_daily_counts(
    df: DataFrame, series_df: DataFrame, key: str, at: str, row_key: str
) -> DataFrame:
    """Count distinct ``row_key`` values as ``n_rows`` for each ``key`` in ``series_df`` and ``load_day``.

    The result covers the full date range of ``df``, with 0 for days without data.
    """
    day_sql = f"date({quote(at)})"
    [(start_date, end_date)] = df.selectExpr(
        f"min({day_sql})", f"max({day_sql})"
    ).collect()
    date_spine_df = series_df.select(quote(key)).distinct()
    date_spine_df = date_spine_df.selectExpr(
        "*", f"explode({_date_sequence_sql(start_date, end_date)}) AS load_day"
    )
    counts_df = df.groupBy(quote(key), F.expr(f"{day_sql} AS load_day")).agg(
        count_distinct(quote(row_key)).alias("n_rows")
    )
    return date_spine_df.join(counts_df, [key, "load_day"], "left").fillna(
        0, ["n_rows"]
    )


def detect_volume_anomalies(
    counts_df: DataFrame, key: str, checked_days: int = 7
) -> DataFrame:
    """Compare the last ``checked_days`` days of :func:`compute_daily_counts` with a forecast from earlier days.

    Weekday baselines and a single growth rate are fitted on the total across all series, so small series
    inherit the seasonality of large ones. Each series has its own share of the total and its own dispersion.
    Returns ``expected_rows``, the bounds ``low`` and ``high``, and ``failed``, or no rows if there is no
    training data. Every window is partitioned by series, with one row per day.
    """
    series_window = f"OVER (PARTITION BY {quote(key)})"
    weekday_window = f"OVER (PARTITION BY {quote(key)}, dayofweek(load_day))"
    totals_df = counts_df.groupBy("load_day").agg(F.sum("n_rows").alias("day_total"))
    daily_df = counts_df.join(totals_df, "load_day").selectExpr(
        "*",
        "double(unix_date(load_day)) AS day",
        f"date_diff(max(load_day) {series_window}, load_day) >= {int(checked_days)} AS trains",
    )

    def training_agg_sql(agg_func: str, expr: str, window: str) -> str:
        return f"{agg_func}(if(trains, {expr}, NULL)) {window}"

    def weekday_avg_sql(expr: str) -> str:
        return f"coalesce({training_agg_sql('avg', expr, weekday_window)}, {training_agg_sql('avg', expr, series_window)})"

    # Estimate growth within each weekday so that weekly seasonality is not mistaken for a trend.
    growth_numerator = training_agg_sql(
        "sum", "elapsed * (day_total - level)", series_window
    )
    growth_denominator = training_agg_sql(
        "sum", "elapsed * elapsed * level", series_window
    )
    share = f"try_divide({training_agg_sql('sum', 'n_rows', series_window)}, {training_agg_sql('sum', 'rhythm', series_window)})"
    dispersion = training_agg_sql(
        "avg",
        "try_divide(pow(n_rows - expected_rows, 2), expected_rows)",
        series_window,
    )
    variance = f"greatest({dispersion}, 1) * expected_rows + pow({_FORECAST_ERROR} * expected_rows, 2)"
    return (
        daily_df.selectExpr("*", f"{weekday_avg_sql('day_total')} AS level")
        .selectExpr("*", f"day - {weekday_avg_sql('day')} AS elapsed")
        .selectExpr(
            "*",
            f"coalesce(try_divide({growth_numerator}, {growth_denominator}), 0) AS growth",
        )
        .selectExpr("*", "greatest(level * (1 + growth * elapsed), 0) AS rhythm")
        .selectExpr("*", f"coalesce({share}, 0) * rhythm AS expected_rows")
        .selectExpr("*", f"{_TOLERANCE_SIGMAS} * sqrt({variance}) AS reach")
        .filter("NOT trains AND level IS NOT NULL")
        .selectExpr(
            quote(key),
            "load_day",
            "n_rows",
            "expected_rows",
            "greatest(expected_rows - reach, 0) AS low",
            "expected_rows + reach AS high",
        )
        .selectExpr("*", "n_rows < low OR n_rows > high AS failed")
    )


def _date_sequence_sql(start_date: date | None, end_date: date | None) -> str:
    return (
        f"sequence(DATE '{start_date}', DATE '{end_date}')"
        if start_date
        else "CAST(array() AS array<date>)"
    )
