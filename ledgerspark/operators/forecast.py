"""Daily order forecasts for very many short series, fitted by aggregation alone.

A forecast is a series' recent level times its factor for the weekday. Most series have too few orders to
show a weekday pattern of their own, so each one's pattern is drawn toward that of all series together.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.operators.series import explode_periods
from ledgerspark.periods import Period

# A day counts half as much toward the level as the day this long after it.
HALF_LIFE_DAYS = 28

# The common weekday pattern weighs as much as this many orders of a series' own.
PATTERN_PRIOR_ORDERS = 1_000

# A series starts with its first order, as a store that opens does, but is never taken to be younger than this.
SHORTEST_HISTORY_DAYS = 14

_WEEKDAYS = range(7)


def fit(daily: DataFrame, key: str, training: Period) -> DataFrame:
    """The ``level``, ``weekday_factors`` and ``flat_mean`` of every key, from its ``orders`` per ``day``.

    ``training`` should be whole weeks. Days outside it are ignored, and days without a row count as zero.
    """
    daily = daily.filter(training.covers(F.col("day"))).withColumns(
        {"weekday": F.weekday("day"), "age": F.datediff(F.lit(training.end), "day")}
    )
    per_weekday = F.array(
        *(
            F.expr(f"coalesce(sum(orders) FILTER (WHERE weekday = {day}), 0)")
            for day in _WEEKDAYS
        )
    )
    totals = daily.agg(per_weekday).first()[0]
    common = F.lit([7 * (orders + 1) / (sum(totals) + 7) for orders in totals])

    decay = 0.5 ** (1 / HALF_LIFE_DAYS)
    weighted = F.pow(decay, "age") * F.col("orders") / F.get(common, F.col("weekday"))
    series = daily.groupBy(key).agg(
        F.sum("orders").alias("orders"),
        per_weekday.alias("per_weekday"),
        # Decimals add up the same in any order, which keeps forecasts repeatable.
        F.sum(weighted.cast("decimal(28,12)")).alias("weighted_orders"),
        F.greatest(
            F.max("age") + 1, F.lit(min(SHORTEST_HISTORY_DAYS, training.days))
        ).alias("history_days"),
    )
    total_weight = (1 - F.pow(decay, "history_days")) / (1 - decay)
    factors = F.zip_with(
        "per_weekday",
        common,
        lambda own, shared: (7 * own + PATTERN_PRIOR_ORDERS * shared)
        / (F.col("orders") + PATTERN_PRIOR_ORDERS),
    )
    return series.select(
        key,
        (F.col("weighted_orders") / total_weight).alias("level"),
        factors.alias("weekday_factors"),
        (F.col("orders") / training.days).alias("flat_mean"),
    )


def predict(model: DataFrame, horizon: Period) -> DataFrame:
    """One row per series and ``day`` of the horizon, with its ``forecast``."""
    days = explode_periods(model, "day", horizon.start, horizon.end)
    return days.withColumn(
        "forecast", F.col("level") * F.get("weekday_factors", F.weekday("day"))
    )
