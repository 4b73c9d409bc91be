"""Lasting jumps in the records of sensors."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructType

from hydrolake.operators.climate import monthly_means
from hydrolake.operators.joins import join_dimension
from hydrolake.sources.staging import staged

#: Months that a run between two changes lasts at least, and the price of a change in units of the noise.
LEAST_RUN, CHANGE_PRICE = 3, 3.0

#: Series with less noise than this are constant.
LEAST_NOISE = 1e-6

CHANGE = StructType().add("at", IntegerType()).add("mean_before", DoubleType()).add("mean_after", DoubleType())


def best_cuts(series: np.ndarray, price: float, least_run: int = LEAST_RUN) -> tuple[int, ...]:
    """Places that cut a series into runs with the least squared deviations plus ``price`` per cut.

    Deviations of any run come from running sums, so each new end compares all
    earlier ones at once. On a tie fewer cuts win, then earlier ones.
    """
    sums, squares = (np.append(0.0, np.cumsum(x)) for x in (series, series**2))
    costs, cuts = np.full(len(series) + 1, np.inf), [()] * (len(series) + 1)
    costs[0] = -price
    for end in range(least_run, len(series) + 1):
        start = np.arange(end - least_run + 1)
        run = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
        total = costs[start] + price + np.maximum(run, 0)
        ties = np.flatnonzero(total <= total.min() + 1e-12 * max(1.0, abs(total.min())))
        options = [cuts[i] + ((int(i),) if i else ()) for i in ties]
        choice = min(range(len(ties)), key=lambda o: (len(options[o]), options[o]))
        costs[end], cuts[end] = total[ties[choice]], options[choice]
    return cuts[-1]


@F.pandas_udf(ArrayType(CHANGE))
def _changes(series: pd.Series) -> pd.Series:
    found = []
    for values in series:
        n = len(values)
        noise = float((np.diff(values) ** 2).sum() / (2 * (n - 1))) if n > 1 else 0.0
        cuts = best_cuts(values, CHANGE_PRICE * noise * math.log(n)) if n >= 2 * LEAST_RUN and noise >= LEAST_NOISE else ()
        edges = [0, *cuts, n]
        means = [float(values[a:b].mean()) for a, b in zip(edges, edges[1:])] if cuts else []
        found.append([{"at": at, "mean_before": means[i], "mean_after": means[i + 1]} for i, at in enumerate(cuts)])
    return pd.Series(found, dtype=object)


def sensor_change_points(settled: DataFrame) -> DataFrame:
    """Months in which a sensor's level jumped for good, as after a move or a replacement.

    Monthly means lose the sensor's own seasons and what the metric's other sensors
    did in the same month; what is left is cut into runs. A sensor has one value per
    month of record, which bounds its series.
    """
    sensor, month = ["metric", "sensor_id"], ["metric", "year", "month"]
    means = staged(monthly_means(settled), "monthly-means")
    usual = means.groupBy(*sensor, "month").agg(F.avg("x").alias("usual")).select(
        F.col("metric").alias("m"), F.col("sensor_id").alias("s"), F.col("month").alias("of"), "usual")
    own = (F.col("metric") == F.col("m")) & F.col("sensor_id").eqNullSafe(F.col("s")) & (F.col("month") == F.col("of"))
    departures = means.join(usual, own).select(*sensor, "year", "month", (F.col("x") - F.col("usual")).alias("departure"))
    all_sensors = departures.groupBy(*month).agg(F.sum("departure").alias("total"), F.count("*").alias("sensors"))
    others = F.when(F.col("sensors") > 1, (F.col("total") - F.col("departure")) / (F.col("sensors") - 1)).otherwise(0.0)
    series = join_dimension(departures, all_sensors, month).select(
        *sensor, F.make_date("year", "month", F.lit(1)).alias("first_day"), (F.col("departure") - others).alias("d"))
    ordered = series.groupBy(*sensor).agg(F.sort_array(F.collect_list(F.struct("first_day", "d"))).alias("v"))
    changes = ordered.withColumn("changes", _changes("v.d")).select(*sensor, "v", F.inline("changes"))
    return changes.select(*sensor, F.get(F.col("v.first_day"), F.col("at")).alias("change_month"),
                          "mean_before", "mean_after")
