"""The course of activity along a recording: the length of its wearer's day, and where its level changes.

Both start from the logarithm of acceleration over genuine readings, and gaps are left as they are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from actigrid.functions.numeric import clip
from actigrid.operators.reports import with_equal_readings
from actigrid.params import DEFAULT_PARAMS, GridParams

PERIODS = np.round(np.arange(180, 301) / 10, 1)  # hours
LEAST_SAMPLES, LEAST_SPAN = 17280, 43200  # a day of readings, over two and a half days
BLOCK_STEPS = 180


def activity(clocked: DataFrame) -> DataFrame:
    """Genuine readings with `y`, the logarithm of 1 + acceleration, from 0 to 5."""
    enmo = F.col("enmo")
    usable = (F.col("repeats") == 0) & enmo.isNotNull() & ~F.isnan(enmo) & (enmo > -1) & (enmo < float("inf"))
    return with_equal_readings(clocked).where(usable).withColumn("y", clip(F.log1p(enmo), 0.0, 5.0))


def wave_sums(step: np.ndarray, y: np.ndarray, params: GridParams) -> np.ndarray:
    """For each period, sums over the samples of its wave, of the wave at twice the pace, and of the wave times y.

    Samples are laid out by hour. Within an hour, a wave only differs by a turn from that of the first hour, so
    one matrix product sums all hours and periods, without a sine for each sample and period.
    """
    width = params.steps_per_hour
    hour, place = np.unique(step // width, return_inverse=True)
    weight, value = np.zeros((2, len(hour), width))
    weight[place, step % width], value[place, step % width] = 1.0, y
    turn = lambda hours, pace: np.exp(2j * np.pi * pace * hours[:, None] / PERIODS)
    inside = np.arange(width) / width
    return np.stack([(turn(hour.astype(float), pace) * (table @ turn(inside, pace))).sum(0)
                     for table, pace in ((weight, 1), (weight, 2), (value, 1))])


def best_period(n: int, total: float, squares: float, sums: np.ndarray) -> tuple[float, float, float]:
    """Period whose wave explains most of y's variance by least squares, that share, and the wave's height."""
    wave, double, product = sums / n
    mean = total / n
    spread = squares / n - mean**2
    # Variances and covariances of the cosine, the sine and y.
    cc, ss = (1 + double.real) / 2 - wave.real**2, (1 - double.real) / 2 - wave.imag**2
    cs, cy, sy = double.imag / 2 - wave.real * wave.imag, product.real - mean * wave.real, product.imag - mean * wave.imag
    b, c = (ss * cy - cs * sy) / (cc * ss - cs**2), (cc * sy - cs * cy) / (cc * ss - cs**2)
    strength = np.clip((b * cy + c * sy) / spread, 0, 1)
    best = int(np.argmax(strength.round(12)))
    return float(PERIODS[best]), float(strength[best]), float(np.hypot(b[best], c[best]))


def daily_period(clocked: DataFrame, params: GridParams = DEFAULT_PARAMS) -> DataFrame:
    """The period near 24 hours that fits each recording's activity best: series_id, samples, period_hours, strength, amplitude.

    Null without a day of readings spread over two and a half days, or where activity never changes.
    """
    sums = ("series_id string, samples long, first long, last long, least double, most double, total double, squares double, sums array<double>")

    def summed(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        step, y = rows["step"].to_numpy(), rows["y"].to_numpy()
        waves = wave_sums(step, y, params).ravel()
        return pd.DataFrame([(key[0], len(y), step.min(), step.max(), y.min(), y.max(), y.sum(), (y * y).sum(), [*waves.real, *waves.imag])],
                            columns=[field.split()[0] for field in sums.split(", ")])

    def fitted(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        n, found = int(parts["samples"].sum()), (None, None, None)
        if n >= LEAST_SAMPLES and parts["last"].max() - parts["first"].min() + 1 >= LEAST_SPAN and parts["least"].min() < parts["most"].max():
            real, imaginary = np.stack(parts["sums"].to_list()).sum(0).reshape(2, 3, -1)
            found = best_period(n, parts["total"].sum(), parts["squares"].sum(), real + 1j * imaginary)
        return pd.DataFrame([(key[0], n, *found)], columns=["series_id", "samples", "period_hours", "strength", "amplitude"])

    periods = (activity(clocked).select("series_id", "_chunk", "step", "y").groupBy("series_id", "_chunk").applyInPandas(summed, sums)
               .groupBy("series_id").applyInPandas(fitted, "series_id string, samples long, period_hours double, strength double, amplitude double"))
    return (clocked.select("series_id").distinct().join(periods, "series_id", "left")
            .withColumn("samples", F.coalesce("samples", F.lit(0).cast("long"))))


def best_cuts(x: np.ndarray) -> np.ndarray:
    """Starts of the segments with the least sum of squares around their means plus a price for each segment.

    The best cutting up to each place follows from those before it. A start that is already worse by more
    than a segment's price can never win again and is dropped, which keeps the starts to try few.
    """
    n = len(x)
    x = x - x.mean()
    sums, squares = np.append(0, np.cumsum(x)), np.append(0, np.cumsum(x * x))
    price = 2 * x.var() * np.log(n)
    if x.min() == x.max():
        return np.zeros(1, int)
    cost, start, pieces = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    cost[0], slack, open_starts = -price, 1e-10 * squares[-1], np.zeros(1, int)
    for end in range(1, n + 1):
        length = end - open_starts
        within = cost[open_starts] + squares[end] - squares[open_starts] - (sums[end] - sums[open_starts]) ** 2 / length
        near = np.flatnonzero(within <= within.min() + slack)  # of equal ones, that with the fewest segments and the earliest cuts
        best = near[np.lexsort((open_starts[near], pieces[open_starts[near]]))[0]]
        cost[end], start[end] = within[best] + price, open_starts[best]
        pieces[end] = pieces[start[end]] + 1
        open_starts = np.append(open_starts[within <= cost[end] + slack], end)
    cuts = [start[n]]
    while cuts[-1]:
        cuts.append(start[cuts[-1]])
    return np.array(cuts[::-1])


def activity_change_points(clocked: DataFrame, params: GridParams = DEFAULT_PARAMS) -> DataFrame:
    """Each recording cut into stretches of steady activity, from means over quarters of an hour.

    Columns: series_id, first_block, last_block, blocks, mean_activity, first_step, last_step. A block is numbered from the
    recording's first midnight; those without a reading are left out. A recording has about 35,000 blocks a year,
    few enough for one task even after decades.
    """
    block = F.floor((F.col("day_index") * params.slots_per_day + F.col("daily_step")) / BLOCK_STEPS)
    means = (activity(clocked).groupBy("series_id", block.alias("block"))
             .agg(F.avg("y").alias("x"), F.min("step").alias("first_step"), F.max("step").alias("last_step")))

    def segments(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("block")
        number = np.zeros(len(rows), int)
        number[best_cuts(rows["x"].to_numpy())[1:]] = 1
        found = rows.groupby(np.cumsum(number)).agg(first_block=("block", "min"), last_block=("block", "max"), blocks=("block", "size"),
                                                    mean_activity=("x", "mean"), first_step=("first_step", "min"), last_step=("last_step", "max"))
        found.insert(0, "series_id", key[0])
        return found

    return means.groupBy("series_id").applyInPandas(segments, "series_id string, first_block long, last_block long, blocks long, "
                                                              "mean_activity double, first_step long, last_step long")
