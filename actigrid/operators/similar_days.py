"""For every recorded day, the days of other recordings whose activity follows the most similar course.

A day's course is its 24 hourly means of activity; two days are as similar as their courses
correlate. Comparing every pair would take time that grows with the square of the days, so days
are dealt into cells around sampled days, and each day is compared with the days of the cells
nearest to it. Up to CELL_DAYS days there is one cell, and the answer is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from actigrid.functions.numeric import clip
from actigrid.params import DEFAULT_PARAMS, GridParams

HOURS = 24
DAY = ["source", "series_id", "day_index"]
NEIGHBOURS = 5
CELL_DAYS = 2048  # expected days in a cell
MOST_CENTRES = 1 << 16  # centres are broadcast: 13 MB at most
NEAR_CELLS = 16  # cells of each pool that a day is compared with
# A recording with more than this share of the days has cells of its own. Else its days would fill
# the cells around each of them, where only other recordings' days count.
POOL_SHARE = 0.1
ROWS_AT_ONCE = 1024


def day_profiles(clocked: DataFrame, params: GridParams = DEFAULT_PARAMS) -> DataFrame:
    """series_id, day_index and `profile`: hourly mean activity, centred and of length 1, so that products are correlations.

    Days that lack an hour, or whose hours are all alike, have no course and are left out.
    """
    enmo = F.col("enmo")
    hour = F.floor(F.col("daily_step") / params.steps_per_hour).cast("int")
    hourly = (clocked.where(enmo.isNotNull() & ~F.isnan(enmo) & (enmo > -1) & (enmo < float("inf")))
              .groupBy("series_id", "day_index", hour.alias("hour")).agg(F.avg(clip(F.log1p(enmo), 0.0, 5.0)).alias("x")))
    days = (hourly.groupBy("series_id", "day_index").agg(F.array_sort(F.collect_list(F.struct("hour", "x")))["x"].alias("x"))
            .where((F.size("x") == HOURS) & (F.array_max("x") - F.array_min("x") > 1e-12)))
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, b: a + b)
    return (days.withColumn("mean", total(F.col("x")) / HOURS).withColumn("x", F.transform("x", lambda v: v - F.col("mean")))
            .withColumn("length", F.sqrt(total(F.transform("x", lambda v: v * v))))
            .select("series_id", "day_index", F.transform("x", lambda v: v / F.col("length")).alias("profile")))


def pools_and_centres(days: DataFrame, cell_days: int) -> tuple[dict[tuple[str, str], int], list[np.ndarray]]:
    """Pools of recordings with many days (pool 0 holds all others), and the centres of each pool's cells, sampled by hash."""
    sizes = days.groupBy("source", "series_id").count()
    total = sizes.agg(F.sum("count")).first()[0] or 0
    large = sizes.where(F.col("count") > max(POOL_SHARE * total, cell_days)).collect()  # fewer than 1 / POOL_SHARE rows
    pools = {(row.source, row.series_id): place for place, row in enumerate(sorted(large), 1)}
    wanted = min(total // cell_days, MOST_CENTRES)
    share = int((1 << 32) * wanted / total) if total else 0
    chosen = days.where(F.pmod(F.xxhash64(*DAY), F.lit(1 << 32)) < share).select(*DAY, "profile").collect() if wanted > 1 else []
    centres = [[row.profile for row in sorted(chosen) if pools.get((row.source, row.series_id), 0) == pool] for pool in range(len(pools) + 1)]
    return pools, [np.array(profiles or [[0.0] * HOURS]) for profiles in centres]


def similar_days(days: DataFrame, cell_days: int = CELL_DAYS) -> DataFrame:
    """The NEIGHBOURS most similar days of other recordings for each row of `days` (source, series_id, day_index, profile).

    Rows: source, series_id, day_index, rank, other_source, other_series_id, other_day, similarity. `days` should be stored,
    as it is read several times.
    """
    pools, centres = pools_and_centres(days, cell_days)
    shared = days.sparkSession.sparkContext.broadcast(centres)
    own_pool = F.lit(0)
    for (source, series), pool in pools.items():
        own_pool = F.when((F.col("source") == source) & (F.col("series_id") == series), pool).otherwise(own_pool)

    @F.pandas_udf("array<struct<pool:int,cell:int,home:boolean>>")
    def cells(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        draw = np.random.default_rng(0)
        for profiles, own in batches:
            found = [[] for _ in range(len(profiles))]
            for at in range(0, len(profiles), ROWS_AT_ONCE):
                rows = np.stack(profiles.iloc[at:at + ROWS_AT_ONCE].to_list())
                for pool, middles in enumerate(shared.value):
                    near = rows @ middles.T
                    near += draw.random(near.shape) * 1e-9  # equal centres share their days
                    count = min(NEAR_CELLS, len(middles))
                    best = np.argpartition(-near, count - 1, axis=1)[:, :count]
                    home = near.argmax(1)
                    for i, picks in enumerate(best):
                        mine = own.iloc[at + i] == pool
                        if not mine or pool == 0:  # other recordings' days only
                            found[at + i] += [(pool, int(cell), bool(mine and cell == home[i])) for cell in picks]
                        else:
                            found[at + i].append((pool, int(home[i]), True))
            yield pd.Series(found)

    placed = (days.withColumn("own", own_pool).withColumn("at", F.explode(cells("profile", "own")))
              .select("own", *DAY, "profile", "at.*").repartition("pool", "cell"))
    members = placed.where("home").groupBy("pool", "cell")
    asking = placed.where("pool = 0 OR own <> pool").groupBy("pool", "cell")
    result = "source string, series_id string, day_index long, similarity double, other_source string, other_series_id string, other_day long"

    def compare(asking: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(members) and len(asking):
            recordings = pd.concat([members, asking]).groupby(["source", "series_id"]).ngroup().to_numpy()
            theirs, ours = recordings[:len(members)], recordings[len(members):]
            table, count = np.stack(members["profile"].to_list()), min(NEIGHBOURS, len(members))
            for at in range(0, len(asking), ROWS_AT_ONCE):
                part = asking.iloc[at:at + ROWS_AT_ONCE]
                near = np.stack(part["profile"].to_list()) @ table.T
                near[ours[at:at + ROWS_AT_ONCE, None] == theirs] = -np.inf
                best = np.argpartition(-near, count - 1, axis=1)[:, :count]
                rows, picks = np.repeat(np.arange(len(part)), count), best.ravel()
                others = members.iloc[picks]
                found.append(pd.DataFrame({
                    **{name: part[name].to_numpy()[rows] for name in DAY}, "similarity": near[rows, picks], "other_source": others["source"].to_numpy(),
                    "other_series_id": others["series_id"].to_numpy(), "other_day": others["day_index"].to_numpy()}))
        table = pd.concat(found) if found else pd.DataFrame(columns=[field.split()[0] for field in result.split(", ")])
        return table[table["similarity"] > -np.inf]

    ranked = (asking.cogroup(members).applyInPandas(compare, result).groupBy(*DAY)
              .agg(F.slice(F.sort_array(F.collect_list(F.struct("similarity", "other_source", "other_series_id", "other_day")), asc=False),
                           1, NEIGHBOURS).alias("best")))
    return ranked.select(*DAY, F.posexplode("best").alias("place", "other")).select(
        *DAY, (F.col("place") + 1).cast("int").alias("rank"), "other.other_source", "other.other_series_id", "other.other_day",
        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), "other.similarity")).alias("similarity"))
