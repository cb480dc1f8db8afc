"""Stretches of readings that occur more than once, at any time of day and in any recording.

A window is a fixed number of readings at consecutive steps. Comparing every window with every
other one would shuffle a row for each sample, so the work is winnowed first. Each window is
represented by its anchor, the shorter run inside it with the smallest fingerprint; equal windows choose equal
anchors, and neighbouring windows mostly share one. Only windows whose anchor occurs in two places
can be copies. They are fingerprinted whole (128 bits) and counted by fingerprint, which takes one
row for each of them and none for a pair, however often a stretch repeats.

Recordings are read in chunks of steps. Each chunk also gets the first readings of the next one, so
that every window lies whole in the chunk that it begins in.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from actigrid.operators.sequence import ordered_scan
from actigrid.params import DEFAULT_PARAMS, GridParams

WINDOW = 180  # samples; a quarter of an hour
ANCHOR = 90  # samples of the runs that windows are represented by
RECORDING = ("source", "series_id")
FACTORS = np.array([0x9E3779B97F4A7C15, 0xD1342543DE82EF95], np.uint64)


def mixed(x: np.ndarray, salt: int) -> np.ndarray:
    """Scatter 64-bit numbers, differently for each salt."""
    x = (x + FACTORS[salt]) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(4)
def powers(salt: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of a factor and of its inverse modulo 2**64."""
    both = np.ones((2, length), np.uint64)
    both[0, 1:], both[1, 1:] = FACTORS[salt], np.uint64(pow(int(FACTORS[salt]), -1, 1 << 64))
    return tuple(np.multiply.accumulate(row) for row in both)


def fingerprints(values: np.ndarray, width: int, salt: int) -> np.ndarray:
    """A number for each run of `width` values; equal runs have equal numbers wherever they begin."""
    up, down = powers(salt, 1 << int(len(values)).bit_length())
    sums = np.append(np.uint64(0), np.cumsum(mixed(values.view(np.uint64), salt) * up[:len(values)]))
    return mixed((sums[width:] - sums[:-width]) * down[:len(values) - width + 1], salt)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each `width` neighbours, from minima over half as many."""
    reach = 1
    while reach * 2 <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:len(values) - (width - reach)], values[width - reach:])


class Windows:
    """The windows that begin in one chunk of a recording."""

    def __init__(self, rows: pd.DataFrame, chunk_steps: int, chunk: int) -> None:
        step, first = np.unique(rows["step"].to_numpy(np.int64), return_index=True)
        value = rows["anglez"].to_numpy(np.float64)[first] + 0.0  # turns -0 into 0
        self.step, self.value = step, value
        places = max(0, len(step) - WINDOW + 1)
        count = lambda flags: np.append(0, np.cumsum(flags))
        unread, changes = count(~np.isfinite(value)), count(value[1:] != value[:-1])
        self.whole = ((step[WINDOW - 1:] == step[:places] + WINDOW - 1) & (unread[WINDOW:] == unread[:places])
                      & (changes[WINDOW - 1:] > changes[:places]) & (step[:places] // chunk_steps == chunk)) if places else np.zeros(0, bool)
        self.changes = changes

    def anchors(self) -> np.ndarray:
        """The fingerprint that represents each window; runs of one repeated value represent none."""
        found = fingerprints(self.value, ANCHOR, 0)
        found[self.changes[ANCHOR - 1:] == self.changes[:len(found)]] = np.iinfo(np.uint64).max
        return sliding_min(found, WINDOW - ANCHOR + 1)

    def anchor_places(self) -> np.ndarray:
        """Fingerprints of the anchors, once for each place where one stands."""
        if not self.whole.any():
            return np.zeros(0, np.int64)
        chosen, runs = self.anchors(), fingerprints(self.value, ANCHOR, 0)
        wanted = np.unique(chosen[self.whole])
        place = np.minimum(np.searchsorted(wanted, runs), len(wanted) - 1)
        return runs[wanted[place] == runs].view(np.int64)

    def copies(self, repeated: np.ndarray) -> pd.DataFrame:
        """Step and fingerprint of the windows whose anchor is among `repeated`."""
        if not self.whole.any() or not len(repeated):
            return pd.DataFrame({"step": np.zeros(0, np.int64), "high": np.zeros(0, np.int64), "low": np.zeros(0, np.int64)})
        found = np.flatnonzero(self.whole & np.isin(self.anchors().view(np.int64), repeated))
        high, low = (fingerprints(self.value, WINDOW, salt)[found].view(np.int64) for salt in (0, 1))
        return pd.DataFrame({"step": self.step[found], "high": high, "low": low})


def repeated_windows(samples: DataFrame, params: GridParams = DEFAULT_PARAMS) -> DataFrame:
    """(source, series_id, chunk, step, high, low): each window that may be a copy, and its fingerprint."""
    size = params.chunk_steps
    chunk = F.floor(F.col("step") / size)
    # The first samples of a chunk also end the windows of the chunk before.
    chunks = F.when(F.pmod("step", F.lit(size)) < WINDOW - 1, F.array(chunk, chunk - 1)).otherwise(F.array(chunk))
    key = [*RECORDING, "chunk"]
    placed = samples.select(*RECORDING, "step", "anglez", F.explode(chunks).alias("chunk")).repartition(*key)

    def anchor_places(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        found = Windows(rows, size, key[2]).anchor_places()
        return pd.DataFrame({"source": key[0], "series_id": key[1], "chunk": key[2], "anchor": found})

    def copies(key: tuple, rows: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        found = Windows(rows, size, key[2]).copies(anchors["anchor"].to_numpy(np.int64))
        return found.assign(source=key[0], series_id=key[1], chunk=key[2])[["source", "series_id", "chunk", "step", "high", "low"]]

    schema = "source string, series_id string, chunk long"
    anchors = placed.groupBy(*key).applyInPandas(anchor_places, f"{schema}, anchor long").checkpoint()
    twice = anchors.groupBy("anchor").count().where("count > 1").select("anchor")
    wanted = anchors.distinct().join(twice, "anchor").toDF("anchor", *key)
    return placed.groupBy(*key).cogroup(wanted.groupBy(*key)).applyInPandas(copies, f"{schema}, step long, high long, low long")


def copied_stretches(samples: DataFrame, params: GridParams = DEFAULT_PARAMS) -> DataFrame:
    """Each maximal run of samples that lie in windows occurring elsewhere too, originals included.

    samples: source, series_id, step, anglez; repeated rows count once. A window needs a finite reading at every
    step and at least two different ones. places: how many other windows equal the run's first one; the other_*
    columns name the first of those.
    """
    windows = repeated_windows(samples, params).checkpoint()
    place, same = F.struct(*RECORDING, "step"), ["high", "low"]
    classes = windows.groupBy(*same).agg(F.count(F.lit(1)).alias("windows"), F.min(place).alias("first")).where("windows > 1")
    found = windows.join(classes, same)
    spread = (ordered_scan(found, RECORDING, "chunk", ["step"], lag_cols=["step"])
              .withColumn("begins", (F.coalesce(F.col("step") > F.col("prev_step") + WINDOW, F.lit(True))).cast("long")))
    runs = (ordered_scan(spread.drop("prev_step"), RECORDING, "chunk", ["step"], sum_cols=["begins"])
            .groupBy(*RECORDING, "cum_begins")
            .agg(F.min("step").alias("first_step"), (F.max("step") + WINDOW - 1).alias("last_step"),
                 F.min_by(F.struct(*same, "windows", "first"), "step").alias("w")).select(*RECORDING, "first_step", "last_step", "w.*"))
    is_first = F.col("first") == F.struct(*RECORDING, F.col("first_step").alias("step"))
    # A run that begins with the first window of its kind needs the second one, which only these few kinds are asked for.
    asked = runs.where(is_first).select(*same, "first").toDF("high", "low", "first")
    seconds = (windows.join(asked, same).where(place != F.col("first")).groupBy(*same).agg(F.min(place).alias("second")))
    other = F.when(is_first, F.col("second")).otherwise(F.col("first"))
    return (runs.join(seconds, same, "left").withColumn("other", other)
            .select(*RECORDING, "first_step", "last_step", (F.col("windows") - 1).alias("places"), F.col("other.source").alias("other_source"),
                    F.col("other.series_id").alias("other_series_id"), F.col("other.step").alias("other_step")))
