"""Probability of being awake at every sample, from the whole course of movement around it.

A hidden Markov model with the states asleep and awake: how often a state is left is counted on
labelled recordings, and so is how much the arm moves in each state. The probability at a
sample takes in all samples before and after it, so it needs a pass in both directions.

A pass multiplies one small matrix for each sample. Products can be grouped at will, so a recording is cut into
chunks: each gives the product of its matrices, these few are combined in order, and every chunk
then works out its samples from what comes in on both sides. Inside a chunk the same idea
runs on blocks, which numpy takes one step at a time, all blocks at once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from actigrid.operators.sequence import ordered_scan

MOVEMENT_LEVELS = (0.1, 0.3, 1.0, 3.0, 10.0)  # degrees between two samples
NO_SYMBOL = len(MOVEMENT_LEVELS) + 1
KEY = ("series_id", "_chunk")


def movement_symbol() -> Column:
    """How many levels a sample's angle change reaches, or NO_SYMBOL where it has no finite one."""
    change = F.col("diff_anglez")
    reached = sum(((change >= level).cast("int") for level in MOVEMENT_LEVELS), F.lit(0))
    finite = (F.col("mask") == 1) & ~F.isnan(change) & (change < float("inf"))
    return F.when(finite, reached).otherwise(NO_SYMBOL)


def step_matrices(labelled: DataFrame) -> np.ndarray:
    """For each symbol, the matrix of its chances in both states times those of the next state.

    labelled: series_id, _chunk, step, symbol, target (1 awake, 0 asleep, else unknown). Every count starts at one,
    so that nothing is impossible. Without a symbol, only the states' changes count.
    """
    scanned = ordered_scan(labelled, ["series_id"], "_chunk", ["step"], lead_cols=["target"])
    known, counts, changes = scanned.where("target IN (0, 1)"), np.ones((2, NO_SYMBOL)), np.ones((2, 2))
    following = F.when(F.col("next_target").isin(0, 1), F.col("next_target"))
    for row in known.groupBy("target", "symbol", following.alias("following")).count().collect():  # at most 42 rows
        if row.symbol != NO_SYMBOL:
            counts[row.target, row.symbol] += row["count"]
        if row.following is not None:
            changes[row.target, row.following] += row["count"]
    chance = np.hstack([counts / counts.sum(1, keepdims=True), np.ones((2, 1))])
    return chance.T[:, :, None] * (changes / changes.sum(1, keepdims=True))


def scaled(x: np.ndarray, axes: int = 1) -> np.ndarray:
    """Divide by the sum over the last axes; only proportions matter, and long products would vanish."""
    return x / x.sum(tuple(range(-axes, 0)), keepdims=True)


def in_blocks(symbols: np.ndarray, matrices: np.ndarray) -> np.ndarray:
    """The samples' matrices in blocks of about as many samples as there are blocks, filled up with unit matrices."""
    length = max(1, int(np.sqrt(len(symbols))))
    filled = np.full(-(-len(symbols) // length) * length, len(matrices))
    filled[:len(symbols)] = symbols
    return np.concatenate([matrices, np.eye(2)[None]])[filled.reshape(-1, length)]


def products(blocks: np.ndarray) -> np.ndarray:
    """The product of each block's matrices."""
    total = np.broadcast_to(np.eye(2), (len(blocks), 2, 2))
    for place in range(blocks.shape[1]):
        total = scaled(total @ blocks[:, place], 2)
    return total


def both_sides(steps: np.ndarray, before: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each of a row of matrices, what comes in from its left and from its right."""
    left, right = np.empty((len(steps), 2)), np.empty((len(steps), 2))
    for place in range(len(steps)):
        left[place], before = before, scaled(before @ steps[place])
    for place in reversed(range(len(steps))):
        right[place], after = after, scaled(steps[place] @ after)
    return left, right


def awake_probability(symbols: np.ndarray, matrices: np.ndarray, before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Chance of being awake at each sample of a chunk, given what comes in from the chunks on both sides."""
    blocks = in_blocks(symbols, matrices)
    left, right = both_sides(products(blocks), before, after)
    ahead = np.empty((*blocks.shape[:2], 2))
    for place in range(blocks.shape[1]):
        ahead[:, place] = left
        left = scaled((left[:, None] @ blocks[:, place])[:, 0])
    for place in reversed(range(blocks.shape[1])):
        right = scaled((blocks[:, place] @ right[:, :, None])[:, :, 0])
        ahead[:, place] *= right
    return scaled(ahead)[..., 1].reshape(-1)[:len(symbols)]


def awake_probabilities(samples: DataFrame, matrices: np.ndarray) -> DataFrame:
    """(series_id, step, p_awake) for samples (series_id, _chunk, step, symbol), one row for each step of a recording.

    Both states are equally likely at first. Samples follow one another by step, whatever lies between.
    """
    def product(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        total = products(in_blocks(rows.sort_values("step")["symbol"].to_numpy(), matrices))
        while len(total) > 1:
            total = products(total[None])
        return pd.DataFrame({"series_id": [key[0]], "_chunk": [key[1]], "product": [total.ravel().tolist()]})

    def carry(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("_chunk")
        left, right = both_sides(np.stack(rows["product"].to_list()).reshape(-1, 2, 2), np.full(2, 0.5), np.full(2, 0.5))
        return rows[["series_id", "_chunk"]].assign(before=list(left), after=list(right))

    def probability(key: tuple, rows: pd.DataFrame, sides: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("step")
        found = awake_probability(rows["symbol"].to_numpy(), matrices, sides["before"].iloc[0], sides["after"].iloc[0])
        return pd.DataFrame({"series_id": key[0], "step": rows["step"], "p_awake": found})

    chunk = "series_id string, _chunk long"
    # One row for each chunk, so that a recording's rows are few even after decades.
    sides = (samples.groupBy(*KEY).applyInPandas(product, f"{chunk}, product array<double>")
             .groupBy("series_id").applyInPandas(carry, f"{chunk}, before array<double>, after array<double>"))
    return samples.groupBy(*KEY).cogroup(sides.groupBy(*KEY)).applyInPandas(probability, "series_id string, step long, p_awake double")
