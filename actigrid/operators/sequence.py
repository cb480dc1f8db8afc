"""Ordered scans along a recording that never put a whole recording in one task.

A window partitioned by the recording alone sends a recording that runs for years to
a single task.  Here the order key is cut into chunks: the window runs per
(recording, chunk), and what a chunk needs from the chunks before or after it (the
previous row's value, the last non-null value so far, the number of earlier rows, the
recording's first and last row) comes from a small per-chunk summary.  The summary has
one row per chunk, is windowed per recording, and is joined back on the same keys the
big side is already partitioned by, so the big side is shuffled once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ordered_scan(df: DataFrame, part: Sequence[str], chunk: str, order: Sequence[str], *,
                 lag_cols: Sequence[str] = (), lead_cols: Sequence[str] = (),
                 ffill_cols: Sequence[str] = (), sum_cols: Sequence[str] = (),
                 first_cols: Sequence[str] = (), last_cols: Sequence[str] = (),
                 position: str | None = None, total_rows: str | None = None,
                 chunk_bounds: bool = False):
    """Add ordered-scan columns, computed per `part` in `order`.

    chunk must be a column that never decreases along `order` within `part` (for
    example step div N).  The rows of one (part, chunk) must fit one task.

    Adds, for each name c:
      prev_c   value of c on the previous row (lag_cols), null on the first row;
      next_c   value on the next row (lead_cols), null on the last row;
      filled_c last non-null value of c up to and including this row (ffill_cols);
      cum_c    running sum of c up to and including this row (sum_cols);
      first_c  value on the part's first row (first_cols);
      last_c   value on the part's last row (last_cols);
    plus `position` (0-based row number in the part) and `total_rows` (rows in the part).

    With chunk_bounds, returns (rows, chunks): rows also carry chunk_base (position of
    the chunk's first row) and chunk_rows, and chunks is the per-chunk table
    (part, chunk, chunk_base, chunk_rows), one row per non-empty chunk.
    """
    part = list(part)
    order = list(order)
    keys = part + [chunk]
    # A plain number as the key lets Spark sum chunks up in a hash table; a struct would make it sort all rows.
    order_key = F.col(order[0]) if len(order) == 1 else F.struct(*[F.col(c) for c in order])

    w_chunk = Window.partitionBy(*keys).orderBy(*order)
    w_running = w_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    inner = df.withColumn("_rn", F.row_number().over(w_chunk))
    for c in lag_cols:
        inner = inner.withColumn(f"_lag_{c}", F.lag(c).over(w_chunk))
    for c in lead_cols:
        inner = inner.withColumn(f"_lead_{c}", F.lead(c).over(w_chunk))
    for c in ffill_cols:
        inner = inner.withColumn(f"_fill_{c}", F.last(c, ignorenulls=True).over(w_running))
    for c in sum_cols:
        inner = inner.withColumn(f"_sum_{c}", F.sum(c).over(w_running))

    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.max_by(c, order_key).alias(f"_end_{c}") for c in dict.fromkeys([*lag_cols, *last_cols])]
    aggs += [F.min_by(c, order_key).alias(f"_start_{c}") for c in dict.fromkeys([*lead_cols, *first_cols])]
    for c in ffill_cols:
        aggs.append(F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order_key))
                    .alias(f"_lastnn_{c}"))
    for c in sum_cols:
        aggs.append(F.sum(c).alias(f"_tot_{c}"))
    summary = df.groupBy(*keys).agg(*aggs)

    w_series = Window.partitionBy(*part).orderBy(chunk)
    w_before = w_series.rowsBetween(Window.unboundedPreceding, -1)
    w_all = Window.partitionBy(*part)
    s_cols = [F.col("_n"),
              F.coalesce(F.sum("_n").over(w_before), F.lit(0)).alias("_base")]
    s_cols += [F.lag(f"_end_{c}").over(w_series).alias(f"_before_{c}") for c in lag_cols]
    s_cols += [F.lead(f"_start_{c}").over(w_series).alias(f"_after_{c}") for c in lead_cols]
    for c in ffill_cols:
        s_cols.append(F.last(f"_lastnn_{c}", ignorenulls=True).over(w_before)
                      .alias(f"_carry_{c}"))
    for c in sum_cols:
        s_cols.append(F.sum(f"_tot_{c}").over(w_before).alias(f"_carrysum_{c}"))
    s_cols += [F.min_by(f"_start_{c}", chunk).over(w_all).alias(f"_series_first_{c}") for c in first_cols]
    s_cols += [F.max_by(f"_end_{c}", chunk).over(w_all).alias(f"_series_last_{c}") for c in last_cols]
    if total_rows:
        s_cols.append(F.sum("_n").over(w_all).alias("_series_n"))
    summary = summary.select(*keys, *s_cols)

    out = inner.join(summary, on=keys, how="inner")
    new_cols = []
    for c in lag_cols:
        new_cols.append(F.when(F.col("_rn") == 1, F.col(f"_before_{c}"))
                        .otherwise(F.col(f"_lag_{c}")).alias(f"prev_{c}"))
    for c in lead_cols:
        new_cols.append(F.when(F.col("_rn") == F.col("_n"), F.col(f"_after_{c}"))
                        .otherwise(F.col(f"_lead_{c}")).alias(f"next_{c}"))
    for c in ffill_cols:
        new_cols.append(F.coalesce(F.col(f"_fill_{c}"), F.col(f"_carry_{c}")).alias(f"filled_{c}"))
    for c in sum_cols:
        running = F.col(f"_sum_{c}")
        carried = F.col(f"_carrysum_{c}")
        new_cols.append(F.when(running.isNull(), carried)
                        .when(carried.isNull(), running)
                        .otherwise(running + carried).alias(f"cum_{c}"))
    for c in first_cols:
        new_cols.append(F.col(f"_series_first_{c}").alias(f"first_{c}"))
    for c in last_cols:
        new_cols.append(F.col(f"_series_last_{c}").alias(f"last_{c}"))
    if position:
        new_cols.append((F.col("_base") + F.col("_rn") - 1).alias(position))
    if total_rows:
        new_cols.append(F.col("_series_n").alias(total_rows))
    if chunk_bounds:
        new_cols += [F.col("_base").alias("chunk_base"), F.col("_n").alias("chunk_rows")]
    result = out.select(*df.columns, *new_cols)
    if not chunk_bounds:
        return result
    chunks = summary.select(*keys, F.col("_base").alias("chunk_base"), F.col("_n").alias("chunk_rows"))
    return result, chunks


def runs(df: DataFrame, part: Sequence[str], chunk: str, order: Sequence[str], *,
         same: Sequence[str] = (), flag: str | None = None,
         consecutive: str | None = None, run_col: str = "run_id") -> DataFrame:
    """Number maximal runs of rows that follow each other in `order` within `part`.

    A row continues the run of the row just before it when both rows pass `flag`
    (a boolean column; None means every row), every column in `same` is equal on both
    (null-safe), and, with `consecutive`, that column is exactly one more than on the
    previous row.  Rows failing `flag` get a null `run_col`; others get a run number that
    increases along the part.  Built on ordered_scan, so long recordings stay spread
    over many tasks.
    """
    tracked = list(dict.fromkeys(list(same) + ([consecutive] if consecutive else [])))
    work = df
    flag_col = "_run_flag"
    work = work.withColumn(flag_col, F.lit(True) if flag is None else F.coalesce(F.col(flag), F.lit(False)))
    scanned = ordered_scan(work, part, chunk, order, lag_cols=[flag_col, *tracked])
    cont = F.coalesce(F.col(f"prev_{flag_col}"), F.lit(False)) & F.col(flag_col)
    for c in same:
        cont = cont & F.col(f"prev_{c}").eqNullSafe(F.col(c))
    if consecutive:
        cont = cont & (F.col(consecutive) == F.col(f"prev_{consecutive}") + 1)
    start = (F.col(flag_col) & ~F.coalesce(cont, F.lit(False))).cast("long")
    started = scanned.withColumn("_run_start", start).drop(
        *[f"prev_{c}" for c in [flag_col, *tracked]])
    numbered = ordered_scan(started, part, chunk, order, sum_cols=["_run_start"])
    return (numbered.withColumn(run_col, F.when(F.col(flag_col), F.col("cum__run_start")))
            .drop("_run_start", "cum__run_start", flag_col))
