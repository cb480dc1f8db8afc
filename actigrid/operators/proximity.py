"""Graded closeness-to-event target.

Every sample an event lands on (an anchor) marks the samples up to the outermost band
radius before and after it, band by band: band i covers distances lo_i < d <= hi_i,
measured in positions (gaps in steps do not count).  A band is lost whole for an anchor
whose band edge, anchor -+ hi_i, lies outside the recording.  Several anchors marking a
sample in the same band and side count once; different bands and sides add up.

Anchors are sparse (about two per recording day), so the marks are generated by
exploding each anchor into its bands (at most 2 * outer radius rows per anchor) and
joined to the samples on (series_id, position), instead of sliding 22 windows over
every sample.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from actigrid.params import DEFAULT_PARAMS, GridParams

BEFORE = "before"
AFTER = "after"
MARK_COLUMNS = ["series_id", "_chunk", "pos", "side", "band", "band_score"]


def _bands_column(params: GridParams):
    return F.array(*[F.struct(F.lit(band).alias("band"), F.lit(score).alias("score"), F.lit(lo).alias("lo"), F.lit(hi).alias("hi"))
                     for band, (score, lo, hi) in enumerate(params.bands())])


def _locate_chunks(marks: DataFrame, chunks: DataFrame) -> DataFrame:
    """Give marks the step chunk holding their position.

    Positions are contiguous across a recording's non-empty chunks, so a position belongs
    to the last chunk whose first position is at or before it.  Only marks that left
    their anchor's chunk come here (a few per chunk edge), so the window per recording
    holds the recording's chunk starts and those marks only.
    """
    starts = chunks.select("series_id", F.col("chunk_base").alias("pos"), "_chunk",
                           F.lit(0).alias("_is_mark"), F.lit(None).cast("int").alias("band"),
                           F.lit(None).cast("int").alias("band_score"), F.lit(None).cast("string").alias("side"))
    probes = marks.select("series_id", "pos", F.lit(None).cast("bigint").alias("_chunk"),
                          F.lit(1).alias("_is_mark"), "band", "band_score", "side")
    w = (Window.partitionBy("series_id").orderBy("pos", "_is_mark")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (starts.unionByName(probes)
            .withColumn("_chunk", F.last("_chunk", ignorenulls=True).over(w))
            .where(F.col("_is_mark") == 1)
            .select(*MARK_COLUMNS))


def band_marks(labelled: DataFrame, chunks: DataFrame, sides: tuple[str, ...] = (BEFORE, AFTER),
               params: GridParams = DEFAULT_PARAMS) -> DataFrame:
    """One row per distinct mark (position, side, band), hash-partitioned by (series_id, _chunk).

    labelled: label_samples(..., with_chunks=True) rows; anchors are those with ev_sw.
    chunks: its per-chunk table.  Each mark takes its anchor's chunk or, past the chunk's
    edge, the chunk found by _locate_chunks.
    """
    anchors = (labelled.where(F.col("ev_sw").isNotNull())
               .select("series_id", "_chunk", F.col("pos").alias("_anchor"), "n_rows",
                       "chunk_base", "chunk_rows")
               .repartition("series_id"))  # few rows, found once for the marks on either side of a chunk's edge
    side_list = F.array(*[F.lit(x) for x in sides])
    banded = (anchors.select("*", F.explode(_bands_column(params)).alias("b"))
              .select("*", F.explode(side_list).alias("side")))
    edge_ok = (F.when(F.col("side") == BEFORE, F.col("_anchor") - F.col("b.hi") >= 0)
               .otherwise(F.col("_anchor") + F.col("b.hi") <= F.col("n_rows") - 1))
    sign = F.when(F.col("side") == BEFORE, F.lit(-1)).otherwise(F.lit(1))
    marks = (banded.where(edge_ok)
             .select("series_id", "_chunk", "chunk_base", "chunk_rows", "_anchor", "side",
                     sign.alias("_sign"), "b.band", F.col("b.score").cast("int").alias("band_score"),
                     F.explode(F.sequence(F.col("b.lo") + 1, F.col("b.hi"))).alias("_d"))
             .withColumn("pos", F.col("_anchor") + F.col("_sign") * F.col("_d")))
    inside = (F.col("pos") >= F.col("chunk_base")) & (F.col("pos") < F.col("chunk_base") + F.col("chunk_rows"))
    local = marks.where(inside).select(*MARK_COLUMNS)
    crossing = _locate_chunks(marks.where(~inside), chunks)
    return local.unionByName(crossing).repartition("series_id", "_chunk").dropDuplicates(MARK_COLUMNS)


def _attach(labelled: DataFrame, marks: DataFrame, column: str) -> DataFrame:
    """Add `column` of marks (one row per marked position) to the samples, without shuffling them.

    The marks are unioned into the samples' partitioning by (series_id, _chunk).
    """
    rows = labelled.withColumn(column, F.lit(None).cast(marks.schema[column].dataType))
    extra = marks.select(*[F.col(c) if c in marks.columns else F.lit(None).cast(rows.schema[c].dataType).alias(c)
                           for c in rows.columns])
    both = rows.withColumn("_is_mark", F.lit(False)).unionByName(extra.withColumn("_is_mark", F.lit(True)))
    along = Window.partitionBy("series_id", "_chunk").orderBy("pos", F.col("_is_mark").desc())  # a mark comes right before its sample
    return (both.withColumn(column, F.when(F.lag("pos").over(along) == F.col("pos"), F.lag(column).over(along)))
            .where(~F.col("_is_mark")).drop("_is_mark"))


def with_proximity(labelled: DataFrame, chunks: DataFrame, params: GridParams = DEFAULT_PARAMS) -> DataFrame:
    """Add target_sw = event score on anchors + the scores of all bands of both sides; 0 becomes null."""
    totals = (band_marks(labelled, chunks, params=params).groupBy("series_id", "_chunk", "pos")
              .agg(F.sum("band_score").cast("bigint").alias("_band")))
    zero = F.lit(0).cast("bigint")
    total = F.coalesce(F.col("ev_sw").cast("bigint"), zero) + F.coalesce(F.col("_band"), zero)
    return _attach(labelled, totals, "_band").withColumn("target_sw", F.nullif(total, zero)).drop("_band")


def marked_samples(labelled: DataFrame, chunks: DataFrame, side: str, params: GridParams = DEFAULT_PARAMS) -> DataFrame:
    """(series_id, step, band_score): one row per sample and band that marks it on one side of an event."""
    scores = (band_marks(labelled, chunks, (side,), params).groupBy("series_id", "_chunk", "pos")
              .agg(F.collect_list("band_score").alias("_scores")))
    return (_attach(labelled, scores, "_scores")
            .select("series_id", "step", F.explode("_scores").alias("band_score")))


def without_proximity(labelled: DataFrame) -> DataFrame:
    """Same columns as with_proximity for a recording without events."""
    return labelled.withColumn("target_sw", F.lit(None).cast("bigint"))
