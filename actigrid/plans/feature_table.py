"""The per-sample sleep-detection feature table, end to end.

Plan shape:

1. samples + imputed events, hash-partitioned by (series_id, step chunk): repeats
   dropped, events attached, clock, angle change, mask, state labels, positions;
2. proximity marks joined on (series_id, position);
3. pads generated in place, then the grid hash-partitioned by (series_id, daily_step)
   for every cross-day and per-slot computation;
4. a per-slot summary of the labelled samples, windowed per recording, for the
   normalisation maxima.

The steps that look at the samples again (chunk summaries, marks, maxima) start from the
shuffled rows of step 1, so the samples are read and shuffled by chunk once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from actigrid.operators.events import prepare_events
from actigrid.operators.features import finish_features
from actigrid.operators.grid import day_label_columns, pad_to_whole_days
from actigrid.operators.proximity import with_proximity, without_proximity
from actigrid.operators.samples import label_samples
from actigrid.operators.slots import slot_stage
from actigrid.params import DEFAULT_PARAMS, GridParams
from actigrid.sources.tables import filter_series


def labelled_samples(samples: DataFrame, events: DataFrame | None,
                     params: GridParams = DEFAULT_PARAMS, whole_rows: bool = False) -> DataFrame:
    """Distinct samples with clock, labels, proximity target, change and mask.

    samples: typed samples (repeats allowed); events: typed events or None.
    whole_rows: see samples.attach_events.
    """
    imputed = prepare_events(events, params) if events is not None else None
    if imputed is None:
        return without_proximity(label_samples(samples, None, params))
    labelled, chunks = label_samples(samples, imputed, params, with_chunks=True, whole_rows=whole_rows)
    return with_proximity(labelled, chunks, params)


def whole_day_grid(samples: DataFrame, events: DataFrame | None,
                   params: GridParams = DEFAULT_PARAMS, whole_rows: bool = False) -> DataFrame:
    """Labelled samples padded to whole days, with calendar and day labels."""
    grid = pad_to_whole_days(labelled_samples(samples, events, params, whole_rows), params)
    return grid.withColumns(day_label_columns())


def feature_table(samples: DataFrame, events: DataFrame | None,
                  params: GridParams = DEFAULT_PARAMS, *,
                  days: Sequence[int] | None = None,
                  series: Sequence[str] | None = None) -> DataFrame:
    """The feature table: one row per grid row of every recording.

    days: keep only grid rows whose calendar day of month is listed, before the
    cross-day steps (labels, change and reading counter still use every day).
    series: keep only these recordings (pushed to the scans).
    """
    if series is not None:
        samples = filter_series(samples, list(series))
        events = filter_series(events, list(series)) if events is not None else None
    imputed = prepare_events(events, params) if events is not None else None
    labelled, chunks = label_samples(samples, imputed, params, with_chunks=True, whole_rows=True)
    unscored = without_proximity(labelled)
    scored = unscored if imputed is None else with_proximity(labelled, chunks, params)
    grid = pad_to_whole_days(scored, params)
    plain = pad_to_whole_days(unscored, params)  # the maxima need no closeness scores
    slotted = slot_stage(grid, tuple(days) if days is not None else None, params, plain, by_day=True)
    return finish_features(slotted.withColumns(day_label_columns()), params)  # text is added after all sorting
