"""Parameters of the feature job.

The defaults describe the wrist sensor this job was written for: one sample every
5 seconds, a two hour window to impute unscored event bounds, and eleven proximity
bands around each event.
"""

from __future__ import annotations

from dataclasses import dataclass

# Proximity bands around an event: outer radius in samples and the score of the band.
# A sample at distance d from an event is in the first band whose radius is >= d.
DEFAULT_BAND_RADII = (1, 12, 36, 60, 90, 120, 150, 180, 240, 300, 360)
DEFAULT_BAND_SCORES = (11, 10, 9, 8, 7, 6, 5, 4, 3, 2, 1)

# Days of month the single-recording study run keeps before the cross-day steps.
DEFAULT_STUDY_DAYS = (14, 15, 16)


@dataclass(frozen=True)
class GridParams:
    """Settings shared by every operator.

    step_seconds: seconds between two samples.
    impute_hours: length given to an event interval whose other bound is unknown.
    band_radii / band_scores: proximity bands, innermost first.
    event_score: score of the sample an event lands on.
    repeat_threshold: a slot counts as filler once more than this many days repeated.
    chunk_days: length of the step ranges that split a recording for ordered scans, so
        one long recording is spread over many tasks.
    chunk_nights: same for the event log, in nights.
    chunk_steps_override: exact chunk length in steps, when set (used to test chunk edges).
    """

    step_seconds: int = 5
    impute_hours: int = 2
    band_radii: tuple[int, ...] = DEFAULT_BAND_RADII
    band_scores: tuple[int, ...] = DEFAULT_BAND_SCORES
    event_score: int = 11
    repeat_threshold: int = 2
    chunk_days: int = 32
    chunk_nights: int = 4096
    chunk_steps_override: int = 0

    def __post_init__(self) -> None:
        if 86400 % self.step_seconds:
            raise ValueError("step_seconds must divide a day")
        if len(self.band_radii) != len(self.band_scores):
            raise ValueError("band_radii and band_scores differ in length")
        if list(self.band_radii) != sorted(set(self.band_radii)) or self.band_radii[0] < 1:
            raise ValueError("band_radii must be increasing and positive")

    @property
    def slots_per_day(self) -> int:
        return 86400 // self.step_seconds

    @property
    def steps_per_hour(self) -> int:
        return 3600 // self.step_seconds

    @property
    def chunk_steps(self) -> int:
        return self.chunk_steps_override or self.chunk_days * self.slots_per_day

    def bands(self) -> list[tuple[int, int, int]]:
        """(score, lo, hi) per band: it covers distances lo < d <= hi."""
        out = []
        lo = 0
        for hi, score in zip(self.band_radii, self.band_scores):
            out.append((score, lo, hi))
            lo = hi
        return out


DEFAULT_PARAMS = GridParams()
