"""Command line: python -m actigrid.cli <job> [options].

Jobs:
  features    --samples PATH [--events PATH] [--events-format csv|parquet] --out PATH
              [--step-seconds 5] [--impute-hours 2] [--band-radii 1,12,...] [--band-scores 11,10,...]
              [--days 14,15,16] [--series ID,...]
  quarantine  --samples PATH --events PATH [--events-format csv|parquet] --out PATH
"""

from __future__ import annotations

import argparse

from actigrid.params import DEFAULT_PARAMS, GridParams
from actigrid.plans.jobs import run_feature_job, run_quarantine_job
from actigrid.session import build_session


def _ints(text: str | None):
    return tuple(int(x) for x in text.split(",")) if text else None


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="actigrid")
    parser.add_argument("job", choices=["features", "quarantine"])
    parser.add_argument("--samples", required=True)
    parser.add_argument("--events")
    parser.add_argument("--events-format", default="csv", choices=["csv", "parquet"])
    parser.add_argument("--out", required=True)
    parser.add_argument("--step-seconds", type=int, default=DEFAULT_PARAMS.step_seconds)
    parser.add_argument("--impute-hours", type=int, default=DEFAULT_PARAMS.impute_hours)
    parser.add_argument("--band-radii")
    parser.add_argument("--band-scores")
    parser.add_argument("--days")
    parser.add_argument("--series")
    parser.add_argument("--master")
    args = parser.parse_args(argv)
    params = GridParams(step_seconds=args.step_seconds, impute_hours=args.impute_hours,
                        band_radii=_ints(args.band_radii) or DEFAULT_PARAMS.band_radii,
                        band_scores=_ints(args.band_scores) or DEFAULT_PARAMS.band_scores)
    spark = build_session(args.master)
    if args.job == "features":
        run_feature_job(spark, args.samples, args.events, args.out, params, args.events_format,
                        days=_ints(args.days), series=args.series.split(",") if args.series else None)
    else:
        run_quarantine_job(spark, args.samples, args.events, args.out, args.events_format)


if __name__ == "__main__":
    main()
