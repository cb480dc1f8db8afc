"""Reference SQL (DuckDB dialect) stating what some jobs return.

`feature_grid.sql` holds the shared steps as the body of a WITH clause; every other
file in the folder is the final SELECT of one job, named after the job.  The SQL reads
the raw tables as views under their names.  The tests
run it with DuckDB on small tables and compare with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources

SQL_PACKAGE = "actigrid.plans.sql"
SHARED = "feature_grid"

SAMPLE_TABLES = ("accel_samples", "test_samples", "trial_samples")


def _read(name: str) -> str:
    return resources.files(SQL_PACKAGE).joinpath(f"{name}.sql").read_text()


def _unlabelled(table: str) -> str:
    """The shared steps over another table of samples, with an empty event log."""
    return (_read(SHARED).replace("FROM accel_samples", f"FROM {table}")
            .replace("FROM sleep_events", "FROM (SELECT * FROM sleep_events WHERE false) AS no_events"))


# The study window: the recording with the most distinct samples on days of month 14-16,
# and only those days, applied after the reading counter and before the cross-day steps.
STUDY_SCOPE = (
    "grid_scope AS (\n    SELECT * FROM grid_labelled",
    "grid_scope AS (\n    SELECT * FROM grid_labelled\n    WHERE \"day\" IN (14, 15, 16) AND series_id = (\n"
    "        SELECT series_id FROM typed_samples WHERE day(event_start) IN (14, 15, 16) GROUP BY series_id\n"
    "        ORDER BY count(DISTINCT step) DESC, series_id LIMIT 1)",
)


def available() -> list[str]:
    names = [p.name[:-4] for p in resources.files(SQL_PACKAGE).iterdir() if p.name.endswith(".sql")]
    return sorted([n for n in names if n != SHARED] + ["inference_feature_table", "reference_window_features"])


def load_sql(name: str) -> str:
    """Complete DuckDB statement for a job."""
    shared = _read(SHARED)
    if name == "inference_feature_table":
        shared, final = _unlabelled("test_samples"), _read("sleep_feature_table")
    elif name == "nonwear_recall":
        shared, final = _unlabelled("trial_samples"), _read(name)
    elif name == "rest_activity_rhythm":
        return "\nUNION ALL\n".join(f"SELECT '{table}' AS source, * FROM (WITH {_unlabelled(table)}\n{_read(name)})"
                                    for table in SAMPLE_TABLES)
    elif name == "reference_window_features":
        assert STUDY_SCOPE[0] in shared
        shared = shared.replace(*STUDY_SCOPE)
        final = _read("sleep_feature_table")
    else:
        final = _read(name)
    return f"WITH {shared}\n{final}"
