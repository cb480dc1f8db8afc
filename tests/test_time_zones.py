"""Wall times and instants are the same in every session time zone."""

from __future__ import annotations

import pytest

from actigrid.functions.timeparse import instant_seconds, seconds_since_epoch, start_of_hour, wall_time


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Europe/Berlin"])
def test_times_do_not_depend_on_the_session(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        # Berlin skips 02:30 on the first day, New York on the second.
        times = spark.createDataFrame([("2019-03-31T02:30:07-0400",), ("2019-03-10T02:30:07-0500",)], "t string")
        rows = times.select(seconds_since_epoch(wall_time("t")), instant_seconds("t"),
                            start_of_hour(wall_time("t")).cast("string")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [tuple(r) for r in rows] == [(1553999407, 1554013807, "2019-03-31 02:00:00"), (1552185007, 1552203007, "2019-03-10 02:00:00")]
