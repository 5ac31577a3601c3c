"""Session settings and shared work folders."""

from __future__ import annotations

from tillpoint import session
from tillpoint.functions.timefns import day_bounds, instant


def test_work_folders_live_under_the_checkpoint_dir(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    a, b = session.work_dir(spark, "job"), session.work_dir(spark, "job")
    assert a != b
    assert a.startswith(f"{root.rstrip('/')}/tillpoint/job/")


def test_prepare_pins_utc_and_keeps_other_settings(spark):
    before = spark.conf.get("spark.checkpoint.dir")
    session.prepare(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "true"
    assert spark.conf.get("spark.checkpoint.dir") == before


def test_instants_and_day_bounds():
    start, end = day_bounds("2026-12-31 23:59:59")
    assert start.isoformat() == "2026-12-31T00:00:00+00:00"
    assert end.isoformat() == "2027-01-01T00:00:00+00:00"
    assert instant("2027-01-01T00:00:00.750Z").microsecond == 750000
