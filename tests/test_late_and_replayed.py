"""Results that must not depend on batch sizes, replays or the session time zone."""

import datetime as dt
import shutil

import numpy as np
from pyspark.sql import functions as F

from pawprint.functions.timestamps import parse_utc, utc_date, utc_stamp
from pawprint.plans.report import late_run_files
from pawprint.sources.run_files import scan_run_files


def _time(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def test_late_files_look_back_over_all_earlier_landings(spark):
    rows = [("a_b_20260310000000.json", "2026-03-10T00:05"), ("a_b_20260301000000.json", "2026-03-10T00:05"),
            ("a_b_20260302000000.json", "2026-03-10T00:06"), ("a_b_20260309000000.json", "2026-03-10T00:06"),
            ("a_b_20260308235959.json", "2026-03-12T09:00"), ("a_b_20260309000001.json", "2026-03-12T09:00"), ("no_time.json", "2026-03-13T00:00")]
    files = spark.createDataFrame([(n, "{}", _time(t)) for n, t in rows], "file_name string, body string, landed_at timestamp")
    found = {r.file_name: r.lateness_seconds for r in late_run_files(files.repartition(3)).collect()}
    assert found == {"a_b_20260302000000.json": 8 * 86400, "a_b_20260308235959.json": 86401}


def test_utc_times_in_a_zone_with_daylight_saving(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        for text in ("20260308023000", "20261101013000", "20260308000000"):
            ts = parse_utc(F.lit(text), "yyyyMMddHHmmss")
            row = spark.range(1).select(F.unix_seconds(ts), utc_stamp(ts), utc_date(ts).cast("string")).first()
            assert row[0] == int(dt.datetime.strptime(text + "+0000", "%Y%m%d%H%M%S%z").timestamp())
            assert (row[1], row[2].replace("-", "")) == (text, text[:8])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_last_value_of_a_repeated_key_counts(spark):
    files = spark.createDataFrame([("a_b_20260310000000.json", '[{"error": 1, "class1": "pug", "error": 0.25}]')], "file_name string, body string")
    row = scan_run_files(files).first()
    assert (row["class1"], row["error"]) == ("pug", 0.25)
