import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesloom.functions import (
    date_spine,
    derive_email,
    email_status,
    feed_filename,
    file_day,
    money_from_text,
    reseller_from_filename,
    surrogate_key,
    truncated_int_from_text,
    utc_date,
)


def one(spark, col):
    return spark.range(1).select(col.alias("v")).first().v


def test_surrogate_key_matches_existing_warehouse_keys(spark):
    assert one(spark, surrogate_key(F.lit(1003), F.lit(None).cast("string"))) == "ebf694559bacb4a61c954983b9871106"


def test_feed_filename_puts_day_before_month(spark):
    name = feed_filename(F.lit(dt.date(2024, 7, 1)), F.lit(1003), F.lit("csv"))
    assert one(spark, name) == "DailySales_20240107_1003.csv"
    assert one(spark, file_day(F.lit("DailySales_20240107_1003.csv"))) == dt.date(2024, 7, 1)


def test_reseller_from_filename_reads_base_names_and_fails_on_bad_ones(spark):
    assert one(spark, reseller_from_filename(F.lit("DailySales_20240107_1003.csv"))) == 1003
    with pytest.raises(Exception):
        one(spark, reseller_from_filename(F.lit("DailySales.csv")))


def test_number_coercions(spark):
    assert one(spark, truncated_int_from_text(F.lit("3.7"))) == 3
    assert one(spark, truncated_int_from_text(F.lit("-3.7"))) == -3
    assert one(spark, truncated_int_from_text(F.lit("abc"))) is None
    assert one(spark, money_from_text(F.lit("18.299999999999997"))) == Decimal("18.30")
    assert one(spark, money_from_text(F.lit("0.125"))) == Decimal("0.13")
    assert one(spark, money_from_text(F.lit("10000000000.00"))) is None


def test_date_spine_never_counts_down(spark):
    bounds = spark.createDataFrame([(dt.date(2024, 6, 3), dt.date(2024, 6, 1))], "a date, b date")
    assert date_spine(bounds, F.col("a"), F.col("b")).count() == 0
    assert date_spine(bounds, F.col("b"), F.col("a")).count() == 3


def test_emails(spark):
    rows = [
        ("Ann", "Lee", "ann.lee@Mail.example", "ok"),
        (" Ann ", "Lee", "ANN.LEE@mail.example", "ok"),
        ("Ann", "Lee", "alee@mail.example", "nonstandard"),
        ("Ann", None, "ann.lee@mail.example", "nonstandard"),
        ("Ann", "Lee", "ann@lee@mail", "malformed"),
        ("Ann", "Lee", "@mail", "malformed"),
        ("Ann", "Lee", None, "missing"),
    ]
    df = spark.createDataFrame(rows, "f string, l string, e string, want string")
    got = df.select(email_status(F.col("f"), F.col("l"), F.col("e")).alias("s"), "want").collect()
    assert [r.s for r in got] == [r.want for r in got]
    derived = df.select(derive_email(F.col("f"), F.col("l"), F.col("e")).alias("d")).collect()
    assert derived[0].d == "Ann.Lee@Mail.example" and derived[6].d is None


def test_utc_date_ignores_the_session_zone(spark):
    instant = dt.datetime(2024, 6, 1, 23, 30, tzinfo=dt.timezone.utc)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Australia/Sydney")
        assert one(spark, utc_date(F.lit(instant))) == dt.date(2024, 6, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
