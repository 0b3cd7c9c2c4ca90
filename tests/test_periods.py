"""Month keys, UTC days and snapshot labels."""

import datetime as dt


from ledgerlake.functions.periods import (
    is_valid_month, month_number_label, month_year_label, prior_month_key, snapshot_labels, utc_day,
)


def test_month_keys(spark):
    df = spark.createDataFrame([(202201,), (202203,), (202212,), (202213,), (202200,), (None,), (101,)], "m int")
    rows = df.select("m", prior_month_key("m").alias("p"), is_valid_month("m").alias("v"),
                     month_year_label("m").alias("y"), month_number_label("m").alias("mm")).collect()
    got = {r["m"]: (r["p"], r["v"], r["y"], r["mm"]) for r in rows}
    assert got[202201] == (202112, True, "2022", "01")
    assert got[202203] == (202202, True, "2022", "03")
    assert got[202212] == (202211, True, "2022", "12")
    assert got[202213] == (None, False, None, None)
    assert got[202200] == (None, False, None, None)
    assert got[None] == (None, False, None, None)
    assert got[101][0] is None and got[101][1]


def test_utc_day_ignores_session_time_zone(spark):
    ts = dt.datetime(2022, 3, 1, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Tokyo", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert df.select(utc_day("t").alias("d")).first()["d"] == dt.date(2022, 3, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_snapshot_labels_are_utc():
    tz = dt.timezone(dt.timedelta(hours=2))
    labels = snapshot_labels(dt.datetime(2023, 1, 1, 1, 5, 9, tzinfo=tz))
    assert labels == {"year": "2022", "month": "12", "day": "31", "snapshot_id": "20221231T230509Z"}
    assert snapshot_labels(dt.datetime(2023, 3, 4, 5, 6, 7))["snapshot_id"] == "20230304T050607Z"
