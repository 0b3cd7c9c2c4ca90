"""Text deliveries with broken lines. All lines are made up for the test."""

from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql import types as T

from ledgerlake.plans import extract
from ledgerlake.sources.files import read_checked_lines

SCHEMA = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("booked", T.DateType()), T.StructField("name", T.StringType())])
SOUND = {"1,2021-01-31,a": (1, date(2021, 1, 31), "a"), ",,": (None, None, None), '2,,"x, y"': (2, None, "x, y"), "3,2021-02-28, padded ": (3, date(2021, 2, 28), " padded ")}
BROKEN = ["4,2021-02-30,b", "5,2021-01-01", "6x,2021-01-01,c", "7,2021-01-01,d,", "", " ", "9999999999,,", ",", "," * 30_000, "8,not a date,"]


@pytest.fixture()
def delivery(tmp_path):
    folder = tmp_path / "incoming"
    folder.mkdir()
    (folder / "a b.csv").write_text("\n".join(["id,booked,name", *SOUND, *BROKEN[:5]]) + "\n")
    (folder / "second.csv").write_text("\r\n".join(["ID,Booked,Name", *BROKEN[5:], *SOUND]) + "\r\n")
    (folder / "other.csv").write_text("id,name,booked\n")
    return str(folder)


def test_every_line_is_typed_or_kept(spark, delivery):
    found = Counter(map(tuple, read_checked_lines(spark, delivery, SCHEMA).collect()))
    expected = [(file, *values, None) for file in ("a b.csv", "second.csv") for values in SOUND.values()]
    expected += [("a b.csv", None, None, None, line) for line in BROKEN[:5]] + [("second.csv", None, None, None, line) for line in BROKEN[5:]]
    assert found == Counter([*expected, ("other.csv", None, None, None, "id,name,booked")])


def test_landing_keeps_both_sides(spark, delivery, tmp_path):
    at = datetime(2023, 1, 2, 6)
    for _ in range(2):
        landed = extract.land_checked_lines(spark, delivery, SCHEMA, f"{tmp_path}/raw", "deliveries", at)
    assert landed.count() == 2 * len(SOUND) + len(BROKEN) + 1
    layout = extract.RawLayout(f"{tmp_path}/raw", "deliveries")
    assert spark.read.parquet(layout.latest).count() == spark.read.parquet(layout.snapshots).count() == 2 * len(SOUND)
    assert spark.read.parquet(f"{tmp_path}/raw/quarantine/deliveries/20230102T060000Z").count() == len(BROKEN) + 1


def test_lost_lines_stop_the_job(spark, delivery, tmp_path, monkeypatch):
    monkeypatch.setattr(extract, "read_checked_lines", lambda *args: read_checked_lines(*args).where("id IS NULL OR id != 2"))
    with pytest.raises(extract.LostLinesError):
        extract.land_checked_lines(spark, delivery, SCHEMA, f"{tmp_path}/raw", "deliveries", datetime(2023, 1, 2, 6))
