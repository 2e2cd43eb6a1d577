"""The forecast of a week's load: its rows, what it may know, and its errors."""

import datetime as dt
import random

import pytest

from tests.conftest import data_dir
from tracescope import queries as Q
from tracescope.plans.forecast import hourly_load

SCHEMA = "processdate string, hour int, channelcode string, traces long"


def _rows(df):
    rows = df.collect()
    got = {(r.channelcode, r.processdate, r.hour): (r.forecast, r.traces) for r in rows}
    assert len(got) == len(rows)
    return got


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_errors_are_below_those_of_last_week(spark, sf):
    volume = Q.hourly_volume(spark, data_dir(sf)).cache()
    counted = {(r.channelcode, r.processdate, r.hour): r.traces for r in volume.where("hour is not null").collect()}
    got = _rows(hourly_load(volume, "20240403"))
    week = [f"202404{d:02}" for d in range(3, 10)]
    channels = {c for c, d, _ in counted if d < "20240403"}
    assert set(got) == {(c, d, h) for c in channels for d in week for h in range(24)}
    assert all(traces == counted.get(k, 0) and 0 <= f < 1e9 for k, (f, traces) in got.items())
    before = {d: (dt.datetime.strptime(d, "%Y%m%d") - dt.timedelta(days=7)).strftime("%Y%m%d") for d in week}
    repeated = sum((counted.get((c, before[d], h), 0) - t) ** 2 for (c, d, h), (_, t) in got.items())
    assert sum((f - t) ** 2 for f, t in got.values()) < 0.8 * repeated
    # What comes later never changes a forecast.
    past = _rows(hourly_load(volume.where("processdate < '20240403'"), "20240403"))
    assert {k: f for k, (f, _) in past.items()} == pytest.approx({k: f for k, (f, _) in got.items()})


def test_a_steady_week_is_repeated(spark):
    first = dt.date(2024, 3, 4)
    rows = [((first + dt.timedelta(days=d)).strftime("%Y%m%d"), h, None, 100 * (1 + d % 7) * (h - 8))
            for d in range(28) for h in range(9, 18)] + [("20240305", None, None, 999), ("20230101", 5, "old", 7)]
    random.Random(1).shuffle(rows)
    got = _rows(hourly_load(spark.createDataFrame(rows, SCHEMA), "20240401"))
    assert len(got) == 2 * 168
    for (channel, day, hour), (f, traces) in got.items():
        place = (dt.datetime.strptime(day, "%Y%m%d").date() - first).days % 7
        expected = 100 * (1 + place) * (hour - 8) if channel is None and 9 <= hour < 18 else 0
        assert f == pytest.approx(expected) and traces == 0


def test_short_and_empty_histories(spark):
    got = _rows(hourly_load(spark.createDataFrame([("20240402", 10, "1", 7)], SCHEMA), "20240403"))
    assert len(got) == 168 and got["1", "20240409", 10][0] == pytest.approx(7) and got["1", "20240403", 10][0] == pytest.approx(7)
    assert hourly_load(spark.createDataFrame([("20240403", 10, "1", 7)], SCHEMA), "20240403").collect() == []
