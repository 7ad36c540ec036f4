"""County jobs on small made-up rows with known results, and nearest places against brute force."""

import datetime as dt
import math
import random

import pytest

from panelkit.operators.geo import nearest_places
from panelkit.plans.county import cases_reconciliation, day_headers, filled_wastewater, weekly_county_cases


def plain_distance(a, b):
    (x1, y1), (x2, y2) = [tuple(map(math.radians, p)) for p in (a, b)]
    return 6371 * math.acos(min(1, max(-1, math.sin(x1) * math.sin(x2) + math.cos(x1) * math.cos(x2) * math.cos(y1 - y2))))


@pytest.mark.parametrize("reach", [50.0, 3000.0, 30_000.0])
def test_nearest_places_equal_brute_force(spark, reach):
    rng = random.Random(9)

    def place():
        return rng.choice([(rng.uniform(-90, 90), rng.uniform(-180, 180)), (rng.uniform(88, 90), rng.uniform(-180, 180)), (rng.uniform(30, 31), rng.choice([-1, 1]) * rng.uniform(179, 180))])

    sources = [(g, f"s{i}", *place()) for g in (1, 2) for i in range(30)]
    wanted = [(g, f"w{i}", *place()) for g in (1, 2) for i in range(30)] + [(1, "nowhere", None, None), (3, "alone", 1.0, 1.0)]
    schema = "week int, code string, lat double, lon double"
    found = nearest_places(spark.createDataFrame(wanted, schema), spark.createDataFrame(sources, schema), "code", "week", reach).collect()
    assert len(found) == len(wanted)
    got = {(r.week, r.code): (r.nearest, r.distance_km) for r in found}
    assert got[1, "nowhere"] == got[3, "alone"] == (None, None)
    for g, code, *at in wanted[:-2]:
        distance, nearest = min((plain_distance(at, s[2:]), s[1]) for s in sources if s[0] == g)
        assert got[g, code] == (nearest, pytest.approx(distance, abs=1e-3))


WIDE = "uid long, fips string, province_state string, lat double, lon double, combined_key string, d_1_1_23 long, d_1_7_23 long, d_1_8_23 long, total long"


def test_reconciliation_takes_differences_across_columns(spark):
    wide = spark.createDataFrame(
        [(1, "39001.0", "Ohio", 0.0, 0.0, "a", 5, 9, 12, 1), (2, None, "Ohio", 0.0, 0.0, "b", 4, None, 3, 1), (3, "39003", "Ohio", 0.0, 0.0, "c", None, 1, 1, 1)], WIDE
    )
    states = spark.createDataFrame([("OH", "Ohio"), ("NY", "New York")], "state_code string, state_name string")
    day = dt.datetime(2023, 1, 8)
    rows = [("OH", day, 7), ("OH", day, 7), ("NY", day, 1), ("NYC", day, 2), ("PR", day, 5), ("oh", dt.datetime(2023, 1, 7), None)]
    cases = spark.createDataFrame(rows, "state string, end_date timestamp_ntz, new_cases long")
    got = {(r.date.day, r.state_name): tuple(r)[2:] for r in cases_reconciliation(cases, states, wide).collect()}
    assert got == {(8, "Ohio"): (7, 6, 3, 1, -1), (8, "New York"): (3, None, 0, 0, None), (7, "Ohio"): (None, None, 3, 3, None)}


def test_headers_and_missing_saturdays_come_from_the_schema(spark):
    wide = spark.createDataFrame([(1, "1001.0", "Alabama", 0.0, 0.0, "a", 1, 2, 3, 4)], WIDE)
    headers = {"d_1_1_23": dt.date(2023, 1, 1), "d_1_7_23": dt.date(2023, 1, 7), "d_1_8_23": dt.date(2023, 1, 8), "total": None}
    assert {r.header: r.date for r in day_headers(wide.limit(0)).collect()} == headers
    weeks = sorted(map(tuple, weekly_county_cases(wide, "2023-01-22").collect()))
    assert weeks == [(dt.date(2023, 1, d), "01001", None) for d in (7, 14, 21)]


def test_wastewater_comes_from_the_nearest_county_of_the_week(spark):
    rows = [(i, f"0100{i}", "Alabama", lat, 0.0, "x", 0, 0, 0, 0) for i, lat in ((1, 10.0), (2, 11.0), (3, 13.0))]
    rows += [(4, "90001", "Alabama", 11.0, 0.0, "pseudo-place", 0, 0, 0, 0), (9, "01002", "Alabama", 50.0, 0.0, "later row", 0, 0, 0, 0)]
    levels = [("01001", 2, 10.0), ("01001", 7, 20.0), ("01003", 7, 60.0), ("01003", 8, 50.0), ("99999", 20, 1.0), (None, 2, 99.0)]
    ww = spark.createDataFrame([(c, dt.date(2023, 1, d), v) for c, d, v in levels], "countyfips_wastewater string, date date, cdc_wastewater_percentile double")
    got = {(r.week_end.day, r.fips_code): (r.source_fips, round(r.distance_km), r.wastewater_percentile) for r in filled_wastewater(spark.createDataFrame(rows, WIDE), ww).collect()}
    assert got == {
        (7, "01001"): ("01001", 0, 15.0), (7, "01002"): ("01001", 111, 15.0), (7, "01003"): ("01003", 0, 60.0),
        (14, "01001"): ("01003", 334, 50.0), (14, "01002"): ("01003", 222, 50.0), (14, "01003"): ("01003", 0, 50.0),
    }
