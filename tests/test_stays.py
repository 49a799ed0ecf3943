"""Stay points against a plain loop. All positions here are made up for the tests."""

import datetime as dt
import math
import random

import numpy as np
import pytest

from tidewater.operators import stays
from tidewater.plans import locations

EPOCH = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
FIXES = "device_id string, ts timestamp, fix_id long, origin int, latitude double, longitude double"


def _metres(a, b):
    lat, to = math.radians(a[1]), math.radians(b[1])
    x = math.sin((to - lat) / 2) ** 2 + math.cos(lat) * math.cos(to) * math.sin(math.radians(b[2] - a[2]) / 2) ** 2
    return 2 * 6371008.8 * math.asin(min(1.0, math.sqrt(x)))


def plain_loop(fixes):
    """Stays of fixes ``(microseconds, latitude, longitude)`` in order."""
    out, at = [], 0
    while at < len(fixes):
        end = at + 1
        while end < len(fixes) and _metres(fixes[at], fixes[end]) <= 100:
            end += 1
        if fixes[end - 1][0] - fixes[at][0] >= 15 * 60 * 10 ** 6:
            out.append((fixes[at][0], fixes[end - 1][0], end - at, *fixes[at][1:]))
            at = end
        else:
            at += 1
    return out


def _walk(rng, n, longitude=8.5):
    """A device that lingers, drifts and jumps, with repeated times."""
    t, lat, lon, out = 0, 47.0, longitude, []
    pace = 0.0
    for _ in range(n):
        if rng.random() < 0.05:
            pace = rng.choice([0.0, 0.0, 2e-5, 5e-4])
        t += rng.choice([0, 1, 30, 60, 60, 300, 900]) * 10 ** 6
        lat += pace
        wobble = rng.gauss(0, 2e-4)
        east = lon + wobble
        out.append((t, lat + rng.gauss(0, 2e-4), east - 360 if east > 180 else east))
    return out


@pytest.mark.parametrize("seed", range(6))
def test_scan_in_pieces_equals_a_plain_loop(seed):
    rng = random.Random(seed)
    fixes = _walk(rng, 600, 179.9999 if seed == 5 else 8.5)
    scan, at = stays.Scan(), 0
    while at < len(fixes):
        step = rng.choice([0, 1, 2, 40, 200])
        part = fixes[at:at + step]
        scan = stays.Scan(scan.going_on, scan.later) if rng.random() < 0.5 and not scan.stays else scan
        scan.add(*(np.array([f[k] for f in part], kind) for k, kind in enumerate((np.int64, float, float))))
        at += step
    found = scan.stays + ([scan.going_on] if scan.going_on else [])
    assert found == plain_loop(fixes)
    assert found


def test_ranges_do_not_matter(spark):
    rng = random.Random(9)
    walks = {"a": _walk(rng, 900), "A": _walk(rng, 40), "still": [(k * 600 * 10 ** 6, 1.0, 2.0) for k in range(400)],
             "once": [(0, 1.0, 1.0)]}
    rows = [(d, EPOCH + dt.timedelta(microseconds=t), k, k % 2, lat, lon)
            for d, walk in walks.items() for k, (t, lat, lon) in enumerate(walk)]
    rng.shuffle(rows)
    start = int(EPOCH.timestamp()) * 10 ** 6
    expected = sorted((d, *s) for d, walk in walks.items() for s in plain_loop(walk))
    for limit in (10 ** 6, 120):
        found = stays.stay_points(spark.createDataFrame(rows, FIXES), limit).selectExpr(
            "device_id", f"unix_micros(arrived_at) - {start}", f"unix_micros(left_at) - {start}",
            "fixes", "latitude", "longitude")
        assert sorted(map(tuple, found.collect())) == expected


def test_ranges_hold_a_bounded_number_of_fixes():
    assert stays._range_starts([(1, 5), (2, 5), (3, 1), (9, 20), (10, 1)], 10) == [1, 3, 9, 10]
    assert stays._range_starts([], 10) == []


def test_no_fixes(spark):
    assert stays.stay_points(spark.createDataFrame([], FIXES)).collect() == []


def test_tables(spark, tables):
    rows = locations.device_stay_points(spark, tables("0.001")).collect()
    assert rows and all((r.left_at - r.arrived_at).total_seconds() >= 900 and r.fixes >= 2 for r in rows)
