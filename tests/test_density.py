"""The private density map against a plain loop over levels. All positions are made up."""

import datetime as dt
import math
import random
from collections import defaultdict

from tidewater.operators import density

SCHEMA = "device_id string, ts timestamp, latitude double, longitude double, day string"


def plain_loop(fixes, least):
    out, left = {}, fixes
    for level in range(14, -1, -1):
        side, cells = 180 / 2 ** level, defaultdict(list)
        for f in left:
            cells[f[1].date(), level, math.floor((f[2] + 90) / side), math.floor((f[3] + 180) / side)].append(f)
        left = []
        for cell, inside in cells.items():
            devices = {f[0] for f in inside}
            if len(devices) >= least:
                out[cell] = len(inside), len(devices)
            else:
                left += inside
    return out, left


def test_cells_equal_a_plain_loop(spark):
    rng = random.Random(5)
    start = dt.datetime(2026, 3, 1, 23, 0)
    places = [(47.3, 8.5, 0.02, 30), (47.31, 8.52, 0.3, 12), (-33.0, 151.0, 5.0, 9), (90.0, 180.0, 0.0, 6),
              (-90.0, -180.0, 0.0, 2)]
    fixes = []
    for lat, lon, spread, devices in places:
        for _ in range(40 * devices):
            fixes.append((f"d{rng.randrange(devices)}", start + dt.timedelta(minutes=rng.randrange(120)),
                          max(-90.0, min(90.0, lat + rng.gauss(0, spread))),
                          max(-180.0, min(180.0, lon + rng.gauss(0, spread))), "clashing name"))
    # A day on which too few devices were out to publish anything.
    fixes += [("d1", start + dt.timedelta(days=9), 47.3, 8.5, None)] * 20
    want, held_back = plain_loop(fixes, 5)
    got = density.private_cells(spark.createDataFrame(fixes, SCHEMA)).collect()
    assert {(r.day, r.level, r.cell_lat, r.cell_lon): (r.fixes, r.devices) for r in got} == want
    assert len(got) == len(want) and len({level for _, level, *_ in want}) > 4
    assert sum(r.fixes for r in got) == len(fixes) - len(held_back) and len(held_back) >= 20


def test_no_fixes_give_no_cells(spark):
    assert density.private_cells(spark.createDataFrame([], SCHEMA)).count() == 0
