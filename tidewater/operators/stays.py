"""Stay points: places where a device remained for a while.

A run is a fix and all fixes directly after it within ``RADIUS_M`` of it. If it
lasts ``MIN_STAY`` it is a stay, and the search goes on after its last fix;
otherwise it goes on one fix later. Where a stay begins thus depends on all
fixes before, so a device is scanned in order of time.

To split devices with very many fixes, time is cut into ranges. One range after
another is scanned for all devices at once, and each device hands a small state
to its next range: the fixes that may still begin a stay, which span less than
``MIN_STAY``, or the stay that is going on.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.geo import EARTH_RADIUS_M
from tidewater.operators.fixes import MICROS_PER_HOUR
from tidewater.session import run_folder

RADIUS_M = 100.0
MIN_STAY = 15 * 60 * 1_000_000  # microseconds
# Fixes that one device may have in a range, about.
RANGE_FIXES = 1_000_000
# How many fixes are compared at once with the first one of a stay.
_STEP = 4096

_SCANNED = ("device_id string, arrived long, left long, fixes long, latitude double, longitude double, "
            "open boolean, later_ts array<long>, later_latitude array<double>, later_longitude array<double>")


def _distance(lat: np.ndarray, lon: np.ndarray, to_lat: np.ndarray, to_lon: np.ndarray) -> np.ndarray:
    """Great-circle distance in metres between points given in radians."""
    a = np.sin((to_lat - lat) / 2) ** 2 + np.cos(lat) * np.cos(to_lat) * np.sin((to_lon - lon) / 2) ** 2
    return 2 * EARTH_RADIUS_M * np.arcsin(np.minimum(1.0, np.sqrt(a)))


class Scan:
    """Stays of one device, found range by range.

    ``stays`` holds ``(arrived, left, fixes, latitude, longitude)``; ``going_on`` is
    the same for a stay that later fixes may extend, and ``later`` holds fixes
    ``(ts, latitude, longitude)`` that may still begin one.
    """

    def __init__(self, going_on: tuple | None = None, later: tuple | None = None):
        self.stays: list[tuple] = []
        self.going_on = going_on
        self.later = later or (np.zeros(0, np.int64), np.zeros(0), np.zeros(0))

    def add(self, ts: np.ndarray, latitude: np.ndarray, longitude: np.ndarray) -> None:
        """Scan further fixes of the device, in order."""
        ts, latitude, longitude = (np.concatenate(pair) for pair in zip(
            self.later, (ts, latitude, longitude), strict=True))
        lat, lon = np.radians(latitude), np.radians(longitude)
        n = len(ts)

        def extend(anchor_lat: float, anchor_lon: float, at: int) -> int:
            """The first fix from ``at`` on that is too far from an anchor, or ``n``."""
            while at < n:
                far = _distance(anchor_lat, anchor_lon, lat[at:at + _STEP], lon[at:at + _STEP]) > RADIUS_M
                if far.any():
                    return at + int(far.argmax())
                at += _STEP
            return n

        at = 0
        if self.going_on:
            arrived, left, fixes, first_lat, first_lon = self.going_on
            at = extend(np.radians(first_lat), np.radians(first_lon), 0)
            stay = (arrived, int(ts[at - 1]) if at else left, fixes + at, first_lat, first_lon)
            self.going_on = stay if at == n else None
            if at < n:
                self.stays.append(stay)
        # A fix begins a stay only if the first fix MIN_STAY later is near it; most others are ruled out at once.
        enough = np.searchsorted(ts, ts + MIN_STAY)
        known = enough < n
        possible = ~known
        possible[known] = _distance(lat[known], lon[known], lat[enough[known]], lon[enough[known]]) <= RADIUS_M
        starts = np.flatnonzero(possible)
        while at < n:
            k = np.searchsorted(starts, at)
            at = int(starts[k]) if k < len(starts) else n
            if at == n:
                break
            end = extend(lat[at], lon[at], at + 1)
            if end == n and not known[at]:
                break
            if end <= enough[at]:
                at += 1
                continue
            stay = (int(ts[at]), int(ts[end - 1]), end - at, float(latitude[at]), float(longitude[at]))
            at = end
            if end == n:
                self.going_on = stay
            else:
                self.stays.append(stay)
        self.later = ts[at:], latitude[at:], longitude[at:]


def _scan_range(key: tuple, fixes: pd.DataFrame, states: pd.DataFrame) -> pd.DataFrame:
    going_on = later = None
    if len(states):
        s = states.iloc[0]
        if not pd.isna(s.arrived):
            going_on = int(s.arrived), int(s.left), int(s.fixes), float(s.latitude), float(s.longitude)
        later = np.asarray(s.later_ts, np.int64), np.asarray(s.later_latitude, float), np.asarray(
            s.later_longitude, float)
    scan = Scan(going_on, later)
    fixes = fixes.sort_values(["ts", "fix_id", "origin"])
    scan.add(fixes.ts.to_numpy(np.int64), fixes.latitude.to_numpy(float), fixes.longitude.to_numpy(float))
    rows = [(key[0], *stay, False, None, None, None) for stay in scan.stays]
    rows.append((key[0], *(scan.going_on or (None,) * 5), True, *(a.tolist() for a in scan.later)))
    return pd.DataFrame(rows, columns=[
        "device_id", "arrived", "left", "fixes", "latitude", "longitude", "open",
        "later_ts", "later_latitude", "later_longitude"]).astype({"arrived": "Int64", "left": "Int64", "fixes": "Int64"})


def _range_starts(hours: list[tuple[int, int]], limit: int) -> list[int]:
    """First hour of each range, from ``(hour, most fixes of one device)`` in order."""
    starts, filled = [], 0
    for hour, most in hours:
        if not starts or filled + most > limit:
            starts.append(hour)
            filled = 0
        filled += most
    return starts


def stay_points(fixes: DataFrame, range_fixes: int = RANGE_FIXES) -> DataFrame:
    """Stays of every device: ``device_id, arrived_at, left_at, fixes, latitude, longitude``.

    ``fixes`` has ``device_id, ts, fix_id, origin, latitude, longitude``, none of
    them null; equal times are ordered by ``fix_id``, then ``origin``. No range
    holds more than ``range_fixes`` fixes of one device, unless a single hour does.
    """
    spark = fixes.sparkSession
    folder = run_folder(spark, "stays")
    hour = F.floor(F.unix_micros("ts") / MICROS_PER_HOUR)
    rows = fixes.select("device_id", F.unix_micros("ts").alias("ts"), "fix_id", "origin", "latitude", "longitude",
                        hour.alias("hour"))
    rows.write.parquet(folder + "/fixes")
    rows = spark.read.parquet(folder + "/fixes")
    # One number for every hour of the data.
    hours = (rows.groupBy("hour", "device_id").count().groupBy("hour").agg(F.max("count").alias("most"))
             .orderBy("hour").collect())
    starts = _range_starts([tuple(r) for r in hours], range_fixes)
    states = spark.createDataFrame([], _SCANNED)
    for k, start in enumerate(starts):
        inside = rows.where(F.col("hour") >= start)
        if k + 1 < len(starts):
            inside = inside.where(F.col("hour") < starts[k + 1])
        scanned = inside.groupBy("device_id").cogroup(states.groupBy("device_id")).applyInPandas(_scan_range, _SCANNED)
        scanned.write.parquet(f"{folder}/scanned/{k}")
        states = spark.read.schema(_SCANNED).parquet(f"{folder}/scanned/{k}").where("open")
    if not starts:
        found = states
    else:
        found = spark.read.schema(_SCANNED).parquet(*(f"{folder}/scanned/{k}" for k in range(len(starts)))).where(
            "NOT open").union(states)
    return found.where("arrived IS NOT NULL").select(
        "device_id", F.timestamp_micros("arrived").alias("arrived_at"), F.timestamp_micros("left").alias("left_at"),
        "fixes", "latitude", "longitude")
