"""Geographic column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres (IUGG), used for great-circle distances.
EARTH_RADIUS_M = 6371008.8


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres between two points given in degrees."""
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    dphi = phi2 - phi1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    root = F.sqrt(a)
    # Clamp rounding above 1 without ``least``, which would turn a null into 1.
    clamped = F.when(root > 1.0, F.lit(1.0)).otherwise(root)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(clamped)


def position_problem(lat: Column, lon: Column) -> Column:
    """Why a position cannot be used, or null when it can.

    The first reason that applies: ``missing`` (a coordinate is null),
    ``range`` (latitude outside [-90, 90] or longitude outside [-180, 180])
    or ``zero`` (both exactly 0, the usual placeholder for no fix).
    """
    return (F.when(lat.isNull() | lon.isNull(), F.lit("missing"))
            .when((lat < -90) | (lat > 90) | (lon < -180) | (lon > 180), F.lit("range"))
            .when((lat == 0) & (lon == 0), F.lit("zero")))
