"""Geodesy as column expressions: UTM zone 30N to degrees, and distances.

The inverse transverse Mercator uses Krueger's series to third order in the
third flattening (Karney, "Transverse Mercator with an accuracy of a few
nanometers", J. Geodesy 85, 2011), which is accurate to well under a
millimetre inside the zone and a few millimetres several degrees outside it.
Stations west of the zone are still given in zone 30 coordinates, so the
zone is fixed rather than derived from the data.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# GRS80 ellipsoid and the UTM zone 30N projection constants.
SEMI_MAJOR_AXIS = 6378137.0
FLATTENING = 1 / 298.257222101
SCALE_FACTOR = 0.9996
CENTRAL_MERIDIAN_DEG = -3.0
FALSE_EASTING = 500000.0
#: Mean Earth radius used for great-circle distances, in metres.
EARTH_RADIUS_M = 6371008.8


def _series_coefficients() -> tuple[float, list[float], list[float]]:
    n = FLATTENING / (2 - FLATTENING)
    rectifying_radius = SEMI_MAJOR_AXIS / (1 + n) * (1 + n ** 2 / 4 + n ** 4 / 64)
    beta = [n / 2 - 2 * n ** 2 / 3 + 37 * n ** 3 / 96,
            n ** 2 / 48 + n ** 3 / 15,
            17 * n ** 3 / 480]
    delta = [2 * n - 2 * n ** 2 / 3 - 2 * n ** 3,
             7 * n ** 2 / 3 - 8 * n ** 3 / 5,
             56 * n ** 3 / 15]
    return rectifying_radius, beta, delta


def utm30_to_lonlat(x: Column, y: Column) -> tuple[Column, Column]:
    """(longitude, latitude) in degrees of UTM zone 30N easting ``x``, northing ``y``."""
    radius, beta, delta = _series_coefficients()
    xi = y / (SCALE_FACTOR * radius)
    eta = (x - FALSE_EASTING) / (SCALE_FACTOR * radius)
    xi_p, eta_p = xi, eta
    for j, b in enumerate(beta, start=1):
        xi_p = xi_p - b * F.sin(2 * j * xi) * F.cosh(2 * j * eta)
        eta_p = eta_p - b * F.cos(2 * j * xi) * F.sinh(2 * j * eta)
    chi = F.asin(F.sin(xi_p) / F.cosh(eta_p))
    lat = chi
    for j, d in enumerate(delta, start=1):
        lat = lat + d * F.sin(2 * j * chi)
    lon = F.lit(CENTRAL_MERIDIAN_DEG) + F.degrees(F.atan2(F.sinh(eta_p), F.cos(xi_p)))
    return lon, F.degrees(lat)


def lonlat_to_utm30(lon_deg: float, lat_deg: float) -> tuple[float, float]:
    """Forward projection in plain Python (Krueger series), for checks of the inverse."""
    radius, _, _ = _series_coefficients()
    n = FLATTENING / (2 - FLATTENING)
    alpha = [n / 2 - 2 * n ** 2 / 3 + 5 * n ** 3 / 16,
             13 * n ** 2 / 48 - 3 * n ** 3 / 5,
             61 * n ** 3 / 240]
    e = math.sqrt(FLATTENING * (2 - FLATTENING))
    phi = math.radians(lat_deg)
    dlam = math.radians(lon_deg - CENTRAL_MERIDIAN_DEG)
    t = math.sinh(math.atanh(math.sin(phi)) - e * math.atanh(e * math.sin(phi)))
    xi_p = math.atan2(t, math.cos(dlam))
    eta_p = math.atanh(math.sin(dlam) / math.sqrt(1 + t * t))
    xi = xi_p + sum(a * math.sin(2 * j * xi_p) * math.cosh(2 * j * eta_p)
                    for j, a in enumerate(alpha, start=1))
    eta = eta_p + sum(a * math.cos(2 * j * xi_p) * math.sinh(2 * j * eta_p)
                      for j, a in enumerate(alpha, start=1))
    return FALSE_EASTING + SCALE_FACTOR * radius * eta, SCALE_FACTOR * radius * xi


def great_circle_m(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Haversine distance in metres on a sphere of radius :data:`EARTH_RADIUS_M`."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlam = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlam / 2), 2)
    return 2 * EARTH_RADIUS_M * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def planar_m(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Euclidean distance in metres between projected points."""
    return F.sqrt(F.pow(x2 - x1, 2) + F.pow(y2 - y1, 2))
