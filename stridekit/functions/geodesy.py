"""Geodesic distance on the WGS-84 ellipsoid.

Vincenty's inverse method (Survey Review 23(176), 1975) is iterative, which
Spark's expression language cannot loop over cheaply, so the solver runs as an
Arrow-batched pandas UDF over NumPy arrays. Every row iterates on its own
until its longitude converges, so a row's result never depends on the other
rows in its batch.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

# WGS-84 ellipsoid: semi-major axis in metres and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_B = WGS84_A * (1 - WGS84_F)
# Convergence threshold on the auxiliary longitude, and the round limit.
VINCENTY_TOLERANCE = 1e-12
VINCENTY_MAX_ROUNDS = 100

EARTH_MEAN_RADIUS_M = 6371008.8


def vincenty_inverse(lat1, lon1, lat2, lon2, a: float = WGS84_A, f: float = WGS84_F,
                     tol: float = VINCENTY_TOLERANCE,
                     max_rounds: int = VINCENTY_MAX_ROUNDS) -> np.ndarray:
    """Ellipsoidal distance in metres between arrays of positions in degrees.

    NaN where any coordinate is missing or where ``max_rounds`` rounds do not
    converge (near-antipodal pairs); 0 for equal positions.
    """
    lat1 = np.asarray(lat1, dtype="float64")
    lon1 = np.asarray(lon1, dtype="float64")
    lat2 = np.asarray(lat2, dtype="float64")
    lon2 = np.asarray(lon2, dtype="float64")
    b = a * (1 - f)
    n = lat1.shape[0]
    out = np.full(n, np.nan)
    valid = ~(np.isnan(lat1) | np.isnan(lon1) | np.isnan(lat2) | np.isnan(lon2))
    if not valid.any():
        return out
    idx = np.nonzero(valid)[0]
    L = np.radians(lon2[idx] - lon1[idx])
    u1 = np.arctan((1 - f) * np.tan(np.radians(lat1[idx])))
    u2 = np.arctan((1 - f) * np.tan(np.radians(lat2[idx])))
    sin_u1, cos_u1 = np.sin(u1), np.cos(u1)
    sin_u2, cos_u2 = np.sin(u2), np.cos(u2)

    m = idx.shape[0]
    lam = L.copy()
    done = np.zeros(m, dtype=bool)
    same = np.zeros(m, dtype=bool)
    sin_sigma = np.zeros(m)
    cos_sigma = np.zeros(m)
    sigma = np.zeros(m)
    cos_sq_alpha = np.zeros(m)
    cos_2sigma_m = np.zeros(m)
    with np.errstate(divide="ignore", invalid="ignore"):
        for _ in range(max_rounds):
            act = np.nonzero(~done)[0]
            if act.size == 0:
                break
            lam_a = lam[act]
            s_l, c_l = np.sin(lam_a), np.cos(lam_a)
            s1, c1, s2, c2 = sin_u1[act], cos_u1[act], sin_u2[act], cos_u2[act]
            ss = np.sqrt((c2 * s_l) ** 2 + (c1 * s2 - s1 * c2 * c_l) ** 2)
            cs = s1 * s2 + c1 * c2 * c_l
            sg = np.arctan2(ss, cs)
            sin_alpha = np.where(ss == 0, 0.0, c1 * c2 * s_l / ss)
            csa = 1 - sin_alpha ** 2
            c2m = np.where(csa == 0, 0.0, cs - 2 * s1 * s2 / csa)
            C = f / 16 * csa * (4 + f * (4 - 3 * csa))
            lam_new = L[act] + (1 - C) * f * sin_alpha * (
                sg + C * ss * (c2m + C * cs * (-1 + 2 * c2m ** 2)))
            coincident = ss == 0
            sin_sigma[act], cos_sigma[act], sigma[act] = ss, cs, sg
            cos_sq_alpha[act], cos_2sigma_m[act] = csa, c2m
            lam[act] = lam_new
            conv = coincident | (np.abs(lam_new - lam_a) <= tol)
            same[act[coincident]] = True
            done[act[conv]] = True
        u_sq = cos_sq_alpha * (a * a - b * b) / (b * b)
        A = 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq)))
        B = u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq)))
        delta_sigma = B * sin_sigma * (cos_2sigma_m + B / 4 * (
            cos_sigma * (-1 + 2 * cos_2sigma_m ** 2)
            - B / 6 * cos_2sigma_m * (-3 + 4 * sin_sigma ** 2) * (-3 + 4 * cos_2sigma_m ** 2)))
        dist = b * A * (sigma - delta_sigma)
    dist = np.where(same, 0.0, dist)
    dist = np.where(done, dist, np.nan)
    out[idx] = dist
    return out


@F.pandas_udf(DoubleType())
def _vincenty_udf(lat1: pd.Series, lon1: pd.Series, lat2: pd.Series, lon2: pd.Series) -> pd.Series:
    return pd.Series(vincenty_inverse(lat1.to_numpy("float64", na_value=np.nan),
                                      lon1.to_numpy("float64", na_value=np.nan),
                                      lat2.to_numpy("float64", na_value=np.nan),
                                      lon2.to_numpy("float64", na_value=np.nan)))


def vincenty_distance_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Column of WGS-84 distances in metres; NULL on missing input or no convergence."""
    return _vincenty_udf(lat1.cast("double"), lon1.cast("double"),
                         lat2.cast("double"), lon2.cast("double"))


def local_plane_offset_m(lat0: Column, lon0: Column, lat: Column, lon: Column) -> tuple[Column, Column]:
    """Metres (east, north) of a position from an origin on a local tangent plane.

    Longitude differences wrap at the antimeridian. Accurate for the short
    distances of a route simplification tolerance.
    """
    dlon = F.pmod(lon - lon0 + F.lit(180.0), F.lit(360.0)) - F.lit(180.0)
    east = F.radians(dlon) * F.lit(EARTH_MEAN_RADIUS_M) * F.cos(F.radians(lat0))
    north = F.radians(lat - lat0) * F.lit(EARTH_MEAN_RADIUS_M)
    return east, north
