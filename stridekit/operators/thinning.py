"""What a track would look like had the phone logged its position less often."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from stridekit.functions.geodesy import vincenty_inverse
from stridekit.functions.units import MILES_PER_METRE
from stridekit.operators.points import DEFAULT_KEYS, Keys, track_keys


def kept_points(seconds: np.ndarray, interval: float) -> np.ndarray:
    """Places of the points that a logger keeps: the first, then each first one at least ``interval`` after the last kept."""
    following = np.searchsorted(seconds, seconds + interval, side="left").tolist()
    kept, at = [], 0
    while at < len(seconds):
        kept.append(at)
        at = max(following[at], at + 1)
    return np.array(kept, dtype=np.int64)


def logging_interval_effect(points: DataFrame, intervals_sec: Sequence[int] = (1, 5, 15, 30, 60), keys: Keys = DEFAULT_KEYS) -> DataFrame:
    """Distance, top speed and climb of every track at each logging interval.

    Points lacking a position are left out. Columns: keys, track_date, interval_sec,
    n_kept, distance_mi, max_speed_mph (NULL without a measured segment), ascent_ft.
    Tasks hold one track at a time, at most a day's seconds.
    """
    names = track_keys(keys)
    rows = points.where("lat IS NOT NULL AND lon IS NOT NULL").select(*names, "ts", "lat", "lon", "elevation_ft")
    schema = T.StructType([*[rows.schema[k] for k in names], T.StructField("interval_sec", T.IntegerType()), T.StructField("n_kept", T.LongType()),
                           *[T.StructField(c, T.DoubleType()) for c in ("distance_mi", "max_speed_mph", "ascent_ft")]])

    def thin(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("ts")
        seconds = (frame["ts"] - frame["ts"].iloc[0]).dt.total_seconds().to_numpy()
        lat, lon, height = (frame[c].to_numpy("float64") for c in ("lat", "lon", "elevation_ft"))
        out = []
        for interval in intervals_sec:
            kept = kept_points(seconds, interval)
            a, b = kept[:-1], kept[1:]
            miles = vincenty_inverse(lat[a], lon[a], lat[b], lon[b]) * MILES_PER_METRE
            speed = miles / (seconds[b] - seconds[a]) * 3600.0
            top = None if np.isnan(speed).all() else float(np.nanmax(speed))
            rise = height[b] - height[a]
            out.append((interval, len(kept), float(np.nansum(miles)), top, float(rise[rise > 0].sum())))
        found = pd.DataFrame(out, columns=schema.names[len(names):])
        return found.assign(**{k: frame[k].iloc[0] for k in names})[schema.names]

    return rows.groupBy(*names).applyInPandas(thin, schema)
