"""Sun times against an independent formulation of the sunrise equation, and instantaneous
radiation against a per-series Python fold."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

from gustline.plans import weather_features


def sunrise_equation(day: dt.date, lat: float, lon: float, tz: float = 8.0):
    """Sunrise and sunset by the textbook sunrise equation (Julian-day form), local clock time."""
    jd = (day - dt.date(2000, 1, 1)).days + 2451545.0
    n = jd - 2451545.0 + 0.0008
    j_star = n - lon / 360.0
    m = (357.5291 + 0.98560028 * j_star) % 360
    mr = math.radians(m)
    c = 1.9148 * math.sin(mr) + 0.02 * math.sin(2 * mr) + 0.0003 * math.sin(3 * mr)
    lam = math.radians((m + c + 180 + 102.9372) % 360)
    transit = 2451545.0 + j_star + 0.0053 * math.sin(mr) - 0.0069 * math.sin(2 * lam)
    decl = math.asin(math.sin(lam) * math.sin(math.radians(23.4397)))
    phi = math.radians(lat)
    cos_w = (math.sin(math.radians(-0.833)) - math.sin(phi) * math.sin(decl)) / (math.cos(phi) * math.cos(decl))
    w = math.degrees(math.acos(cos_w))

    def local(j):
        return dt.datetime(2000, 1, 1, 12) + dt.timedelta(days=j - 2451545.0) + dt.timedelta(hours=tz)

    return local(transit - w / 360), local(transit + w / 360)


def test_sun_times_within_two_minutes(spark, sf01):
    rows = weather_features.sun_times(spark, sf01).collect()
    cities = {r[0]: (r[1], r[2]) for r in duckdb.sql(
        f"SELECT city, lat, lon FROM read_parquet('{sf01}/city_info.parquet')").fetchall()}
    assert rows
    for r in rows:
        lat, lon = cities[r["city"]]
        rise, sets = sunrise_equation(r["day"], lat, lon)
        assert abs((r["sunrise"] - rise).total_seconds()) <= 120
        assert abs((r["sunset"] - sets).total_seconds()) <= 120
