"""Nearest weather places against comparing every airport with every place."""

import math
import random

from starmart.plans.climate import airport_climate_of

WEATHER = "dt date, averagetemperature float, averagetemperatureuncertainty float, city string, country string, latitude string, longitude string"


def degrees(text):
    return float(text[:-1]) * (-1 if text[-1] in "SW" else 1)


def arc(a, b):
    p, q = math.radians(a[0]), math.radians(b[0])
    half = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(half, 1)))


def test_matches_brute_force(spark):
    # Made-up positions, with the poles, both sides of the 180th meridian, ties, repeated rows and unusable text.
    rng = random.Random(2)
    places = [(f"city {i % 50}", f"land {i % 7}", f"{rng.uniform(0, 60):.2f}{rng.choice('NS')}", f"{rng.uniform(0, 180):.2f}{rng.choice('EW')}")
              for i in range(120)]
    places += [("b", "x", "10.00N", "20.00E"), ("a", "y", "10.00N", "20.00E"), ("pole", "x", "89.00N", "0.00E"), ("edge", "x", "0.00N", "179.90E")]
    bad = [("bad", "x", "95.00N", "20.00E"), ("bad", "x", "somewhere", "20.00E")]
    rows = [(None, temperature, None, *place) for place in places + bad for temperature in (1.5, 2.5, 2.5, math.nan, None)]
    spots = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(300)] + [(90.0, 10.0), (-90.0, 0.0), (0.0, -179.9), (10.0, 20.0), (10.0, 20.0)]
    airports = [(f"A{i}", f"{lon!r}, {lat!r}") for i, (lat, lon) in enumerate(spots)] + [("none", None), ("far", "200, 10"), ("text", "north")]
    found = {r["ident"]: tuple(r)[1:] for r in airport_climate_of(
        spark.createDataFrame(airports, "ident string, coordinates string"), spark.createDataFrame(rows, WEATHER)).collect()}
    assert len(found) == len(airports)
    for i, spot in enumerate(spots):
        least = min(arc(spot, (degrees(p[2]), degrees(p[3]))) for p in places)
        city, country, distance, temperature = found[f"A{i}"]
        assert abs(distance - least) < 1e-6 and temperature == 2.0
        assert (city, country) == min((p[0], p[1]) for p in places if arc(spot, (degrees(p[2]), degrees(p[3]))) < least + 1e-9)
    assert all(found[name] == (None,) * 4 for name in ("none", "far", "text"))


def test_no_places(spark):
    airports = spark.createDataFrame([("A", "1, 2")], "ident string, coordinates string")
    assert [tuple(r) for r in airport_climate_of(airports, spark.createDataFrame([], WEATHER)).collect()] == [("A", None, None, None, None)]
