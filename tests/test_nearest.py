"""Nearest places against a comparison of all pairs, also at the date line and near a pole."""

import math
import random

from tideline.operators.nearest import EARTH_RADIUS_M, nearest_within


def metres(a, b):
    (p, q), (r, s) = [map(math.radians, x) for x in (a, b)]
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(h))


def test_nearest_equals_all_pairs(spark):
    rng = random.Random(5)
    centres = [(40.7, -74.0), (10.0, 180.0), (89.99, 20.0), (-33.0, 0.0)]

    def scattered(n):
        for lat, lon in (rng.choice(centres) for _ in range(n)):
            lon += rng.gauss(0, 0.02)
            yield min(lat + rng.gauss(0, 0.01), 90.0), (lon + 180) % 360 - 180

    spots, places = list(scattered(80)), [(*p, f"k{i}") for i, p in enumerate(scattered(300))]
    places += [(*places[0][:2], "a"), (*places[0][:2], "z")]
    spots.append(places[0][:2])
    want = {}
    for spot in spots:
        distance, key = min((metres(spot, p[:2]), p[2]) for p in places)
        if distance <= 1000:
            want[spot] = (key, round(distance, 3))
    found = nearest_within(spark.createDataFrame(spots, "latitude double, longitude double"),
                           spark.createDataFrame(places, "latitude double, longitude double, key string"), "key").collect()
    assert {(r.latitude, r.longitude): (r.key, round(r.distance_m, 3)) for r in found} == want
    assert len(found) == len(want) > 20 and want[places[0][:2]] == ("a", 0.0)
