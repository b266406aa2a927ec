"""Neighbour searches and name matching on small made-up tables, against all pairs."""

from __future__ import annotations

import math
import random

import builders as B

from habitat.plans import places


def apart_km(a, b):
    f, g = math.radians(a[1]), math.radians(b[1])
    half = math.sin((g - f) / 2) ** 2 + math.cos(f) * math.cos(g) * math.sin(math.radians(b[2] - a[2]) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(half, 1)))


def test_nearby_places_at_poles_and_the_date_line(spark):
    pick = random.Random(8)
    centres = [(90, 0), (-89.95, 40), (0, 180), (0, -180), (48, 2), (65, 179.9), (-16.5, -179.95), (0, 0)]
    rows = []
    for i in range(320):
        lat, lon = centres[i % len(centres)]
        lat = max(-90.0, min(90.0, lat + pick.uniform(-0.4, 0.4)))
        lon = (lon + pick.uniform(-0.6, 0.6) + 180) % 360 - 180
        rows.append((f"{i:05}", lat, lon))
    table = spark.createDataFrame(rows, "code_postal string, lat double, lon double")
    for radius in (3.0, 40.0):
        found = places.nearby_pairs(table, radius).collect()
        expected = {(a[0], b[0]) for a in rows for b in rows if apart_km(a, b) <= radius}
        assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_similar_towns_with_ties_and_outliers(spark):
    pick = random.Random(2)
    # Many equal places, a few close ones and some far from everything.
    rows = [(f"{i:05}", 1000, 5, 2) for i in range(40)]
    rows += [(f"{i:05}", pick.randrange(900, 1100), pick.randrange(4, 7), pick.randrange(5)) for i in range(40, 90)]
    rows += [("00090", 90000, 5, 2), ("00091", 1000, 400, 2), ("00092", None, 5, 2)]
    table = spark.createDataFrame(rows, "code_postal string, average_cost int, safety_rate int, school_count int")
    known = [r for r in rows if r[1] is not None]
    spread = []
    for column in zip(*(r[1:] for r in known)):
        mean = sum(column) / len(column)
        spread.append((sum((x - mean) ** 2 for x in column) / len(column)) ** 0.5)
    expected = {}
    for a in known:
        near = sorted(
            (round(math.dist([x / s for x, s in zip(a[1:], spread)], [x / s for x, s in zip(b[1:], spread)]), 9), b[0])
            for b in known if b is not a
        )
        expected |= {(a[0], i): code for i, (_, code) in enumerate(near[:5], 1)}
    found = places.similar_towns(table).collect()
    assert {(r["code_postal"], r["position"]): r["similar_postal"] for r in found} == expected
    assert places.similar_towns(table.limit(2)).count() == 2
    assert places.similar_towns(table.where("false")).count() == 0


def test_names_match_whatever_their_spelling(spark):
    lines = [
        {"code_postal": "1400", "code_commune_INSEE": "1001", "nom_commune_complet": "Saint-Étienne-l'Œil", "nom_commune_postal": "ST ETIENNE L OEIL"},
        {"code_postal": "01400", "code_commune_INSEE": "01001", "nom_commune_complet": "Saint-Étienne-l'Œil"},
        {"code_postal": "01400", "code_commune_INSEE": "01002", "nom_commune_complet": "Stains"},
        {"code_postal": "75001", "code_commune_INSEE": "75101", "nom_commune_postal": "TWIN"},
        {"code_postal": "75001", "code_commune_INSEE": "75102", "nom_commune_postal": "Twin"},
    ]
    ratings = [
        (1, '{"Ville": "  SAINT étienne  L’oeil", "Postal": 1400}'), (2, '{"Ville": "stains", "Postal": "01400"}'),
        (3, '{"Ville": "twin", "Postal": "75001"}'), (4, '{"Ville": " ", "Postal": "75001"}'), (5, '{"Ville": "twin"}'), (6, "no document"),
    ]
    found = places.link_towns_to_communes(B.documents(spark, ratings), B.documents(spark, [(1, "{}")]), B.communes(spark, lines))
    assert {(r["collection"], r["doc_id"]): tuple(r)[2:] for r in found.collect()} == {
        ("ratings", 1): ("01400", "01001", 2, 1), ("ratings", 2): ("01400", "01002", 2, 1), ("ratings", 3): ("75001", None, 2, 2),
        ("ratings", 4): ("75001", None, 2, 0), ("ratings", 5): (None, None, 0, 0), ("ratings", 6): (None, None, 0, 0),
        ("profiles", 1): (None, None, 0, 0),
    }


def test_nearest_schools_on_both_sides_of_the_date_line(spark):
    pick = random.Random(5)
    points = [(48 + pick.uniform(-3, 3), pick.uniform(-4, 7)) for _ in range(120)]
    points += [(-17 + pick.uniform(-1, 1), (179.5 + pick.uniform(-2, 2) + 180) % 360 - 180) for _ in range(20)] + [(89.9, 0), (89.9, 180)]
    # Pairs of equal places, so that distances tie.
    rows = [(f"{i:05}", round(lat, 5), round(lon, 5)) for i, (lat, lon) in enumerate(points + points[:30])]
    communes = [{"code_postal": c, "code_commune_INSEE": c, "latitude": str(lat), "longitude": str(lon)} for c, lat, lon in rows]
    communes.append({"code_postal": "99999", "code_commune_INSEE": "99999"})
    held = {"Ecole": {c: pick.randrange(1, 4) for c, *_ in pick.sample(rows, 60)}, "Collège": {"00007": 1, "00127": 2}, "Lycée": {}}
    schools = [{"type_etablissement": t, "code_postal": c.lstrip("0") or "0"} for t, own in held.items() for c, n in own.items() for _ in range(n)]
    schools += [{"type_etablissement": "Collège", "code_postal": "00050", "etat": "FERME"}, {"type_etablissement": "Autre", "code_postal": "00050"},
                {"type_etablissement": "Lycée", "code_postal": "99999", "etat": "OUVERT"}, {"type_etablissement": "Lycée"}]
    place = {r[0]: r for r in rows}
    expected = {}
    for kind, own in held.items():
        for a in rows if own else []:
            _, _, near = min((round(apart_km(a, place[c]), 3), c != a[0], c) for c in own)
            expected[a[0], kind] = (near, own[near])
    found = places.nearest_schools(B.communes(spark, communes), B.schools(spark, schools)).collect()
    assert len(found) == len(expected)
    assert {(r["code_postal"], r["type_etablissement"]): (r["nearest_postal"], r["schools"]) for r in found} == expected
    assert all(abs(r["distance_km"] - apart_km(place[r["code_postal"]], place[r["nearest_postal"]])) < 1e-6 for r in found)
    assert places.nearest_schools(B.communes(spark, communes), B.schools(spark, [])).count() == 0
