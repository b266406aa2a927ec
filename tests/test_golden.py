"""A hand-worked warehouse: department overview, location details and featured cities.

All names, codes and figures below are made up for the test.
"""

from __future__ import annotations

from decimal import Decimal

import builders as B
import pytest

from habitat.plans import overview, ranking
from habitat.plans.curated import curated_commune_rows


@pytest.fixture(scope="module")
def raw(spark):
    lines = [
        ("1001", "VILLE A", "1400", "46.1", "4.9"),
        ("1002", "L ISLE B", "1400", "46.2", "5.0"),
        ("1003", "ST C", "1500", "46.3", "5.1"),
        ("2A004", "PORT F", "20000", None, None),
        ("75056", "CAPITALE", "75001", "48.86", "2.34"),
        ("75056", "CAPITALE", "75002", "48.87", "2.35"),
        ("97101", "ILE D", "97139", "16.27", "-61.5"),
        ("97209", "ILE E", "97200", "14.6", "-61.07"),
    ]
    communes = B.communes(spark, [
        {"code_commune_INSEE": i, "nom_commune_postal": n, "code_postal": p, "latitude": la, "longitude": lo,
         "libelle_acheminement": n, "nom_commune": n.lower()}
        for i, n, p, la, lo in lines
    ])
    sale_rows = [("1400.0", "100000,00"), ("1400.0", "200000,00"), ("1500.0", "300000,00"), ("1500.0", "500000,00"),
                 ("1500.0", None), ("75001.0", "900000,50"), ("75003.0", "100000,00"), ("97139.0", "120000,00"),
                 ("20000.0", "250000,00"), (None, "50000,00")]
    sales = B.sales(spark, [{"code_postal": p, "valeur_fonciere": v, "date_mutation": "01/02/2022"} for p, v in sale_rows])
    crime = B.crime(spark, [{"codgeo_2024": c, "tauxpourmille": r} for c, r in
                            [("01001", "1,0"), ("01001", "2,0"), ("01002", "NA"), ("01003", "2,0"), ("75056", "4,0"),
                             ("75056", "6,0"), ("99999", "9,0")]])
    schools = B.schools(spark, [{"code_postal": p} for p in ["1400", "1400", "75001", "97200", None]])
    deps = B.departements(spark, [{"num_dep": d, "dep_name": f"DEP {d}", "region_name": "R"}
                                  for d in ["1", "2A", "75", "971", "972"]])
    ratings = B.documents(spark, [
        (i + 1, f'{{"Postal": "{p}", "Note moyenne": {n}}}')
        for i, (p, n) in enumerate([("01400", "420"), ("75001", "420"), ("01500", "380"), ("01400", "300"),
                                    ("97139", "null")])
    ])
    return {"communes": communes, "sales": sales, "crime": crime, "schools": schools, "deps": deps,
            "ratings": ratings}


def test_department_overview(raw):
    got = {r["num_dep"]: r for r in overview.department_overview(
        raw["deps"], raw["communes"], raw["sales"], raw["crime"], raw["schools"]).collect()}
    expected = {
        "01": ("233333.33", "1.75", "275000.00", "46.1", "4.9", 2),
        "2A": (None, None, None, None, None, 0),
        "75": ("900000.50", "5.0", "500000.25", "48.86", "2.34", 1),
        "971": ("120000.00", None, "120000.00", "16.27", "-61.5", 0),
        "972": (None, None, None, "14.6", "-61.07", 1),
    }
    assert set(got) == set(expected)
    for code, values in expected.items():
        row = got[code]
        actual = (row["average_cost"], row["safety_rate"], row["avg_valeur_fonciere"], row["latitude"],
                  row["longitude"], row["school_count"])
        want = tuple(Decimal(v) if isinstance(v, str) else v for v in values)
        assert actual == want, code


def test_location_details_and_rank(raw):
    details = {r["code_postal"]: r for r in overview.location_details(
        raw["communes"], raw["sales"], raw["crime"], raw["schools"], raw["ratings"]).collect()}
    first = details["01400"]
    assert (first["nom_commune_postal"], first["average_cost"], first["safety_rate"], first["school_count"]) == (
        "VILLE A", Decimal("150000.00"), Decimal("1.5"), 2)
    assert (first["rating"], first["rank"], first["total"]) == (420, 1, 5)
    other = details["75002"]
    assert (other["average_cost"], other["rating"], other["rank"], other["total"], other["school_count"]) == (
        None, None, None, None, 0)
    ranks = {r["doc_id"]: r["rank"] for r in ranking.city_rank(raw["ratings"]).collect()}
    assert ranks == {1: 1, 2: 2, 3: 3, 4: 4, 5: 5}


def test_featured_cities_sample_before_membership(raw):
    rows = curated_commune_rows(raw["communes"], raw["sales"], raw["crime"])
    got = sorted(r["id"] for r in overview.featured_cities(rows, raw["ratings"], k=100, every=2).collect())
    # Ids 1, 3, 5, 7 are sampled first; each carries a rated postal code (01400, 01500, 75001, 97139).
    assert got == [1, 3, 5, 7]


def test_search_and_geolocation(raw):
    rows = curated_commune_rows(raw["communes"], raw["sales"], raw["crime"])
    assert [r["id"] for r in overview.city_search(rows, "l'isle").collect()] == [2]
    assert overview.city_search(rows, "%").count() == 0
    assert 4 not in [r["id"] for r in overview.geolocated_communes(rows).collect()]
