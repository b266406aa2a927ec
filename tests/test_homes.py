"""Home prices against incomes and over time, on small made-up sales."""

from __future__ import annotations

import json
import math
import random
from datetime import date

import builders as B
import numpy as np
import pytest

from habitat.plans import homes


def sale(postal, day, price, surface="100", kind="Maison", **more):
    return {"code_postal": postal, "date_mutation": day, "valeur_fonciere": price, "surface_reelle_bati": surface, "type_local": kind} | more


def test_affordability_counts_each_home_once(spark):
    profile = {"departement": "01400", "stat_population": {"Revenu moyen": "31 368,90 €"}}
    bodies = [profile, {"departement": "75001", "stat_population": {"Revenu moyen": "n/a"}}, {"departement": "75002"},
              {"departement": "1400", "stat_population": {"Revenu moyen": "1 €"}}]
    lines = [
        sale("1400.0", "01/02/2022", "100000,00"), sale("1400.0", "01/02/2022", "100000,00"),
        sale("1400.0", "02/02/2022", "300000,00"), sale("1400.0", "03/02/2022", "200000,00", kind="Appartement"),
        sale("1400.0", "04/02/2022", "400000,00"),
        # Two homes in one transfer, no home, and no price.
        sale("1400.0", "05/02/2022", "1,00"), sale("1400.0", "05/02/2022", "1,00", surface="90"),
        sale("1400.0", "06/02/2022", "2,00", kind="Local"), sale("1400.0", "07/02/2022", "0,00"), sale("1400.0", "08/02/2022", None),
        sale("75001", "01/02/2022", "5,00"), sale("75002", "01/02/2022", "5,00"),
    ]
    profiles = B.documents(spark, [(i, json.dumps(b)) for i, b in enumerate(bodies)] + [(9, "no document")])
    found = homes.home_affordability(profiles, B.sales(spark, lines)).collect()
    assert [(r["postal_code"], r["income"], r["homes"], float(r["median_price"])) for r in found] == [("01400", 31368, 4, 200000.0)]
    assert found[0]["years_of_income"] == pytest.approx(200000 / 31368)


def test_only_lines_that_bear_on_homes_are_gathered(spark):
    lines = B.sales(spark, [
        sale("1400.0", "01/02/2022", "1,00", surface="10"), sale("1400.0", "01/02/2022", "1,00", surface="20", kind="Appartement"),
        sale("1400.0", "01/02/2022", "1,00", surface="30", kind="Local"), sale("1400.0", "01/02/2022", "1,00", surface="0", kind="Local"),
        sale("1400.0", "01/02/2022", "1,00", surface=None, kind=None), sale("1400.0", "01/02/2022", "1,00", surface="40", kind=None),
    ])
    held = {s: sorted(r[0] for r in homes.home_lines(lines, s).select("surface_reelle_bati").collect()) for s in (True, False)}
    assert held == {True: ["10", "20", "30", "40"], False: ["10", "20"]}


def test_surface_of_a_home_includes_other_lines_of_its_sale(spark):
    lines = [sale("1400.0", "01/02/2022", "9,00", surface=s, kind=k) for s, k in (("70", "Maison"), ("30", "Local"), (None, None))]
    assert [float(r["built_surface"]) for r in homes.homes_sold(B.sales(spark, lines)).collect()] == [100]


def test_price_index_is_the_least_squares_fit(spark):
    pick = random.Random(4)
    quarters = [date(2021 + i // 4, 1 + i % 4 * 3, 1) for i in range(8)]
    sales = []
    for i in range(220):
        place, kind, quarter = pick.randrange(5), pick.choice(["Maison", "Appartement"]), pick.randrange(6)
        sales.append((f"0100{place}", kind, quarters[quarter], pick.randrange(50_000, 900_000), pick.randrange(20, 200), i))
    # The last two quarters are tied to each other, but not to the others.
    sales += [("01009", "Maison", quarters[q], 100_000 * q, 80, q) for q in (6, 7)]
    # A department without sales in the base quarter.
    sales += [("02000", "Maison", quarters[2], 100_000, 80, 0)]

    def index(factor):
        lines = [sale(p, f"{1 + i % 28:02}/{q.month + i % 3:02}/{q.year}", str(price * factor), str(m2), kind, code_commune=str(i))
                 for p, kind, q, price, m2, i in sales]
        rows = homes.home_price_index(B.sales(spark, lines), base=quarters[4]).collect()
        return {(r["dept_code"], r["quarter"]): (r["homes"], r["price_index"]) for r in rows}

    found = index(1)
    known = [s for s in sales if s[0] < "01009"]
    strata = sorted({s[:2] for s in known})
    design = np.zeros((len(known), len(strata) + 6))
    for row, s in enumerate(known):
        design[row, strata.index(s[:2])] = design[row, len(strata) + quarters.index(s[2])] = 1
    fit = np.linalg.lstsq(design, np.array([math.log(s[3] / s[4]) for s in known]), rcond=None)[0][len(strata):]
    for q in range(6):
        count, value = found["01", quarters[q]]
        assert count == sum(s[2] == quarters[q] for s in known)
        assert value == pytest.approx(100 * math.exp(fit[q] - fit[4]), rel=1e-9)
    assert [found["01", q] for q in quarters[6:]] == [(1, None), (1, None)]
    assert found["02", quarters[2]] == (1, None) and len(found) == 9
    assert index(3)["01", quarters[0]][1] == pytest.approx(found["01", quarters[0]][1], rel=1e-9)
    assert homes.home_price_index(B.sales(spark, [])).count() == 0
