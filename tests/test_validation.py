"""Department validation and school identifier versions on rows built here (all values made up)."""

from __future__ import annotations

import builders as B

from habitat.plans import curated, quality


def test_department_lines_are_validated(spark):
    deps = B.departements(spark, [
        {"num_dep": "1", "dep_name": "Ain", "region_name": "R1"},
        {"num_dep": "01", "dep_name": "Ain", "region_name": "R1"},
        {"num_dep": "2", "dep_name": "Aisne", "region_name": "R1"},
        {"num_dep": "2", "dep_name": "Aisne ", "region_name": "R1"},
        {"num_dep": "3", "dep_name": "Allier", "region_name": None},
        {"num_dep": None, "dep_name": "Nowhere", "region_name": "R9"},
        {"num_dep": "971", "dep_name": "", "region_name": "R2"},
    ])
    kept = {r["num_dep"]: r["dep_name"] for r in curated.valid_departments(deps).collect()}
    assert kept == {"01": "Ain", "971": ""}
    reasons = {(r["num_dep"], r["reason"]) for r in curated.quarantined_departments(deps).collect()}
    assert reasons == {("02", "conflicting_code"), ("03", "missing_region_name"), (None, "missing_num_dep")}
    rules = {(r["num_dep"], r["rule"], r["lines"]) for r in curated.department_constraint_violations(deps).collect()}
    assert rules == {("01", "duplicate_code", 2), ("02", "duplicate_code", 2), ("03", "missing_region_name", 1),
                     (None, "missing_num_dep", 1)}


def test_school_versions_compare_nulls_as_equal(spark):
    rows = [
        {"identifiant_de_l_etablissement": "0130483D", "nom_etablissement": "Ecole A", "code_commune": "13055"},
        {"identifiant_de_l_etablissement": "0130483D", "nom_etablissement": "Ecole A", "code_commune": "13055"},
        {"identifiant_de_l_etablissement": "0130483D", "nom_etablissement": "Ecole A bis", "code_commune": None},
        {"identifiant_de_l_etablissement": "0750001A", "nom_etablissement": "Lycee B", "code_commune": "75056"},
        {"identifiant_de_l_etablissement": "0690002B", "nom_etablissement": None, "code_commune": None},
        {"identifiant_de_l_etablissement": "0690002B", "nom_etablissement": None, "code_commune": None},
    ]
    got = {r["identifiant"]: (r["lines"], r["versions"], r["communes"])
           for r in quality.school_identifier_conflicts(B.schools(spark, rows)).collect()}
    assert got == {"0130483D": (3, 2, 1), "0690002B": (2, 1, 0)}
