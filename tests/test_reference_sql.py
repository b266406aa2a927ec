"""Each job matches its reference SQL, run by DuckDB over the same raw tables."""

from __future__ import annotations

import importlib
import os

import pytest
from compare import differences
from pyspark.sql import functions as F

from habitat import jobs
from habitat.plans import curated, places

PLAN_MODULES = (
    "habitat.plans.metrics",
    "habitat.plans.curated",
    "habitat.plans.overview",
    "habitat.plans.ranking",
    "habitat.plans.reports",
    "habitat.plans.market",
    "habitat.plans.crime",
    "habitat.plans.quality",
    "habitat.plans.profiles",
    "habitat.streaming.sales",
    "habitat.plans.publish",
    "habitat.plans.places",
    "habitat.plans.homes",
)


def reference_cases():
    cases = {}
    for module_name in PLAN_MODULES:
        module = importlib.import_module(module_name)
        for attr in dir(module):
            if attr.endswith("_SQL") and hasattr(jobs, attr[:-4].lower()):
                cases.setdefault(attr[:-4].lower(), getattr(module, attr))
    return sorted(cases.items())


@pytest.mark.parametrize("name,sql", reference_cases(), ids=[n for n, _ in reference_cases()])
def test_job_matches_reference_sql(spark, small_folder, name, sql):
    result = getattr(jobs, name)(spark, small_folder)
    assert differences(result, small_folder, sql) is None


@pytest.mark.parametrize("name,sql", [("curated_sales", curated.CURATED_SALES_WITHOUT_IDS_SQL),
                                      ("curated_schools", curated.CURATED_SCHOOLS_WITHOUT_IDS_SQL)])
def test_numbered_tables_match_apart_from_ids(spark, small_folder, name, sql):
    result = getattr(jobs, name)(spark, small_folder)
    ids = sorted(r["id"] for r in result.select("id").collect())
    assert ids == list(range(1, len(ids) + 1))
    assert differences(result.drop("id"), small_folder, sql) is None


def test_similar_towns_match_all_pairs(spark, small_folder):
    found = jobs.similar_towns(spark, small_folder).withColumn("distance", F.round("distance", 6))
    assert differences(found, small_folder, places.SIMILAR_TOWNS_ROUNDED_SQL) is None


def test_nearest_schools_match_all_pairs(spark, small_folder):
    found = jobs.nearest_schools(spark, small_folder).withColumn("distance_km", F.round("distance_km", 6))
    assert differences(found, small_folder, places.NEAREST_SCHOOLS_ROUNDED_SQL) is None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["department_overview", "location_details", "curated_communes", "quarantine_bad_sales"])
def test_key_jobs_match_on_larger_and_dirtier_tables(spark, name, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    sql = dict(reference_cases())[name]
    assert differences(getattr(jobs, name)(spark, folder), folder, sql) is None
