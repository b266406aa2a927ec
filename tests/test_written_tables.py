"""Jobs that write: what lies in storage afterwards, also when a write stops half-way."""

from __future__ import annotations

import gzip
import shutil
from pathlib import Path

import builders as B
import pytest

from habitat import jobs
from habitat.functions.documents import parse_rating
from habitat.plans.overview import department_crime_rank
from habitat.plans.quality import schools_per_inhabitant_by_commune
from habitat.sources.storage import job_folder
from habitat.sources.tables import read_table


def test_curated_tables_are_replaced_and_returned(spark, small_folder):
    for name, table in (("curated_crime", "safety_data"), ("curated_schools", "schools"),
                        ("curated_departments", "departements")):
        rows = [getattr(jobs, name)(spark, small_folder).count() for _ in range(2)]
        assert rows == [spark.read.parquet(job_folder(spark, "curated", table)).count()] * 2, name
    assert spark.read.parquet(job_folder(spark, "quarantine", "departements")).count() >= 1


def test_sales_table_keeps_its_definition(spark, small_folder):
    jobs.curated_sales(spark, small_folder, table="sales_kept")
    spark.sql("ALTER TABLE sales_kept SET TBLPROPERTIES ('owner_note' = 'made up for the test')")
    again = jobs.curated_sales(spark, small_folder, table="sales_kept")
    assert again.count() == read_table(spark, small_folder, "mutations").count()
    assert "owner_note" in [r["key"] for r in spark.sql("SHOW TBLPROPERTIES sales_kept").collect()]


def test_every_sale_line_is_either_accepted_or_set_aside(spark, small_folder):
    rejected = jobs.quarantine_bad_sales(spark, small_folder).count()
    assert rejected == spark.read.parquet(job_folder(spark, "quarantine", "sales")).count() > 0
    accepted = spark.read.parquet(job_folder(spark, "curated", "accepted_sales")).count()
    assert accepted + rejected == read_table(spark, small_folder, "mutations").count()


def test_jobs_read_only_the_tables_they_need(spark, small_folder, scratch):
    for name in ("communes", "crime_counts", "city_ratings"):
        source = Path(small_folder, f"{name}.parquet")
        (shutil.copytree if source.is_dir() else shutil.copy)(source, Path(scratch, source.name))
    for name in ("geolocated_communes", "classify_safety", "rating_crime_correlation"):
        assert getattr(jobs, name)(spark, scratch).count() > 0, name


def test_rating_numbers(spark):
    # Made-up rating documents.
    values = {"412": 412, "412.0": 412, '"415"': 415, "-5": -5, '"-5"': None, '"4.1"': None, '"n/a"': None, "null": None,
              "1e20": None}
    docs = B.documents(spark, [(i, f'{{"Note moyenne": {v}, "Ville": "X"}}') for i, v in enumerate(values)])
    rows = docs.select("doc_id", parse_rating("body").alias("r")).orderBy("doc_id").collect()
    assert [r["r"]["note_moyenne"] for r in rows] == list(values.values())
    assert {r["r"]["ville"] for r in rows} == {"X"}


def test_department_crime_rank_names_the_largest_class(spark):
    communes = B.communes(spark, [{"code_commune_INSEE": "01001", "code_postal": "01400"}] * 2
                          + [{"code_commune_INSEE": "01002", "code_postal": "01500"}])
    crime = B.crime(spark, [
        {"codgeo_2024": "01001", "classe": "a", "tauxpourmille": "3,0"},
        {"codgeo_2024": "01001", "classe": "b", "tauxpourmille": "1,0"},
        {"codgeo_2024": "1002", "classe": "b", "tauxpourmille": "6,0"},
        {"codgeo_2024": "01002", "classe": "a", "tauxpourmille": "NA"},
    ])
    deps = B.departements(spark, [{"num_dep": "1", "dep_name": "Ain", "region_name": "R"},
                                  {"num_dep": "2", "dep_name": "Aisne", "region_name": "R"}])
    # Lines: 2, 2 and 6 give 10/3; class a adds (1.5 + 1.5) / 3, class b (0.5 + 0.5 + 6) / 3.
    first, second = department_crime_rank(deps, communes, crime).orderBy("crime_rank").collect()
    assert (first["num_dep"], first["top_class"], float(first["safety_rate"])) == ("01", "b", pytest.approx(10 / 3))
    assert first["top_class_rate"] == pytest.approx(7 / 3)
    assert tuple(second) == ("02", "Aisne", None, 2, None, None)


def test_communes_without_population_keep_their_schools(spark):
    schools = B.schools(spark, [{"code_commune": "01001"}, {"code_commune": "01002"}])
    crime = B.crime(spark, [{"codgeo_2024": "01001", "annee": "2020", "pop": "500"}])
    rows = {r[0]: (r["population"], r["schools"], r["schools_per_1000"])
            for r in schools_per_inhabitant_by_commune(schools, crime).collect()}
    assert rows == {"01001": (500, 1, 2.0), "01002": (None, 1, None)}
