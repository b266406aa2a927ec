"""Small raw tables built in tests, with every raw column as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from habitat.sources.tables import COMMUNE_COLUMNS, SALE_COLUMNS, SCHOOL_COLUMNS

CRIME_COLUMNS = ("codgeo_2024", "annee", "classe", "unite_de_compte", "valeur_publiee", "faits", "tauxpourmille",
                 "complementinfoval", "complementinfotaux", "pop", "mill_pop", "log", "mill_log")


def table(spark: SparkSession, columns, rows: list[dict]) -> DataFrame:
    schema = ", ".join(f"`{c}` string" for c in columns)
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], schema)


def communes(spark, rows):
    return table(spark, COMMUNE_COLUMNS, rows)


def sales(spark, rows):
    return table(spark, SALE_COLUMNS, rows)


def schools(spark, rows):
    return table(spark, SCHOOL_COLUMNS, rows)


def crime(spark, rows):
    return table(spark, CRIME_COLUMNS, rows)


def departements(spark, rows):
    return table(spark, ("num_dep", "dep_name", "region_name"), rows)


def documents(spark, rows: list[tuple[int, str]]):
    return spark.createDataFrame(rows, "doc_id bigint, body string")
