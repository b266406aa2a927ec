"""Recorded-offence figures: typed measures, trends and department roll-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from habitat.functions import reference_sql as R
from habitat.functions.cleaning import decimal_text, department_of, pad_code, whole_number


def clean_decimal_commas(crime: DataFrame) -> DataFrame:
    """Decimal-comma measures of the crime table read as decimals, unreadable text as NULL."""
    return crime.select(
        F.col("codgeo_2024").alias("codgeo"),
        "annee",
        "classe",
        decimal_text("tauxpourmille", "decimal(20,10)").alias("tauxpourmille"),
        decimal_text("complementinfoval", "decimal(15,2)").alias("complementinfoval"),
        decimal_text("complementinfotaux", "decimal(20,10)").alias("complementinfotaux"),
        decimal_text("log", "decimal(15,2)").alias("log"),
    )


def crime_by_department_class_year(crime: DataFrame) -> DataFrame:
    """Offences, population and rate per thousand by department, year and class."""
    rows = crime.select(
        department_of(pad_code("codgeo_2024")).alias("dept_code"),
        whole_number("annee").alias("annee"),
        "classe",
        whole_number("faits").alias("faits"),
        whole_number("pop").alias("pop"),
        "valeur_publiee",
    )
    sums = rows.groupBy("dept_code", "annee", "classe").agg(
        F.sum("faits").cast("long").alias("faits"),
        F.sum(F.when(F.col("faits").isNotNull(), F.col("pop"))).cast("long").alias("population"),
        F.count_if(F.col("valeur_publiee") == "ndiff").alias("withheld"),
    )
    rate = F.when(F.col("population") != 0, F.col("faits").cast("double") * 1000 / F.col("population").cast("double"))
    return sums.withColumn("rate_per_mille", rate)


def commune_crime_trend(crime: DataFrame) -> DataFrame:
    """Yearly offence totals per commune with the change from its previous reported year."""
    yearly = (
        crime.select(
            pad_code("codgeo_2024").alias("codgeo"),
            whole_number("annee").alias("annee"),
            whole_number("faits").alias("faits"),
            "valeur_publiee",
        )
        .where(F.col("annee").isNotNull())
        .groupBy("codgeo", "annee")
        .agg(
            F.sum("faits").cast("long").alias("faits"),
            F.count_if(F.col("valeur_publiee") == "ndiff").alias("withheld"),
        )
    )
    # After aggregation a commune has one row per year, so its window stays small.
    previous = F.lag("faits").over(Window.partitionBy("codgeo").orderBy("annee"))
    return yearly.withColumn("change", F.col("faits") - previous)


def unmatched_crime_codes(crime: DataFrame, communes: DataFrame) -> DataFrame:
    """Crime commune codes unknown to the postal directory, with rows and year span."""
    per_code = (
        crime.select(pad_code("codgeo_2024").alias("codgeo"), whole_number("annee").alias("annee"))
        .groupBy("codgeo")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("annee").alias("first_year"),
            F.max("annee").alias("last_year"),
        )
    )
    known = communes.select(pad_code("code_commune_INSEE").alias("insee5")).distinct()
    return per_code.join(known, per_code["codgeo"] == known["insee5"], "left_anti")


# ---------------------------------------------------------------- reference SQL (DuckDB)

NORMALIZE_HEADERS_SQL = "SELECT * FROM crime_counts"

CLEAN_DECIMAL_COMMAS_SQL = f"""
SELECT codgeo_2024 AS codgeo, annee, classe,
       {R.decimal_text('tauxpourmille', 'DECIMAL(20,10)')} AS tauxpourmille,
       {R.decimal_text('complementinfoval', 'DECIMAL(15,2)')} AS complementinfoval,
       {R.decimal_text('complementinfotaux', 'DECIMAL(20,10)')} AS complementinfotaux,
       {R.decimal_text('"log"', 'DECIMAL(15,2)')} AS "log"
FROM crime_counts
"""

CRIME_BY_DEPARTMENT_CLASS_YEAR_SQL = f"""
SELECT dept_code, annee, classe, faits, population, withheld,
       CASE WHEN population <> 0 THEN CAST(faits AS DOUBLE) * 1000 / CAST(population AS DOUBLE) END AS rate_per_mille
FROM (
  SELECT dept_code, annee, classe, CAST(sum(faits) AS BIGINT) AS faits,
         CAST(sum(CASE WHEN faits IS NOT NULL THEN pop END) AS BIGINT) AS population,
         COUNT(*) FILTER (WHERE valeur_publiee = 'ndiff') AS withheld
  FROM (SELECT {R.department_of(R.pad('codgeo_2024'))} AS dept_code, {R.whole_number('annee')} AS annee, classe,
               {R.whole_number('faits')} AS faits, {R.whole_number('pop')} AS pop, valeur_publiee FROM crime_counts) r
  GROUP BY dept_code, annee, classe
) g
"""

COMMUNE_CRIME_TREND_SQL = f"""
SELECT codgeo, annee, faits, withheld, faits - lag(faits) OVER (PARTITION BY codgeo ORDER BY annee) AS change
FROM (
  SELECT codgeo, annee, CAST(sum(faits) AS BIGINT) AS faits, COUNT(*) FILTER (WHERE valeur_publiee = 'ndiff') AS withheld
  FROM (SELECT {R.pad('codgeo_2024')} AS codgeo, {R.whole_number('annee')} AS annee,
               {R.whole_number('faits')} AS faits, valeur_publiee FROM crime_counts) r
  WHERE annee IS NOT NULL GROUP BY codgeo, annee
) y
"""

UNMATCHED_CRIME_CODES_SQL = f"""
SELECT codgeo, COUNT(*) AS "rows", min(annee) AS first_year, max(annee) AS last_year
FROM (SELECT {R.pad('codgeo_2024')} AS codgeo, {R.whole_number('annee')} AS annee FROM crime_counts) c
WHERE codgeo NOT IN (SELECT {R.pad('code_commune_INSEE')} FROM communes WHERE {R.pad('code_commune_INSEE')} IS NOT NULL)
   OR codgeo IS NULL
GROUP BY codgeo
"""
