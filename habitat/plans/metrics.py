"""Price, crime and school indicators by postal code, commune and department.

All means are exact: prices are parsed straight to decimals, summed, and the
sum is divided by the count and rounded half up once, so the result does
not depend on how partial aggregates are merged. Aggregations run with
Spark's partial (map-side) aggregation, so a postal code holding a large
share of the sales is combined locally before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from habitat.functions import reference_sql as R
from habitat.functions.cleaning import (
    PRICE_TYPE,
    RATE_TYPE,
    department_number,
    department_of,
    half_up_mean,
    pad_code,
    price,
    rate,
    sale_postal_code,
)
from habitat.sources.storage import ensure_checkpoint_dir


def sale_prices(mutations: DataFrame) -> DataFrame:
    """Sale lines with cleaned price, postal code and derived department."""
    return mutations.select(
        "*",
        price("valeur_fonciere").alias("price"),
        sale_postal_code("code_postal").alias("postal_code"),
    ).withColumn("dept_code", department_of("postal_code"))


def mean_price(total_alias: str = "average_cost") -> list:
    """Aggregates for a half-up mean price and the line count of a group."""
    return [
        half_up_mean(F.sum("price"), F.count("price"), PRICE_TYPE, 2).alias(total_alias),
        F.count(F.lit(1)).alias("sales"),
    ]


def postal_price_totals(mutations: DataFrame) -> DataFrame:
    """Exact partial sums per cleaned postal code: price total, priced lines, all lines.

    Coarser price means (department, region) are derived from these sums, so
    one scan of the sale lines feeds every price indicator of a plan, and
    Spark reuses the same shuffle wherever the partial sums appear twice.
    """
    return sale_prices(mutations).groupBy("postal_code").agg(
        F.sum("price").alias("total"),
        F.count("price").alias("priced"),
        F.count(F.lit(1)).alias("sales"),
    )


def avg_price_by_postal(mutations: DataFrame) -> DataFrame:
    """Mean price of every sale line per cleaned postal code; NULL codes form a group."""
    return postal_price_totals(mutations).select(
        "postal_code", half_up_mean(F.col("total"), F.col("priced"), PRICE_TYPE, 2).alias("average_cost"), "sales"
    )


def department_price_totals(mutations: DataFrame, postal_totals: DataFrame | None = None) -> DataFrame:
    """Exact price sums per department of the sale's postal code, from the postal partial sums."""
    totals = postal_totals if postal_totals is not None else postal_price_totals(mutations)
    return (
        totals.withColumn("dept_code", department_of("postal_code"))
        .groupBy("dept_code")
        .agg(F.sum("total").alias("total"), F.sum("priced").alias("priced"), F.sum("sales").alias("sales"))
    )


def shared_postal_totals(mutations: DataFrame) -> DataFrame:
    """Postal partial sums materialized once, for plans that need them at two levels.

    The result has one row per postal code, so it is small at any scale;
    checkpointing it guarantees a single scan of the sale lines even where
    the optimizer pushes different filters into the two consumers.
    """
    ensure_checkpoint_dir(mutations.sparkSession)
    return postal_price_totals(mutations).checkpoint(eager=True)


def department_sale_mean(mutations: DataFrame, postal_totals: DataFrame | None = None) -> DataFrame:
    """Mean price of individual sale lines per department of the sale's postal code."""
    return department_price_totals(mutations, postal_totals).select(
        "dept_code",
        half_up_mean(F.col("total"), F.col("priced"), PRICE_TYPE, 2).alias("avg_valeur_fonciere"),
        F.col("sales").cast("long").alias("sales"),
    )


def avg_price_by_commune_name(mutations: DataFrame) -> DataFrame:
    """Mean sale price per commune name as written, merging namesakes."""
    return sale_prices(mutations).groupBy("commune").agg(*mean_price("average_cost"))


def crime_rates(crime: DataFrame) -> DataFrame:
    """Crime rows with padded commune code and the rate read as a decimal."""
    return crime.select("*", pad_code("codgeo_2024").alias("codgeo"), rate("tauxpourmille").alias("rate"))


def crime_rate_by_commune(crime: DataFrame) -> DataFrame:
    """Unweighted mean rate per padded INSEE code over all years and classes."""
    return (
        crime_rates(crime)
        .groupBy("codgeo")
        .agg(
            half_up_mean(F.sum("rate"), F.count("rate"), RATE_TYPE, 10).alias("safety_rate"),
            F.count(F.lit(1)).alias("rows"),
        )
    )


def department_commune_means(curated_communes: DataFrame) -> DataFrame:
    """Per department, means of the rounded commune indicators; each line counts."""
    return (
        curated_communes.withColumn("dept_code", department_of("code_postal"))
        .groupBy("dept_code")
        .agg(
            half_up_mean(F.sum("average_cost"), F.count("average_cost"), PRICE_TYPE, 2).alias("average_cost"),
            half_up_mean(F.sum("safety_rate"), F.count("safety_rate"), RATE_TYPE, 10).alias("safety_rate"),
            F.count(F.lit(1)).alias("communes"),
        )
    )


def school_count_by_commune_name(schools: DataFrame) -> DataFrame:
    """School directory lines per commune name, namesakes merged."""
    return schools.groupBy(F.col("nom_commune").alias("commune")).agg(F.count(F.lit(1)).alias("school_count"))


def schools_by_department(schools: DataFrame) -> DataFrame:
    """School lines per department derived from the padded school postal code."""
    return (
        schools.select(department_of(pad_code("code_postal")).alias("dept_code"))
        .groupBy("dept_code")
        .agg(F.count(F.lit(1)).alias("school_count"))
    )


def school_count_by_department(departments: DataFrame, schools: DataFrame) -> DataFrame:
    """Schools per kept department, 0 when none; the school's own department is ignored."""
    counts = schools_by_department(schools)
    return (
        departments.select("num_dep")
        .join(counts, F.col("num_dep") == F.col("dept_code"), "left")
        .select("num_dep", F.coalesce("school_count", F.lit(0)).cast("long").alias("school_count"))
    )


def normalize_department_codes(departements: DataFrame) -> DataFrame:
    """Each distinct raw department code with its two-character form and line count."""
    return departements.groupBy(F.col("num_dep").alias("raw_num_dep")).agg(F.count(F.lit(1)).alias("lines")).select(
        "raw_num_dep", department_number("raw_num_dep").alias("num_dep"), "lines"
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)


AVG_PRICE_BY_POSTAL_SQL = f"""
SELECT postal_code, {R.price_mean()} AS average_cost, COUNT(*) AS sales
FROM {R.sales_view()} s GROUP BY postal_code
"""

DEPARTMENT_SALE_MEAN_SQL = f"""
SELECT dept_code, {R.price_mean()} AS avg_valeur_fonciere, COUNT(*) AS sales
FROM {R.sales_view()} s GROUP BY dept_code
"""

AVG_PRICE_BY_COMMUNE_NAME_SQL = f"""
SELECT commune, {R.price_mean()} AS average_cost, COUNT(*) AS sales
FROM {R.sales_view()} s GROUP BY commune
"""

CRIME_RATE_BY_COMMUNE_SQL = f"""
SELECT codgeo, {R.rate_mean()} AS safety_rate, COUNT(*) AS "rows"
FROM {R.crime_view()} c GROUP BY codgeo
"""

DEPARTMENT_COMMUNE_MEANS_SQL = f"""
SELECT dept_code, {R.price_mean('average_cost')} AS average_cost, {R.rate_mean('safety_rate')} AS safety_rate,
       COUNT(*) AS communes
FROM (SELECT {R.department_of('postal5')} AS dept_code, average_cost, safety_rate FROM {R.commune_indicators_view()} i) d
GROUP BY dept_code
"""

SCHOOL_COUNT_BY_COMMUNE_NAME_SQL = """
SELECT nom_commune AS commune, COUNT(*) AS school_count FROM schools GROUP BY nom_commune
"""

SCHOOL_COUNT_BY_DEPARTMENT_SQL = f"""
SELECT d.num_dep, COALESCE(n.school_count, 0) AS school_count
FROM {R.valid_departments_view()} d
LEFT JOIN (SELECT {R.department_of(R.pad('code_postal'))} AS dept_code, COUNT(*) AS school_count
           FROM schools GROUP BY 1) n ON d.num_dep = n.dept_code
"""

NORMALIZE_DEPARTMENT_CODES_SQL = f"""
SELECT raw_num_dep, {R.department_number('raw_num_dep')} AS num_dep, lines
FROM (SELECT num_dep AS raw_num_dep, COUNT(*) AS lines FROM departements GROUP BY num_dep) g
"""
