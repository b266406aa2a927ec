"""Property-market indicators over sale lines.

Sale lines are cleaned with the same rules as the curated sales table and
reduced with partial aggregation. Percentiles are exact (nearest rank) or
approximate with mergeable sketches when the history is too large to sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from habitat.functions import reference_sql as R
from habitat.functions.cleaning import (
    PRICE_TYPE,
    decimal_text,
    department_of,
    half_up_mean,
    number_text,
    pad_code,
    sale_postal_code,
    strict_date,
    whole_number,
)
from habitat.operators.membership import maybe_repeated
from habitat.operators.percentiles import nearest_rank
from habitat.plans.metrics import sale_prices
from habitat.plans.profiles import chosen_profiles
from habitat.sources.tables import SALE_COLUMNS

HOUSING_TYPES = ("Maison", "Appartement")
# Relative rank error of the approximate quantile sketch is 1 / accuracy: 0.1 %,
# ten times inside the 1 % allowed, while keeping each group's sketch small.
QUANTILE_ACCURACY = 1000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def price_per_m2_lines(mutations: DataFrame) -> DataFrame:
    """House and flat lines with a readable price and a built surface above zero."""
    lines = sale_prices(mutations).withColumn("built", number_text("surface_reelle_bati"))
    return lines.where(
        F.col("type_local").isin(*HOUSING_TYPES) & F.col("price").isNotNull() & (F.col("built") > 0)
    ).withColumn("price_m2", F.col("price").cast("double") / F.col("built"))


def price_per_m2_by_postal(mutations: DataFrame) -> DataFrame:
    """Exact median price per square metre per postal code and property type."""
    return nearest_rank(price_per_m2_lines(mutations), ["postal_code", "type_local"], "price_m2", {"median_price_m2": 50})


def price_per_m2_by_department_type(mutations: DataFrame) -> DataFrame:
    """Exact 10th, 50th and 90th percentile price per square metre per department and type."""
    return nearest_rank(
        price_per_m2_lines(mutations),
        ["dept_code", "type_local"],
        "price_m2",
        {"p10_price_m2": 10, "p50_price_m2": 50, "p90_price_m2": 90},
    )


def monthly_sales_by_department(mutations: DataFrame) -> DataFrame:
    """Lines and mean price per department and month of a valid sale date."""
    dated = sale_prices(mutations).withColumn("sale_date", strict_date("date_mutation"))
    return (
        dated.where(F.col("sale_date").isNotNull())
        .groupBy("dept_code", F.trunc("sale_date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("sales"), half_up_mean(F.sum("price"), F.count("price"), PRICE_TYPE, 2).alias("avg_valeur_fonciere"))
    )


def sales_by_nature_and_type(mutations: DataFrame) -> DataFrame:
    """Sale lines and mean price per department, kind of transfer and kind of property."""
    return (
        sale_prices(mutations)
        .groupBy("dept_code", "nature_mutation", "type_local")
        .agg(F.count(F.lit(1)).alias("sales"), half_up_mean(F.sum("price"), F.count("price"), PRICE_TYPE, 2).alias("avg_valeur_fonciere"))
    )


TRANSFER_KEYS = ("date_mutation", "nature_mutation", "valeur_fonciere", "code_departement", "code_commune", "code_postal")


def distinct_mutations(mutations: DataFrame) -> DataFrame:
    """Property transfers rebuilt from de-duplicated sale lines.

    Only lines that may be repeated are shuffled to drop their copies. All are
    partly summed before the next shuffle, so a very frequent transfer reaches no
    task whole.
    """
    lines = mutations.select(*SALE_COLUMNS)
    repeated = maybe_repeated(lines)
    lines = lines.where(~repeated).unionByName(lines.where(repeated).distinct())
    built = decimal_text("surface_reelle_bati", "decimal(10,2)", comma=False, trim=True)
    land = decimal_text("surface_terrain", "decimal(10,2)", comma=False, trim=True)
    transfers = lines.groupBy(*TRANSFER_KEYS).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(built).cast("decimal(20,2)").alias("built_surface"),
        F.sum(land).cast("decimal(20,2)").alias("land_surface"),
        F.count_if(F.col("type_local") == "Maison").alias("houses"),
        F.count_if(F.col("type_local") == "Appartement").alias("flats"),
    )
    return transfers.select(
        F.col("date_mutation").alias("date_text"),
        "nature_mutation",
        F.col("valeur_fonciere").alias("price_text"),
        F.col("code_departement").alias("department_code"),
        F.col("code_commune").alias("commune_code"),
        F.col("code_postal").alias("postal_text"),
        decimal_text("valeur_fonciere", PRICE_TYPE).alias("valeur_fonciere"),
        sale_postal_code("code_postal").alias("postal_code"),
        "lines",
        "built_surface",
        "land_surface",
        "houses",
        "flats",
    )


def approx_median_price_by_department(mutations: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median sale price per department from a mergeable quantile sketch."""
    priced = sale_prices(mutations).where(F.col("price").isNotNull())
    return priced.groupBy("dept_code").agg(
        F.count(F.lit(1)).alias("sales"),
        F.percentile_approx("price", 0.5, accuracy).cast(PRICE_TYPE).alias("median_price"),
    )


def approx_price_deciles_by_postal(mutations: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Price deciles per postal code from a mergeable quantile sketch."""
    priced = sale_prices(mutations).where(F.col("price").isNotNull())
    levels = [k / 10 for k in range(1, 10)]
    return priced.groupBy("postal_code").agg(
        F.count(F.lit(1)).alias("sales"),
        F.percentile_approx("price", levels, accuracy).cast(f"array<{PRICE_TYPE}>").alias("deciles"),
    )


def approx_distinct_postal_by_department(mutations: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of distinct sale postal codes per department."""
    return sale_prices(mutations).groupBy("dept_code").agg(
        F.count(F.lit(1)).alias("sales"),
        F.approx_count_distinct("postal_code", rsd).cast("long").alias("postal_codes"),
    )


def profile_price_gap(city_profiles: DataFrame, mutations: DataFrame) -> DataFrame:
    """Advertised house price of a town profile against the observed mean of house sales."""
    profiles = chosen_profiles(city_profiles).select(
        "departement",
        F.regexp_replace("maison_prix", "[^0-9]", "").alias("_digits"),
    ).select(
        "departement",
        F.when(F.col("_digits") != "", F.col("_digits").try_cast("long")).alias("profile_price"),
    )
    houses = (
        sale_prices(mutations)
        .where(F.col("type_local") == "Maison")
        .groupBy("postal_code")
        .agg(half_up_mean(F.sum("price"), F.count("price"), PRICE_TYPE, 2).alias("observed_price"), F.count(F.lit(1)).alias("houses"))
    )
    joined = profiles.join(houses, profiles["departement"] == houses["postal_code"], "inner")
    return joined.where((F.col("profile_price") > 0) & (F.col("houses") > 0)).select(
        F.col("departement").alias("postal_code"),
        "profile_price",
        "observed_price",
        "houses",
        (F.col("observed_price").cast("double") / F.col("profile_price").cast("double") - 1).alias("gap_ratio"),
    )


# ---------------------------------------------------------------- cleaning reports


def clean_sale_dates(mutations: DataFrame) -> DataFrame:
    """Each distinct sale-date text with its strict day/month/year reading and line count."""
    return mutations.groupBy(F.col("date_mutation").alias("date_text")).agg(F.count(F.lit(1)).alias("lines")).select(
        "date_text", strict_date("date_text").alias("mutation_date"), "lines"
    )


def repair_postal_codes(mutations: DataFrame) -> DataFrame:
    """Each distinct sale postal-code text with its repaired five-character code."""
    return mutations.groupBy(F.col("code_postal").alias("raw_postal")).agg(F.count(F.lit(1)).alias("lines")).select(
        "raw_postal", sale_postal_code("raw_postal").alias("postal_code"), "lines"
    )


def coerce_sale_types(mutations: DataFrame) -> DataFrame:
    """Numeric sale columns typed, unreadable or overflowing text giving NULL."""
    return mutations.select(
        whole_number("no_voie").alias("no_voie"),
        whole_number("no_plan").alias("no_plan"),
        whole_number("nombre_de_lots").alias("nombre_de_lots"),
        whole_number("nombre_pieces_principales").alias("nombre_pieces"),
        decimal_text("surface_reelle_bati", "decimal(10,2)", comma=False, trim=True).alias("surface_reelle_bati"),
        decimal_text("surface_terrain", "decimal(10,2)", comma=False, trim=True).alias("surface_terrain"),
        decimal_text("valeur_fonciere", PRICE_TYPE, trim=True).alias("valeur_fonciere"),
    )


def pad_commune_codes(communes: DataFrame) -> DataFrame:
    """Each distinct pair of raw directory codes with both codes padded to five characters."""
    return communes.groupBy(
        F.col("code_commune_INSEE").alias("raw_insee"), F.col("code_postal").alias("raw_postal")
    ).agg(F.count(F.lit(1)).alias("lines")).select(
        "raw_insee",
        "raw_postal",
        pad_code("raw_insee").alias("code_commune_INSEE"),
        pad_code("raw_postal").alias("code_postal"),
        "lines",
    )


def derive_department(communes: DataFrame) -> DataFrame:
    """Each padded directory postal code with its department code and line count."""
    return (
        communes.groupBy(pad_code("code_postal").alias("code_postal"))
        .agg(F.count(F.lit(1)).alias("lines"))
        .select("code_postal", department_of("code_postal").alias("dept_code"), "lines")
    )


def implausible_sale_prices(mutations: DataFrame, factor: int = 10) -> DataFrame:
    """Sale lines priced over ``factor`` times above or below the median of their department and kind of property.

    The median is exact. There are only as many as departments times kinds of
    property, so they are sent to the lines, which stay where they are read.
    """
    groups = ["dept_code", "type_local"]
    lines = sale_prices(mutations).where(F.col("price").isNotNull())
    medians = nearest_rank(lines.select(*groups, "price"), groups, "price", {"median_price": 50})
    medians = medians.select("median_price", *(F.col(g).alias(f"group_{g}") for g in groups))
    verdict = F.when(F.col("price") * factor < F.col("median_price"), "too_low").when(
        F.col("price") > F.col("median_price") * factor, "too_high"
    )
    same = [F.col(g).eqNullSafe(F.col(f"group_{g}")) for g in groups]
    return lines.join(F.broadcast(medians), same).withColumn("verdict", verdict).where("verdict is not null").select(
        "date_mutation", "code_postal", "commune", "type_local", "dept_code", "price", "median_price", "verdict"
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

_SQL_M2_LINES = f"""(
  SELECT *, CAST(price AS DOUBLE) / built AS price_m2 FROM (
    SELECT *, (CASE WHEN regexp_full_match(surface_reelle_bati, {R.DECIMAL_RE})
                    THEN TRY_CAST(surface_reelle_bati AS DOUBLE) END) AS built
    FROM {R.sales_view()} s) b
  WHERE type_local IN ('Maison', 'Appartement') AND price IS NOT NULL AND built > 0
)"""


def _sql_nearest_rank(groups: str, percents: dict[str, int]) -> str:
    picks = ", ".join(
        f"max(CASE WHEN k = (n * {p} + 99) // 100 THEN price_m2 END) AS {name}" for name, p in percents.items()
    )
    return f"""
SELECT {groups}, max(n) AS lines, {picks} FROM (
  SELECT {groups}, price_m2, ROW_NUMBER() OVER (PARTITION BY {groups} ORDER BY price_m2) AS k,
         COUNT(*) OVER (PARTITION BY {groups}) AS n
  FROM {_SQL_M2_LINES} m
) r GROUP BY {groups}
"""


PRICE_PER_M2_BY_POSTAL_SQL = _sql_nearest_rank("postal_code, type_local", {"median_price_m2": 50})

PRICE_PER_M2_BY_DEPARTMENT_TYPE_SQL = _sql_nearest_rank(
    "dept_code, type_local", {"p10_price_m2": 10, "p50_price_m2": 50, "p90_price_m2": 90}
)

MONTHLY_SALES_BY_DEPARTMENT_SQL = f"""
SELECT dept_code, month, COUNT(*) AS sales, {R.price_mean()} AS avg_valeur_fonciere FROM (
  SELECT *, CAST(date_trunc('month', {R.strict_date('date_mutation')}) AS DATE) AS month FROM {R.sales_view()} s
) d WHERE month IS NOT NULL GROUP BY dept_code, month
"""

SALES_BY_NATURE_AND_TYPE_SQL = f"""
SELECT dept_code, nature_mutation, type_local, COUNT(*) AS sales, {R.price_mean()} AS avg_valeur_fonciere
FROM {R.sales_view()} s GROUP BY dept_code, nature_mutation, type_local
"""

DISTINCT_MUTATIONS_SQL = f"""
SELECT date_mutation AS date_text, nature_mutation, valeur_fonciere AS price_text,
       code_departement AS department_code, code_commune AS commune_code, code_postal AS postal_text,
       {R.price('valeur_fonciere')} AS valeur_fonciere, {R.sale_postal('code_postal')} AS postal_code,
       COUNT(*) AS lines,
       CAST(sum({R.decimal_text('surface_reelle_bati', 'DECIMAL(10,2)', comma=False, trim=True)}) AS DECIMAL(20,2)) AS built_surface,
       CAST(sum({R.decimal_text('surface_terrain', 'DECIMAL(10,2)', comma=False, trim=True)}) AS DECIMAL(20,2)) AS land_surface,
       COUNT(*) FILTER (WHERE type_local = 'Maison') AS houses,
       COUNT(*) FILTER (WHERE type_local = 'Appartement') AS flats
FROM (SELECT DISTINCT * FROM mutations) d
GROUP BY date_mutation, nature_mutation, valeur_fonciere, code_departement, code_commune, code_postal
"""

CLEAN_SALE_DATES_SQL = f"""
SELECT date_text, {R.strict_date('date_text')} AS mutation_date, lines
FROM (SELECT date_mutation AS date_text, COUNT(*) AS lines FROM mutations GROUP BY date_mutation) g
"""

REPAIR_POSTAL_CODES_SQL = f"""
SELECT raw_postal, {R.sale_postal('raw_postal')} AS postal_code, lines
FROM (SELECT code_postal AS raw_postal, COUNT(*) AS lines FROM mutations GROUP BY code_postal) g
"""

COERCE_SALE_TYPES_SQL = f"""
SELECT {R.whole_number('no_voie')} AS no_voie, {R.whole_number('no_plan')} AS no_plan,
       {R.whole_number('nombre_de_lots')} AS nombre_de_lots, {R.whole_number('nombre_pieces_principales')} AS nombre_pieces,
       {R.decimal_text('surface_reelle_bati', 'DECIMAL(10,2)', comma=False, trim=True)} AS surface_reelle_bati,
       {R.decimal_text('surface_terrain', 'DECIMAL(10,2)', comma=False, trim=True)} AS surface_terrain,
       {R.decimal_text('valeur_fonciere', 'DECIMAL(15,2)', trim=True)} AS valeur_fonciere
FROM mutations
"""

PAD_COMMUNE_CODES_SQL = f"""
SELECT raw_insee, raw_postal, {R.pad('raw_insee')} AS code_commune_INSEE, {R.pad('raw_postal')} AS code_postal, lines
FROM (SELECT code_commune_INSEE AS raw_insee, code_postal AS raw_postal, COUNT(*) AS lines
      FROM communes GROUP BY code_commune_INSEE, code_postal) g
"""

DERIVE_DEPARTMENT_SQL = f"""
SELECT code_postal, {R.department_of('code_postal')} AS dept_code, lines
FROM (SELECT {R.pad('code_postal')} AS code_postal, COUNT(*) AS lines FROM communes GROUP BY 1) g
"""

PROFILE_PRICE_GAP_SQL = f"""
WITH profiles AS (
  SELECT departement, TRY_CAST(NULLIF(regexp_replace(COALESCE(maison_prix, 'N/A'), '[^0-9]', '', 'g'), '') AS BIGINT) AS profile_price
  FROM (SELECT {R.json_text('body', 'departement')} AS departement,
               {R.json_text('body', 'immobilier', 'Maison', 'Prix moyen')} AS maison_prix,
               ROW_NUMBER() OVER (PARTITION BY {R.json_text('body', 'departement')} ORDER BY body, doc_id) AS k
        FROM city_profiles WHERE json_valid(body)) p
  WHERE k = 1 AND departement IS NOT NULL),
houses AS (
  SELECT postal_code, {R.price_mean()} AS observed_price, COUNT(*) AS houses
  FROM {R.sales_view()} s WHERE type_local = 'Maison' GROUP BY postal_code)
SELECT p.departement AS postal_code, p.profile_price, h.observed_price, h.houses,
       CAST(h.observed_price AS DOUBLE) / CAST(p.profile_price AS DOUBLE) - 1 AS gap_ratio
FROM profiles p JOIN houses h ON p.departement = h.postal_code
WHERE p.profile_price > 0 AND h.houses > 0
"""


def price_trend_by_department(mutations: DataFrame) -> DataFrame:
    """Yearly mean sale price per department with the change from the department's previous year.

    Lines without a valid sale date are left out; late registrations count in
    the year they are dated. After aggregation a department has one row per
    year, so the window over its years stays small.
    """
    dated = sale_prices(mutations).withColumn("year", F.year(strict_date("date_mutation")))
    yearly = (
        dated.where(F.col("year").isNotNull())
        .groupBy("dept_code", "year")
        .agg(
            F.count(F.lit(1)).alias("sales"),
            half_up_mean(F.sum("price"), F.count("price"), PRICE_TYPE, 2).alias("avg_valeur_fonciere"),
        )
    )
    previous = F.lag("avg_valeur_fonciere").over(Window.partitionBy("dept_code").orderBy("year"))
    return yearly.select(
        "dept_code",
        "year",
        "sales",
        "avg_valeur_fonciere",
        (F.col("avg_valeur_fonciere") - previous).cast(PRICE_TYPE).alias("change"),
        F.try_divide(F.col("avg_valeur_fonciere").cast("double"), previous.cast("double")).alias("_ratio"),
    ).withColumn("change_ratio", F.col("_ratio") - 1).drop("_ratio")


PRICE_TREND_BY_DEPARTMENT_SQL = f"""
SELECT dept_code, year, sales, avg_valeur_fonciere,
       CAST(avg_valeur_fonciere - lag(avg_valeur_fonciere) OVER w AS DECIMAL(15,2)) AS change,
       CASE WHEN lag(avg_valeur_fonciere) OVER w <> 0
            THEN CAST(avg_valeur_fonciere AS DOUBLE) / CAST(lag(avg_valeur_fonciere) OVER w AS DOUBLE) - 1 END
         AS change_ratio
FROM (
  SELECT dept_code, CAST(year({R.strict_date('date_mutation')}) AS INTEGER) AS year, COUNT(*) AS sales,
         {R.price_mean()} AS avg_valeur_fonciere
  FROM {R.sales_view()} s WHERE {R.strict_date('date_mutation')} IS NOT NULL GROUP BY 1, 2
) y
WINDOW w AS (PARTITION BY dept_code ORDER BY year)
"""

IMPLAUSIBLE_SALE_PRICES_SQL = f"""
WITH lines AS (SELECT * FROM {R.sales_view()} s WHERE price IS NOT NULL),
places AS (SELECT dept_code, type_local, price, ROW_NUMBER() OVER (PARTITION BY dept_code, type_local ORDER BY price) AS k,
                  COUNT(*) OVER (PARTITION BY dept_code, type_local) AS n FROM lines),
medians AS (SELECT dept_code, type_local, price AS median_price FROM places WHERE k = (n + 1) // 2)
SELECT date_mutation, code_postal, commune, l.type_local, l.dept_code, price, median_price,
       CASE WHEN price * 10 < median_price THEN 'too_low' ELSE 'too_high' END AS verdict
FROM lines l JOIN medians m ON l.dept_code IS NOT DISTINCT FROM m.dept_code AND l.type_local IS NOT DISTINCT FROM m.type_local
WHERE price * 10 < median_price OR price > median_price * 10
"""
