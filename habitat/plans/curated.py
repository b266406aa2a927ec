"""The five curated tables of the warehouse.

Raw text is typed and every code is padded before any join, so codes that
lost a leading zero still match. Curated tables carry one run timestamp in
``created_at`` and ``updated_at`` so that a whole refresh is stamped alike.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from habitat.functions import reference_sql as R
from habitat.functions.cleaning import (
    LATITUDE_TYPE,
    PRICE_TYPE,
    RATE_TYPE,
    LONGITUDE_TYPE,
    SURFACE_TYPE,
    decimal_text,
    department_number,
    half_up_mean,
    pad_code,
    rate,
    sale_postal_code,
    strict_date,
    whole_number,
)
from habitat.operators.numbering import number_by_content, number_in_order
from habitat.operators.tables import audit_columns
from habitat.plans.metrics import (
    postal_price_totals,
    shared_postal_totals,
    crime_rate_by_commune,
    department_commune_means,
    department_sale_mean,
)
from habitat.sources.tables import COMMUNE_COLUMNS

# Default run timestamp of a refresh, used when the caller gives none.
DEFAULT_RUN_AT = datetime(2024, 1, 1, 0, 0, 0)

# Columns after the two padded codes that complete the total order of directory lines.
COMMUNE_TIEBREAK = tuple(c for c in COMMUNE_COLUMNS if c not in ("code_commune_INSEE", "code_postal"))


def stamp(df: DataFrame, run_at: datetime | None) -> DataFrame:
    """Add equal created_at and updated_at columns holding the run timestamp."""
    return audit_columns(df, run_at or DEFAULT_RUN_AT)


def surface(c: str) -> Column:
    """A surface in square metres as decimal(10,2); spaces around the text are ignored."""
    return decimal_text(c, SURFACE_TYPE, comma=False, trim=True)


def _without_float_suffix(c: str) -> Column:
    return F.regexp_replace(F.col(c), r"\.0$", "")


# ---------------------------------------------------------------- sales


def typed_sales(mutations: DataFrame, *carried: str) -> DataFrame:
    """One typed row per raw sale line, with any ``carried`` columns as they are; spaces around a price are ignored."""
    return mutations.select(
        strict_date("date_mutation").alias("mutation_date"),
        "nature_mutation",
        decimal_text("valeur_fonciere", PRICE_TYPE, trim=True).alias("valeur_fonciere"),
        _without_float_suffix("no_voie").alias("address"),
        sale_postal_code("code_postal").alias("postal_code"),
        "commune",
        F.col("code_departement").alias("department_code"),
        F.col("code_commune").alias("commune_code"),
        surface("surface_reelle_bati").alias("surface_reelle_bati"),
        whole_number("nombre_pieces_principales").alias("nombre_pieces"),
        surface("surface_terrain").alias("surface_terrain"),
        *carried,
    )


def curated_sales(mutations: DataFrame, run_at: datetime | None = None) -> DataFrame:
    """One typed row per raw sale line, repeats kept, with ids 1..n."""
    typed = typed_sales(mutations)
    numbered = number_by_content(typed)
    return stamp(numbered.select("id", *typed.columns), run_at)


# ---------------------------------------------------------------- communes


def commune_lines(communes: DataFrame) -> DataFrame:
    """Directory lines with padded codes and typed coordinates."""
    return communes.select(
        *COMMUNE_COLUMNS,
        pad_code("code_commune_INSEE").alias("insee5"),
        pad_code("code_postal").alias("postal5"),
        decimal_text("latitude", LATITUDE_TYPE, comma=False).alias("lat"),
        decimal_text("longitude", LONGITUDE_TYPE, comma=False).alias("lon"),
    )


def commune_order() -> list[Column]:
    """Total order of directory lines: padded INSEE, padded postal, then raw columns, NULL first."""
    return [F.col("insee5").asc_nulls_first(), F.col("postal5").asc_nulls_first()] + [
        F.col(c).asc_nulls_first() for c in COMMUNE_TIEBREAK
    ]


def line_order_key(*leading: str) -> Column:
    """Struct that sorts like ``leading`` columns, then the commune id order.

    ``min`` of this struct picks the same line as "smallest ``leading``,
    ties by smallest id" without numbering the table.
    """
    return F.struct(*[F.col(c) for c in leading], "insee5", "postal5", *COMMUNE_TIEBREAK)


def assign_commune_ids(communes: DataFrame) -> DataFrame:
    """Consecutive ids 1..n in the total order of directory lines."""
    numbered = number_in_order(commune_lines(communes), commune_order())
    return numbered.select(
        "id",
        F.col("insee5").alias("code_commune_INSEE"),
        F.col("postal5").alias("code_postal"),
        "nom_commune_postal",
    )


def with_prices(lines: DataFrame, postal_totals: DataFrame) -> DataFrame:
    """Directory lines with the mean price of their postal code."""
    mean = half_up_mean(F.col("total"), F.col("priced"), PRICE_TYPE, 2)
    prices = postal_totals.select("postal_code", mean.alias("average_cost"))
    return lines.join(prices, lines["postal5"] == prices["postal_code"], "left").drop("postal_code")


def with_crime_rates(lines: DataFrame, crime: DataFrame) -> DataFrame:
    """Directory lines with the crime rate of their commune."""
    rates = crime_rate_by_commune(crime).select("codgeo", "safety_rate")
    return lines.join(rates, lines["insee5"] == rates["codgeo"], "left").drop("codgeo")


def commune_indicators(
    communes: DataFrame, mutations: DataFrame, crime: DataFrame, postal_totals: DataFrame | None = None
) -> DataFrame:
    """Directory lines with the mean price of their postal code and crime rate of their commune."""
    totals = postal_totals if postal_totals is not None else postal_price_totals(mutations)
    return with_crime_rates(with_prices(commune_lines(communes), totals), crime)


CURATED_COMMUNE_COLUMNS = (
    "id",
    "code_commune_INSEE",
    "nom_commune_postal",
    "code_postal",
    "libelle_acheminement",
    "latitude",
    "longitude",
    "nom_region",
    "average_cost",
    "safety_rate",
)


def curated_commune_rows(
    communes: DataFrame,
    mutations: DataFrame | None = None,
    crime: DataFrame | None = None,
    postal_totals: DataFrame | None = None,
) -> DataFrame:
    """Curated commune rows with ids, without the audit columns.

    The lines are numbered before anything is joined. An indicator whose
    source is not given is left out, so its tables are not read.
    """
    rows = number_in_order(commune_lines(communes), commune_order())
    indicators = []
    if mutations is not None:
        totals = postal_totals if postal_totals is not None else postal_price_totals(mutations)
        rows = with_prices(rows, totals)
        indicators.append("average_cost")
    if crime is not None:
        rows = with_crime_rates(rows, crime)
        indicators.append("safety_rate")
    return rows.select(
        "id",
        F.col("insee5").alias("code_commune_INSEE"),
        "nom_commune_postal",
        F.col("postal5").alias("code_postal"),
        "libelle_acheminement",
        F.col("lat").alias("latitude"),
        F.col("lon").alias("longitude"),
        "nom_region",
        *indicators,
    )


def curated_communes(
    communes: DataFrame, mutations: DataFrame, crime: DataFrame, run_at: datetime | None = None
) -> DataFrame:
    """The curated commune table: ids, padded codes, coordinates and both indicators, stamped."""
    return stamp(curated_commune_rows(communes, mutations, crime), run_at)


# ---------------------------------------------------------------- crime


def crime_commune_pairs(crime: DataFrame, communes: DataFrame) -> DataFrame:
    """Each crime row joined to every directory line with its padded INSEE code.

    The directory side is bounded by the number of postal lines of a country.
    Spark broadcasts it where it measures it as small, and splits a hot commune
    code over tasks otherwise.
    """
    lines = communes.select(
        pad_code("code_commune_INSEE").alias("insee5"),
        "nom_commune",
        pad_code("code_postal").alias("commune_postal"),
    ).where(F.col("insee5").isNotNull())
    rows = crime.withColumn("codgeo", pad_code("codgeo_2024"))
    return rows.join(lines, rows["codgeo"] == lines["insee5"], "inner")


def curated_crime(crime: DataFrame, communes: DataFrame, run_at: datetime | None = None) -> DataFrame:
    """The curated crime table: every crime row joined to each directory line of its commune, typed and stamped."""
    pairs = crime_commune_pairs(crime, communes)
    typed = pairs.select(
        whole_number("annee").alias("annee"),
        "classe",
        "unite_de_compte",
        decimal_text("valeur_publiee", "decimal(15,2)", comma=False).alias("valeur_publiee"),
        whole_number("faits").alias("faits"),
        "nom_commune",
        F.col("commune_postal").alias("code_postal"),
        rate("tauxpourmille").alias("tauxpourmille"),
    )
    return stamp(typed, run_at)


def crime_rate_by_commune_name(crime: DataFrame, communes: DataFrame) -> DataFrame:
    """Mean rate per commune name over crime x directory pairs, fan-out kept."""
    pairs = crime_commune_pairs(crime, communes).withColumn("rate", rate("tauxpourmille"))
    return pairs.groupBy("nom_commune").agg(
        half_up_mean(F.sum("rate"), F.count("rate"), RATE_TYPE, 10).alias("safety_rate"),
        F.count(F.lit(1)).alias("pairs"),
    )


# ---------------------------------------------------------------- schools


def curated_schools(schools: DataFrame, run_at: datetime | None = None) -> DataFrame:
    """The curated school table: one typed row per directory line with ids 1..n, stamped."""
    typed = schools.select(
        F.col("identifiant_de_l_etablissement").alias("identifiant"),
        "nom_etablissement",
        "type_etablissement",
        "statut_public_prive",
        F.col("adresse_1").alias("address"),
        pad_code("code_postal").alias("postal_code"),
        F.col("nom_commune").alias("commune"),
        F.col("code_departement").alias("department_code"),
        F.col("code_region").alias("region_code"),
        whole_number("nombre_d_eleves").alias("nombre_eleves"),
    )
    numbered = number_by_content(typed)
    return stamp(numbered.select("id", *typed.columns), run_at)


# ---------------------------------------------------------------- departments


def department_lines(departements: DataFrame) -> DataFrame:
    """Padded department lines, exact repeats collapsed, with the reason a line is rejected.

    A line is rejected when a required value is NULL, or when its code also
    appears with other values (every line of that code is then rejected).
    """
    lines = departements.select(department_number("num_dep").alias("num_dep"), "dep_name", "region_name").distinct()
    versions = F.count(F.lit(1)).over(Window.partitionBy("num_dep"))
    reason = (
        F.when(F.col("num_dep").isNull(), F.lit("missing_num_dep"))
        .when(F.col("dep_name").isNull(), F.lit("missing_dep_name"))
        .when(F.col("region_name").isNull(), F.lit("missing_region_name"))
        .when(F.col("_versions") > 1, F.lit("conflicting_code"))
    )
    return lines.withColumn("_versions", versions).withColumn("reason", reason).drop("_versions")


def valid_departments(departements: DataFrame) -> DataFrame:
    """Department lines that pass the key and required-value rules, repeats collapsed."""
    return department_lines(departements).where(F.col("reason").isNull()).drop("reason")


def quarantined_departments(departements: DataFrame) -> DataFrame:
    """Department lines set aside, each with the rule it breaks."""
    return department_lines(departements).where(F.col("reason").isNotNull())


def department_rows(
    departements: DataFrame,
    communes: DataFrame,
    mutations: DataFrame,
    crime: DataFrame,
    postal_totals: DataFrame | None = None,
    commune_rows: DataFrame | None = None,
) -> DataFrame:
    """Kept departments with their commune means and sale mean, without audit columns.

    A caller that already built the postal partial sums or the curated
    commune rows passes them in, so a refresh computes each only once.
    """
    totals = postal_totals if postal_totals is not None else shared_postal_totals(mutations)
    if commune_rows is None:
        commune_rows = commune_indicators(communes, mutations, crime, totals).select(
            F.col("postal5").alias("code_postal"), "average_cost", "safety_rate"
        )
    means = department_commune_means(commune_rows.select("code_postal", "average_cost", "safety_rate")).select(
        F.col("dept_code").alias("_d1"), "average_cost", "safety_rate"
    )
    sales = department_sale_mean(mutations, totals).select(F.col("dept_code").alias("_d2"), "avg_valeur_fonciere")
    deps = valid_departments(departements)
    return (
        deps.join(means, deps["num_dep"] == means["_d1"], "left")
        .join(sales, deps["num_dep"] == sales["_d2"], "left")
        .select("num_dep", "dep_name", "region_name", "average_cost", "safety_rate", "avg_valeur_fonciere")
    )


def curated_departments(
    departements: DataFrame,
    communes: DataFrame,
    mutations: DataFrame,
    crime: DataFrame,
    run_at: datetime | None = None,
) -> DataFrame:
    """The curated department table with commune and sale means, stamped."""
    return stamp(department_rows(departements, communes, mutations, crime), run_at)


def department_constraint_violations(departements: DataFrame) -> DataFrame:
    """Department lines breaking the key or required-value rules of the published table."""
    lines = departements.select(department_number("num_dep").alias("num_dep"), "dep_name", "region_name")
    per_code = lines.groupBy("num_dep").agg(
        F.count(F.lit(1)).alias("all_lines"),
        F.count_if(F.col("dep_name").isNull()).alias("no_name"),
        F.count_if(F.col("region_name").isNull()).alias("no_region"),
    )
    rules = F.array(
        F.struct(F.lit("duplicate_code").alias("rule"), F.col("all_lines").alias("lines"),
                 (F.col("num_dep").isNotNull() & (F.col("all_lines") > 1)).alias("broken")),
        F.struct(F.lit("missing_dep_name").alias("rule"), F.col("no_name").alias("lines"),
                 (F.col("num_dep").isNotNull() & (F.col("no_name") > 0)).alias("broken")),
        F.struct(F.lit("missing_region_name").alias("rule"), F.col("no_region").alias("lines"),
                 (F.col("num_dep").isNotNull() & (F.col("no_region") > 0)).alias("broken")),
        F.struct(F.lit("missing_num_dep").alias("rule"), F.col("all_lines").alias("lines"),
                 F.col("num_dep").isNull().alias("broken")),
    )
    return (
        per_code.select("num_dep", F.explode(rules).alias("r"))
        .where("r.broken")
        .select("num_dep", F.col("r.rule").alias("rule"), F.col("r.lines").cast("long").alias("lines"))
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)


CURATED_COMMUNES_SQL = f"""
SELECT *, {R.RUN_AT} AS created_at, {R.RUN_AT} AS updated_at FROM {R.curated_commune_rows_view()} c
"""

ASSIGN_COMMUNE_IDS_SQL = f"""
SELECT ROW_NUMBER() OVER (ORDER BY {R.commune_order()}) AS id, insee5 AS code_commune_INSEE,
       postal5 AS code_postal, nom_commune_postal
FROM {R.commune_lines_view()} l
"""

_CRIME_PAIRS = f"""(
  SELECT c.*, l.nom_commune AS line_name, {R.pad('l.code_postal')} AS line_postal
  FROM {R.crime_view()} c
  JOIN communes l ON c.codgeo = {R.pad('l.code_commune_INSEE')}
)"""

CURATED_CRIME_SQL = f"""
SELECT {R.whole_number('annee')} AS annee, classe, unite_de_compte,
       {R.decimal_text('valeur_publiee', 'DECIMAL(15,2)', comma=False)} AS valeur_publiee,
       {R.whole_number('faits')} AS faits, line_name AS nom_commune, line_postal AS code_postal,
       rate AS tauxpourmille, {R.RUN_AT} AS created_at, {R.RUN_AT} AS updated_at
FROM {_CRIME_PAIRS} p
"""

CRIME_RATE_BY_COMMUNE_NAME_SQL = f"""
SELECT line_name AS nom_commune, {R.rate_mean()} AS safety_rate, COUNT(*) AS pairs
FROM {_CRIME_PAIRS} p GROUP BY line_name
"""

DEPARTMENT_ROWS_SUBQUERY = f"""(
  SELECT d.num_dep, d.dep_name, d.region_name, m.average_cost, m.safety_rate, s.avg_valeur_fonciere
  FROM {R.valid_departments_view()} d
  LEFT JOIN (SELECT dept_code, {R.price_mean('average_cost')} AS average_cost,
                    {R.rate_mean('safety_rate')} AS safety_rate
             FROM (SELECT {R.department_of('postal5')} AS dept_code, average_cost, safety_rate
                   FROM {R.commune_indicators_view()} i) x GROUP BY dept_code) m ON d.num_dep = m.dept_code
  LEFT JOIN (SELECT dept_code, {R.price_mean()} AS avg_valeur_fonciere FROM {R.sales_view()} s GROUP BY dept_code) s
         ON d.num_dep = s.dept_code
)"""

CURATED_DEPARTMENTS_SQL = f"""
SELECT *, {R.RUN_AT} AS created_at, {R.RUN_AT} AS updated_at FROM {DEPARTMENT_ROWS_SUBQUERY} r
"""

DEPARTMENT_CONSTRAINT_VIOLATIONS_SQL = f"""
WITH lines AS (SELECT {R.department_number('num_dep')} AS num_dep, dep_name, region_name FROM departements),
per_code AS (
  SELECT num_dep, COUNT(*) AS all_lines, COUNT(*) FILTER (WHERE dep_name IS NULL) AS no_name,
         COUNT(*) FILTER (WHERE region_name IS NULL) AS no_region
  FROM lines GROUP BY num_dep)
SELECT num_dep, 'duplicate_code' AS rule, all_lines AS lines FROM per_code WHERE num_dep IS NOT NULL AND all_lines > 1
UNION ALL SELECT num_dep, 'missing_dep_name', no_name FROM per_code WHERE num_dep IS NOT NULL AND no_name > 0
UNION ALL SELECT num_dep, 'missing_region_name', no_region FROM per_code WHERE num_dep IS NOT NULL AND no_region > 0
UNION ALL SELECT num_dep, 'missing_num_dep', all_lines FROM per_code WHERE num_dep IS NULL
"""

# Sales and schools get ids 1..n in no particular order, so their reference
# SQL states every other column.
CURATED_SALES_WITHOUT_IDS_SQL = f"""
SELECT {R.strict_date('date_mutation')} AS mutation_date, nature_mutation,
       {R.decimal_text('valeur_fonciere', 'DECIMAL(15,2)', trim=True)} AS valeur_fonciere,
       regexp_replace(no_voie, '\\.0$', '') AS address, postal_code, commune, code_departement AS department_code,
       code_commune AS commune_code,
       {R.decimal_text('surface_reelle_bati', 'DECIMAL(10,2)', comma=False, trim=True)} AS surface_reelle_bati,
       {R.whole_number('nombre_pieces_principales')} AS nombre_pieces,
       {R.decimal_text('surface_terrain', 'DECIMAL(10,2)', comma=False, trim=True)} AS surface_terrain,
       {R.RUN_AT} AS created_at, {R.RUN_AT} AS updated_at
FROM {R.sales_view()} s
"""

CURATED_SCHOOLS_WITHOUT_IDS_SQL = f"""
SELECT identifiant_de_l_etablissement AS identifiant, nom_etablissement, type_etablissement, statut_public_prive,
       adresse_1 AS address, {R.pad('code_postal')} AS postal_code, nom_commune AS commune,
       code_departement AS department_code, code_region AS region_code,
       {R.whole_number('nombre_d_eleves')} AS nombre_eleves, {R.RUN_AT} AS created_at, {R.RUN_AT} AS updated_at
FROM schools
"""
