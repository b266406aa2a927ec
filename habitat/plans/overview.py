"""Department overview and per-postal-code location details.

Both reports aggregate before they join: sales, crime and schools are first
reduced to one row per postal code or department, so the joins that build a
report only ever see small, already-aggregated inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from habitat.functions import reference_sql as R
from habitat.functions.cleaning import PRICE_TYPE, department_of, half_up_mean, pad_code, rate
from habitat.operators.numbering import number_in_order
from habitat.operators.tables import first_rows, ranked_within, stride_sample
from habitat.plans.curated import (
    DEPARTMENT_ROWS_SUBQUERY,
    commune_indicators,
    commune_lines,
    commune_order,
    department_rows,
    line_order_key,
    valid_departments,
    with_crime_rates,
)
from habitat.plans.metrics import (
    crime_rate_by_commune,
    department_commune_means,
    department_price_totals,
    department_sale_mean,
    schools_by_department,
)
from habitat.plans.ranking import best_rating_by_postal, top_rated_postals

OVERVIEW_COLUMNS = (
    "num_dep",
    "dep_name",
    "region_name",
    "average_cost",
    "safety_rate",
    "avg_valeur_fonciere",
    "latitude",
    "longitude",
    "school_count",
)


def department_anchors(communes: DataFrame) -> DataFrame:
    """Coordinates of the line with the smallest postal code per department (ties: smallest id)."""
    lines = commune_lines(communes).withColumn("dept_code", department_of("postal5"))
    first = F.min(F.struct(line_order_key("postal5"), F.col("lat"), F.col("lon")))
    return (
        lines.where(F.col("dept_code").isNotNull())
        .groupBy("dept_code")
        .agg(first.alias("a"))
        .select("dept_code", F.col("a.lat").alias("latitude"), F.col("a.lon").alias("longitude"))
    )


def department_overview(
    departements: DataFrame,
    communes: DataFrame,
    mutations: DataFrame,
    crime: DataFrame,
    schools: DataFrame,
    postal_totals: DataFrame | None = None,
) -> DataFrame:
    """One row per kept department: names, three averages, anchor coordinates, school count."""
    deps = department_rows(departements, communes, mutations, crime, postal_totals)
    anchors = department_anchors(communes).withColumnRenamed("dept_code", "_a")
    counts = schools_by_department(schools).withColumnRenamed("dept_code", "_s")
    return (
        deps.join(anchors, deps["num_dep"] == anchors["_a"], "left")
        .join(counts, deps["num_dep"] == counts["_s"], "left")
        .withColumn("school_count", F.coalesce("school_count", F.lit(0)).cast("long"))
        .select(*OVERVIEW_COLUMNS)
    )


def department_search(overview: DataFrame, term: str) -> DataFrame:
    """Overview rows whose department name contains ``term``, ignoring case."""
    return overview.where(F.lower("dep_name").contains(F.lower(F.lit(term))))


def department_anchor(communes: DataFrame) -> DataFrame:
    """Anchor line per department with its id, code and coordinates."""
    numbered = number_in_order(commune_lines(communes), commune_order())
    first = F.min(F.struct("postal5", "id", "lat", "lon"))
    return (
        numbered.withColumn("dept_code", department_of("postal5"))
        .where(F.col("dept_code").isNotNull())
        .groupBy("dept_code")
        .agg(first.alias("a"))
        .select(
            "dept_code",
            F.col("a.id").alias("id"),
            F.col("a.postal5").alias("code_postal"),
            F.col("a.lat").alias("latitude"),
            F.col("a.lon").alias("longitude"),
        )
    )


LOCATION_COLUMNS = (
    "code_postal",
    "nom_commune_postal",
    "average_cost",
    "safety_rate",
    "latitude",
    "longitude",
    "school_count",
    "rating",
    "rank",
    "total",
)


def postal_indicators(
    communes: DataFrame, mutations: DataFrame, crime: DataFrame, postal_totals: DataFrame | None = None
) -> DataFrame:
    """One row per padded postal code of the directory with its name, price, crime rate and coordinates."""
    lines = commune_indicators(communes, mutations, crime, postal_totals)
    first = F.min(
        F.struct(
            line_order_key(),
            F.col("nom_commune_postal").alias("name"),
            "average_cost",
            "safety_rate",
            "lat",
            "lon",
        )
    )
    return (
        lines.where(F.col("postal5").isNotNull())
        .groupBy(F.col("postal5").alias("code_postal"))
        .agg(first.alias("f"))
        .select(
            "code_postal",
            F.col("f.name").alias("nom_commune_postal"),
            F.col("f.average_cost").alias("average_cost"),
            F.col("f.safety_rate").alias("safety_rate"),
            F.col("f.lat").alias("latitude"),
            F.col("f.lon").alias("longitude"),
        )
    )


def location_indicators(
    communes: DataFrame,
    mutations: DataFrame,
    crime: DataFrame,
    schools: DataFrame,
    postal_totals: DataFrame | None = None,
) -> DataFrame:
    """One row per padded postal code of the directory with its name, coordinates and indicators."""
    places = postal_indicators(communes, mutations, crime, postal_totals)
    school_counts = (
        schools.select(pad_code("code_postal").alias("_p"))
        .where(F.col("_p").isNotNull())
        .groupBy("_p")
        .agg(F.count(F.lit(1)).alias("school_count"))
    )
    return (
        places.join(school_counts, places["code_postal"] == school_counts["_p"], "left")
        .withColumn("school_count", F.coalesce("school_count", F.lit(0)).cast("long"))
        .drop("_p")
    )


def location_details(
    communes: DataFrame,
    mutations: DataFrame,
    crime: DataFrame,
    schools: DataFrame,
    city_ratings: DataFrame,
    postal_totals: DataFrame | None = None,
) -> DataFrame:
    """One row per padded postal code of the directory with its indicators and best rating."""
    places = location_indicators(communes, mutations, crime, schools, postal_totals)
    ratings = best_rating_by_postal(city_ratings)
    return places.join(ratings, places["code_postal"] == ratings["postal"], "left").select(*LOCATION_COLUMNS)


def affordable_safe_communes(details: DataFrame, max_cost: float = 200000, max_rate: float = 3) -> DataFrame:
    """Locations whose mean price and crime rate are both within the limits (inclusive)."""
    return details.where(
        (F.col("average_cost") <= F.lit(max_cost).cast("decimal(20,2)"))
        & (F.col("safety_rate") <= F.lit(max_rate).cast("decimal(20,10)"))
    )


# ---------------------------------------------------------------- commune lists

COMMUNE_LIST_COLUMNS = (
    "id",
    "nom_commune_postal",
    "latitude",
    "longitude",
    "code_postal",
    "average_cost",
    "safety_rate",
)


def city_list(rows: DataFrame) -> DataFrame:
    """Every curated commune row with its name, coordinates, postal code and indicators."""
    return rows.select(*COMMUNE_LIST_COLUMNS)


def featured_cities(rows: DataFrame, city_ratings: DataFrame, k: int = 100, every: int = 5) -> DataFrame:
    """Every ``every``-th commune row of the whole list that has a postal code of the k best-rated towns.

    Rows are sampled by id before the membership test, as the map layer does.
    """
    sampled = stride_sample(rows, every)
    top = top_rated_postals(city_ratings, k)
    return sampled.join(F.broadcast(top), sampled["code_postal"] == top["postal"], "left_semi").select(
        *COMMUNE_LIST_COLUMNS
    )


def top_rated_communes(rows: DataFrame, city_ratings: DataFrame, k: int = 100) -> DataFrame:
    """Curated commune rows whose postal code belongs to one of the k best-rated towns."""
    top = top_rated_postals(city_ratings, k)
    return rows.join(F.broadcast(top), rows["code_postal"] == top["postal"], "left_semi").select(
        *COMMUNE_LIST_COLUMNS
    )


def filter_by_postal(rows: DataFrame, codes: list[str]) -> DataFrame:
    """Curated commune rows of the given postal codes; unknown codes give no rows."""
    return rows.where(F.col("code_postal").isin(list(dict.fromkeys(codes)))).select(
        "id", "code_postal", "nom_commune_postal", "latitude", "longitude", "average_cost", "safety_rate"
    )


def city_search(rows: DataFrame, term: str, limit: int = 100) -> DataFrame:
    """Rows whose postal name contains ``term`` (apostrophes and hyphens read as spaces), first 100 by id."""
    needle = F.lower(F.translate(F.lit(term), "'-", "  "))
    matches = rows.where(F.lower("nom_commune_postal").contains(needle))
    return first_rows(matches, [F.col("id").asc()], limit).select(
        "id", "nom_commune_postal", "code_postal", "latitude", "longitude", "average_cost", "safety_rate"
    )


def geolocated_communes(rows: DataFrame) -> DataFrame:
    """Curated commune rows that have both coordinates."""
    return rows.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "id", "code_postal", "nom_commune_postal", "latitude", "longitude"
    )


def postal_crime_rates(communes: DataFrame, crime: DataFrame) -> DataFrame:
    """Crime rate of every postal code: that of the commune on its first directory line."""
    lines = with_crime_rates(commune_lines(communes), crime).where(F.col("postal5").isNotNull())
    first = F.min(F.struct(line_order_key(), "safety_rate")).alias("f")
    return lines.groupBy(F.col("postal5").alias("code_postal")).agg(first).select("code_postal", "f.safety_rate")


# ---------------------------------------------------------------- departments


def department_crime_rank(departements: DataFrame, communes: DataFrame, crime: DataFrame) -> DataFrame:
    """Departments by the mean crime rate of their communes, with the offence class that adds most to it.

    A class adds to a commune's rate its sum of rates over the number of all
    rates there, and to a department the mean of that over its directory lines
    with a rate. Contributions equal to nine decimals tie; the first class name wins.
    """
    rates = crime.select(pad_code("codgeo_2024").alias("codgeo"), "classe", rate("tauxpourmille").alias("rate"))
    per_class = (
        rates.where(F.col("codgeo").isNotNull() & F.col("rate").isNotNull())
        .groupBy("codgeo", "classe")
        .agg(F.sum("rate").cast("double").alias("_sum"), F.count("rate").alias("_n"))
    )
    rated = per_class.groupBy("codgeo").agg(F.sum("_n").alias("_all"))
    lines = (
        commune_lines(communes)
        .groupBy(department_of("postal5").alias("dept_code"), F.col("insee5").alias("codgeo"))
        .agg(F.count(F.lit(1)).alias("_lines"))
        .join(rated, "codgeo")
    )
    sizes = lines.groupBy("dept_code").agg(F.sum("_lines").alias("_size"))
    added = lines.join(per_class, "codgeo").groupBy("dept_code", "classe").agg(
        F.sum(F.col("_sum") / F.col("_all") * F.col("_lines")).alias("_added")
    )
    shares = added.join(sizes, "dept_code").withColumn("_share", F.col("_added") / F.col("_size"))
    top = shares.groupBy(F.col("dept_code").alias("_t")).agg(
        F.min(F.struct((-F.round("_share", 9)).alias("order"), "classe")).alias("_best"),
        F.max("_share").alias("top_class_rate"),
    )
    rows = with_crime_rates(commune_lines(communes), crime).select(
        F.col("postal5").alias("code_postal"), F.lit(None).cast(PRICE_TYPE).alias("average_cost"), "safety_rate"
    )
    means = department_commune_means(rows).select(F.col("dept_code").alias("_m"), "safety_rate")
    deps = valid_departments(departements)
    # The department list is a fixed national list of about a hundred codes.
    order = Window.orderBy(F.col("safety_rate").desc_nulls_last(), F.col("num_dep").asc())
    return (
        deps.join(means, deps["num_dep"] == means["_m"], "left")
        .join(top, deps["num_dep"] == top["_t"], "left")
        .select(
            "num_dep",
            "dep_name",
            "safety_rate",
            F.row_number().over(order).cast("int").alias("crime_rank"),
            F.col("_best.classe").alias("top_class"),
            "top_class_rate",
        )
    )


def department_price_rank(departements: DataFrame, mutations: DataFrame) -> DataFrame:
    """Departments from most to least expensive by mean sale price."""
    deps = valid_departments(departements)
    sales = department_sale_mean(mutations).select(F.col("dept_code").alias("_d"), "avg_valeur_fonciere")
    priced = deps.join(sales, deps["num_dep"] == sales["_d"], "left")
    # The department list is a fixed national list of about a hundred codes.
    order = Window.orderBy(F.col("avg_valeur_fonciere").desc_nulls_last(), F.col("num_dep").asc())
    return priced.select(
        "num_dep", "dep_name", "avg_valeur_fonciere", F.row_number().over(order).cast("int").alias("price_rank")
    )


def region_summary(departements: DataFrame, mutations: DataFrame, schools: DataFrame) -> DataFrame:
    """Departments, mean sale price and school count per region."""
    deps = valid_departments(departements)
    sales = department_price_totals(mutations)
    counts = schools_by_department(schools)
    per_dep = (
        deps.join(sales, deps["num_dep"] == sales["dept_code"], "left")
        .drop("dept_code")
        .join(counts, deps["num_dep"] == counts["dept_code"], "left")
    )
    return per_dep.groupBy("region_name").agg(
        F.count(F.lit(1)).alias("departments"),
        half_up_mean(F.sum("total"), F.sum("priced"), PRICE_TYPE, 2).alias("avg_valeur_fonciere"),
        F.coalesce(F.sum("school_count"), F.lit(0)).cast("long").alias("school_count"),
    )


def safest_communes_by_department(communes: DataFrame, crime: DataFrame, k: int = 10) -> DataFrame:
    """The k communes with the lowest mean crime rate in each department."""
    rates = crime_rate_by_commune(crime).where(F.col("safety_rate").isNotNull()).select("codgeo", "safety_rate")
    lines = commune_lines(communes).where(F.col("insee5").isNotNull())
    # Within one INSEE code the id order follows the remaining line columns.
    names = lines.groupBy("insee5").agg(F.min(line_order_key()).alias("first")).select(
        "insee5", F.col("first.nom_commune_postal").alias("nom_commune_postal")
    )
    candidates = names.join(rates, names["insee5"] == rates["codgeo"]).withColumn("dept_code", department_of("insee5"))
    order = [F.col("safety_rate").asc(), F.col("insee5").asc()]
    return (
        ranked_within(candidates, ["dept_code"], order, k)
        .select(
            "dept_code",
            F.col("insee5").alias("code_commune_INSEE"),
            "nom_commune_postal",
            "safety_rate",
            F.col("position").cast("int").alias("position"),
        )
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

_SQL_ANCHORS = f"""(
  SELECT dept_code, lat AS latitude, lon AS longitude FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY dept_code ORDER BY postal5, {R.commune_order()}) AS k
    FROM (SELECT *, {R.department_of('postal5')} AS dept_code FROM {R.commune_lines_view()} l) x
    WHERE dept_code IS NOT NULL
  ) a WHERE k = 1
)"""

DEPARTMENT_OVERVIEW_SQL = f"""
SELECT d.num_dep, d.dep_name, d.region_name, d.average_cost, d.safety_rate, d.avg_valeur_fonciere,
       a.latitude, a.longitude, COALESCE(s.school_count, 0) AS school_count
FROM {DEPARTMENT_ROWS_SUBQUERY} d
LEFT JOIN {_SQL_ANCHORS} a ON d.num_dep = a.dept_code
LEFT JOIN (SELECT {R.department_of(R.pad('code_postal'))} AS dept_code, COUNT(*) AS school_count
           FROM schools GROUP BY 1) s ON d.num_dep = s.dept_code
"""

DEPARTMENT_SEARCH_SQL = f"""
SELECT * FROM ({DEPARTMENT_OVERVIEW_SQL}) o WHERE contains(lower(dep_name), lower('val'))
"""

DEPARTMENT_ANCHOR_SQL = f"""
SELECT dept_code, id, postal5 AS code_postal, lat AS latitude, lon AS longitude FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY dept_code ORDER BY postal5, id) AS k FROM (
    SELECT *, {R.department_of('postal5')} AS dept_code, ROW_NUMBER() OVER (ORDER BY {R.commune_order()}) AS id
    FROM {R.commune_lines_view()} l
  ) x WHERE dept_code IS NOT NULL
) a WHERE k = 1
"""

LOCATION_DETAILS_SQL = f"""
WITH rows AS {R.curated_commune_rows_view()},
places AS (
  SELECT code_postal, nom_commune_postal, average_cost, safety_rate, latitude, longitude FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY code_postal ORDER BY id) AS k FROM rows WHERE code_postal IS NOT NULL
  ) f WHERE k = 1),
schools_per_code AS (
  SELECT {R.pad('code_postal')} AS p, COUNT(*) AS school_count FROM schools WHERE {R.pad('code_postal')} IS NOT NULL GROUP BY 1),
best AS (
  SELECT postal, note_moyenne AS rating, rank, total FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY postal ORDER BY rank) AS k FROM {R.ranked_ratings_view()} r
    WHERE postal IS NOT NULL) b WHERE k = 1)
SELECT p.code_postal, p.nom_commune_postal, p.average_cost, p.safety_rate, p.latitude, p.longitude,
       COALESCE(s.school_count, 0) AS school_count, b.rating, b.rank, b.total
FROM places p LEFT JOIN schools_per_code s ON p.code_postal = s.p LEFT JOIN best b ON p.code_postal = b.postal
"""

AFFORDABLE_SAFE_COMMUNES_SQL = f"""
SELECT * FROM ({LOCATION_DETAILS_SQL}) d WHERE average_cost <= 200000 AND safety_rate <= 3
"""

_SQL_LIST = "id, nom_commune_postal, latitude, longitude, code_postal, average_cost, safety_rate"
_SQL_TOP_POSTALS = f"(SELECT DISTINCT postal FROM {R.ranked_ratings_view()} r WHERE rank <= 100 AND postal IS NOT NULL)"

CITY_LIST_SQL = f"SELECT {_SQL_LIST} FROM {R.curated_commune_rows_view()} c"

FEATURED_CITIES_SQL = f"""
SELECT {_SQL_LIST} FROM {R.curated_commune_rows_view()} c
WHERE (id - 1) % 5 = 0 AND code_postal IN {_SQL_TOP_POSTALS}
"""

TOP_RATED_COMMUNES_SQL = f"""
SELECT {_SQL_LIST} FROM {R.curated_commune_rows_view()} c WHERE code_postal IN {_SQL_TOP_POSTALS}
"""

FILTER_BY_POSTAL_SQL = f"""
SELECT id, code_postal, nom_commune_postal, latitude, longitude, average_cost, safety_rate
FROM {R.curated_commune_rows_view()} c WHERE code_postal IN ('13008', '01400', '99999')
"""

CITY_SEARCH_SQL = f"""
SELECT id, nom_commune_postal, code_postal, latitude, longitude, average_cost, safety_rate
FROM {R.curated_commune_rows_view()} c
WHERE contains(lower(nom_commune_postal), lower(translate('l''isle', '''-', '  ')))
ORDER BY id LIMIT 100
"""

GEOLOCATED_COMMUNES_SQL = f"""
SELECT id, code_postal, nom_commune_postal, latitude, longitude
FROM {R.curated_commune_rows_view()} c WHERE latitude IS NOT NULL AND longitude IS NOT NULL
"""

DEPARTMENT_PRICE_RANK_SQL = f"""
SELECT d.num_dep, d.dep_name, s.avg_valeur_fonciere,
       CAST(ROW_NUMBER() OVER (ORDER BY s.avg_valeur_fonciere DESC NULLS LAST, d.num_dep ASC) AS INTEGER) AS price_rank
FROM {R.valid_departments_view()} d
LEFT JOIN (SELECT dept_code, {R.price_mean()} AS avg_valeur_fonciere FROM {R.sales_view()} s GROUP BY dept_code) s
       ON d.num_dep = s.dept_code
"""

REGION_SUMMARY_SQL = f"""
SELECT d.region_name, COUNT(*) AS departments,
       {R.half_up_mean('sum(s.units)', 'sum(s.priced)', 2, 'DECIMAL(15,2)')} AS avg_valeur_fonciere,
       COALESCE(sum(n.school_count), 0) AS school_count
FROM {R.valid_departments_view()} d
LEFT JOIN (SELECT dept_code, sum({R.minor_units('price', 2)}) AS units, count(price) AS priced
           FROM {R.sales_view()} s GROUP BY dept_code) s ON d.num_dep = s.dept_code
LEFT JOIN (SELECT {R.department_of(R.pad('code_postal'))} AS dept_code, COUNT(*) AS school_count
           FROM schools GROUP BY 1) n ON d.num_dep = n.dept_code
GROUP BY d.region_name
"""

SAFEST_COMMUNES_BY_DEPARTMENT_SQL = f"""
WITH rates AS (SELECT codgeo, {R.rate_mean()} AS safety_rate FROM {R.crime_view()} c GROUP BY codgeo),
names AS (
  SELECT insee5, nom_commune_postal FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY insee5 ORDER BY {R.commune_order()}) AS k
    FROM {R.commune_lines_view()} l WHERE insee5 IS NOT NULL) x WHERE k = 1),
candidates AS (
  SELECT {R.department_of('n.insee5')} AS dept_code, n.insee5, n.nom_commune_postal, r.safety_rate
  FROM names n JOIN rates r ON n.insee5 = r.codgeo WHERE r.safety_rate IS NOT NULL)
SELECT dept_code, insee5 AS code_commune_INSEE, nom_commune_postal, safety_rate, CAST(position AS INTEGER) AS position FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY dept_code ORDER BY safety_rate, insee5) AS position FROM candidates) c
WHERE position <= 10
"""

PUBLISH_OVERVIEW_TABLE_SQL = DEPARTMENT_OVERVIEW_SQL

DEPARTMENT_CRIME_RANK_SQL = f"""
WITH per_class AS (
  SELECT codgeo, classe, CAST(sum(rate) AS DOUBLE) AS s, COUNT(*) AS n FROM {R.crime_view()} c
  WHERE codgeo IS NOT NULL AND rate IS NOT NULL GROUP BY codgeo, classe),
communes_rated AS (SELECT codgeo, sum(n) AS n FROM per_class GROUP BY codgeo),
lines AS (
  SELECT {R.department_of('l.postal5')} AS dept_code, r.codgeo, r.n
  FROM {R.commune_lines_view()} l JOIN communes_rated r ON l.insee5 = r.codgeo),
shares AS (
  SELECT l.dept_code, p.classe, sum(p.s / l.n) / max(z.n) AS share
  FROM lines l JOIN per_class p ON l.codgeo = p.codgeo
  JOIN (SELECT dept_code, COUNT(*) AS n FROM lines GROUP BY dept_code) z ON l.dept_code = z.dept_code
  GROUP BY l.dept_code, p.classe),
best AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY dept_code ORDER BY round(share, 9) DESC, classe) AS k FROM shares)
SELECT d.num_dep, d.dep_name, d.safety_rate,
       CAST(ROW_NUMBER() OVER (ORDER BY d.safety_rate DESC NULLS LAST, d.num_dep) AS INTEGER) AS crime_rank,
       b.classe AS top_class, b.share AS top_class_rate
FROM {DEPARTMENT_ROWS_SUBQUERY} d LEFT JOIN best b ON d.num_dep = b.dept_code AND b.k = 1
"""
