"""Data-quality reports: rejected sale lines, repeats, unmatched keys and key fan-out.

Each report is a full-table job. Key membership tests are anti or left joins
against the distinct codes of the postal directory, a table whose size is
bounded by the country's postal lines and is broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from habitat.functions import reference_sql as R
from habitat.functions.cleaning import department_of, pad_code, strict_date, whole_number
from habitat.operators.components import bipartite_components
from habitat.operators.membership import maybe_repeated
from habitat.plans.metrics import sale_prices
from habitat.plans.overview import LOCATION_DETAILS_SQL
from habitat.plans.ranking import rating_documents
from habitat.sources.tables import SALE_COLUMNS, SCHOOL_COLUMNS

QUARANTINE_COLUMNS = ("date_mutation", "valeur_fonciere", "code_postal", "commune", "code_departement", "code_commune")


def directory_postal_codes(communes: DataFrame) -> DataFrame:
    """Distinct padded postal codes of the postal directory."""
    return communes.select(pad_code("code_postal").alias("known_postal")).where(F.col("known_postal").isNotNull()).distinct()


def sale_checks() -> list[tuple[str, Column]]:
    """Sale-line checks in the order their names are reported."""
    return [
        ("bad_date", strict_date("date_mutation").isNull()),
        ("bad_price", F.col("price").isNull()),
        ("no_postal", F.col("postal_code").isNull()),
        ("unknown_postal", F.col("postal_code").isNotNull() & F.col("_known").isNull()),
    ]


def validated_sales(mutations: DataFrame, communes: DataFrame) -> DataFrame:
    """Sale lines (batch or stream) with the ordered list of checks they fail, empty when they pass.

    The directory's postal codes are a bounded lookup, broadcast after a size
    check; for a stream it is the static side of a stream-static join.
    """
    known = directory_postal_codes(communes).withColumn("_known", F.lit(True))
    lines = sale_prices(mutations)
    flagged = lines.join(known, lines["postal_code"] == known["known_postal"], "left")
    reasons = F.array(*[F.when(failed, F.lit(name)) for name, failed in sale_checks()])
    return flagged.withColumn("reasons", F.filter(reasons, lambda r: r.isNotNull())).drop("known_postal", "_known")


def quarantine_bad_sales(mutations: DataFrame, communes: DataFrame) -> DataFrame:
    """Sale lines failing at least one check, with the names of the failed checks."""
    checked = validated_sales(mutations, communes)
    return checked.where(F.size("reasons") > 0).select(*QUARANTINE_COLUMNS, "reasons")


def accepted_sales(mutations: DataFrame, communes: DataFrame) -> DataFrame:
    """Raw sale lines that pass every check."""
    return validated_sales(mutations, communes).where(F.size("reasons") == 0).select(*SALE_COLUMNS)


def duplicate_sale_lines(mutations: DataFrame) -> DataFrame:
    """Sale lines repeated with every column identical, and their number of copies."""
    lines = mutations.select(*SALE_COLUMNS)
    return lines.where(maybe_repeated(lines)).groupBy(*SALE_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def unmatched_sale_postal_codes(mutations: DataFrame, communes: DataFrame) -> DataFrame:
    """Sale postal codes unknown to the directory, with sales and departments."""
    per_code = (
        sale_prices(mutations)
        .where(F.col("postal_code").isNotNull())
        .groupBy("postal_code")
        .agg(F.count(F.lit(1)).alias("sales"), F.count_distinct("code_departement").alias("departments"))
    )
    known = directory_postal_codes(communes)
    return per_code.join(known, per_code["postal_code"] == known["known_postal"], "left_anti")


def communes_without_sales(communes: DataFrame, mutations: DataFrame) -> DataFrame:
    """Directory postal codes with no sale line, with department and commune count."""
    sold = sale_prices(mutations).select("postal_code").where(F.col("postal_code").isNotNull()).distinct()
    per_code = (
        communes.select(pad_code("code_postal").alias("code_postal"), pad_code("code_commune_INSEE").alias("insee5"))
        .where(F.col("code_postal").isNotNull())
        .groupBy("code_postal")
        .agg(F.count_distinct("insee5").alias("communes"))
    )
    return per_code.join(sold, per_code["code_postal"] == sold["postal_code"], "left_anti").select(
        "code_postal", department_of("code_postal").alias("dept_code"), "communes"
    )


def postal_commune_fanout(communes: DataFrame) -> DataFrame:
    """Lines, distinct INSEE codes and the widest INSEE fan-out per postal code."""
    lines = communes.select(pad_code("code_postal").alias("code_postal"), pad_code("code_commune_INSEE").alias("insee5"))
    per_insee = (
        lines.where(F.col("insee5").isNotNull())
        .groupBy("insee5")
        .agg(F.count_distinct("code_postal").alias("postal_per_insee"))
    )
    per_postal = lines.groupBy("code_postal").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("insee5").alias("insee_codes")
    )
    pairs = lines.select("code_postal", "insee5").distinct().join(per_insee, "insee5")
    widest = pairs.groupBy("code_postal").agg(F.max("postal_per_insee").alias("max_postal_per_insee"))
    return per_postal.join(widest, per_postal["code_postal"].eqNullSafe(widest["code_postal"]), "left").select(
        per_postal["code_postal"], "lines", "insee_codes", F.col("max_postal_per_insee").cast("long")
    )


def postal_insee_groups(communes: DataFrame) -> DataFrame:
    """Connected groups of postal and INSEE codes linked by directory lines."""
    edges = communes.select(pad_code("code_postal").alias("code_postal"), pad_code("code_commune_INSEE").alias("insee5"))
    labels = bipartite_components(edges, "code_postal", "insee5")
    members = edges.where(F.col("code_postal").isNotNull() & F.col("insee5").isNotNull()).distinct().join(labels, "code_postal")
    sizes = members.groupBy("label").agg(
        F.count_distinct("code_postal").alias("group_postal_codes"),
        F.count_distinct("insee5").alias("group_insee_codes"),
    )
    return labels.join(sizes, "label").select(
        "code_postal", F.col("label").alias("group_id"), "group_postal_codes", "group_insee_codes"
    )


def school_identifier_conflicts(schools: DataFrame) -> DataFrame:
    """Identifiers on several directory lines: lines, distinct versions and communes."""
    # Repeated lines collapse before they are shuffled, however often an identifier occurs.
    versions = schools.groupBy(*SCHOOL_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        versions.groupBy(F.col("identifiant_de_l_etablissement").alias("identifiant"))
        .agg(
            F.sum("_copies").cast("long").alias("lines"),
            F.count(F.lit(1)).alias("versions"),
            F.count_distinct("code_commune").alias("communes"),
        )
        .where(F.col("lines") >= 2)
    )


def department_school_profile(schools: DataFrame) -> DataFrame:
    """Schools, pupils and counted schools per department, type and status."""
    rows = schools.select(
        department_of(pad_code("code_postal")).alias("dept_code"),
        "type_etablissement",
        "statut_public_prive",
        whole_number("nombre_d_eleves").alias("pupils"),
    )
    return rows.groupBy("dept_code", "type_etablissement", "statut_public_prive").agg(
        F.count(F.lit(1)).alias("schools"),
        F.sum("pupils").cast("long").alias("pupils"),
        F.count("pupils").alias("with_pupils"),
    )


def rating_crime_correlation(city_ratings: DataFrame, postal_rates: DataFrame) -> DataFrame:
    """Pearson correlation of town ratings and the crime rates of their postal codes, per department."""
    rated = rating_documents(city_ratings).where(F.col("note_moyenne").isNotNull())
    rates = postal_rates.where(F.col("safety_rate").isNotNull()).select("code_postal", "safety_rate")
    pairs = rated.join(rates, rated["postal"] == rates["code_postal"], "inner").withColumn(
        "dept_code", department_of("postal")
    )
    x = F.col("note_moyenne").cast("double")
    y = F.col("safety_rate").cast("double")
    stats = pairs.groupBy("dept_code").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.var_pop(x).alias("_vx"),
        F.var_pop(y).alias("_vy"),
        F.covar_pop(x, y).alias("_cov"),
    )
    usable = (F.col("pairs") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    r = F.try_divide(F.col("_cov"), F.sqrt(F.col("_vx") * F.col("_vy")))
    return stats.select("dept_code", "pairs", F.when(usable, r).alias("correlation"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_SQL_KNOWN_POSTALS = f"(SELECT DISTINCT {R.pad('code_postal')} AS known_postal FROM communes WHERE {R.pad('code_postal')} IS NOT NULL)"

QUARANTINE_BAD_SALES_SQL = f"""
SELECT date_mutation, valeur_fonciere, code_postal, commune, code_departement, code_commune, reasons FROM (
  SELECT s.*, list_filter([
      CASE WHEN {R.strict_date('s.date_mutation')} IS NULL THEN 'bad_date' END,
      CASE WHEN s.price IS NULL THEN 'bad_price' END,
      CASE WHEN s.postal_code IS NULL THEN 'no_postal' END,
      CASE WHEN s.postal_code IS NOT NULL AND k.known_postal IS NULL THEN 'unknown_postal' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM {R.sales_view()} s LEFT JOIN {_SQL_KNOWN_POSTALS} k ON s.postal_code = k.known_postal
) q WHERE len(reasons) > 0
"""

DUPLICATE_SALE_LINES_SQL = f"""
SELECT {', '.join(SALE_COLUMNS)}, COUNT(*) AS copies FROM mutations
GROUP BY {', '.join(SALE_COLUMNS)} HAVING COUNT(*) > 1
"""

UNMATCHED_SALE_POSTAL_CODES_SQL = f"""
SELECT postal_code, COUNT(*) AS sales, COUNT(DISTINCT code_departement) AS departments
FROM {R.sales_view()} s
WHERE postal_code IS NOT NULL AND postal_code NOT IN {_SQL_KNOWN_POSTALS}
GROUP BY postal_code
"""

COMMUNES_WITHOUT_SALES_SQL = f"""
SELECT code_postal, {R.department_of('code_postal')} AS dept_code, COUNT(DISTINCT insee5) AS communes
FROM (SELECT {R.pad('code_postal')} AS code_postal, {R.pad('code_commune_INSEE')} AS insee5 FROM communes) c
WHERE code_postal IS NOT NULL
  AND code_postal NOT IN (SELECT postal_code FROM {R.sales_view()} s WHERE postal_code IS NOT NULL)
GROUP BY code_postal
"""

POSTAL_COMMUNE_FANOUT_SQL = f"""
WITH lines AS (SELECT {R.pad('code_postal')} AS code_postal, {R.pad('code_commune_INSEE')} AS insee5 FROM communes),
per_insee AS (SELECT insee5, COUNT(DISTINCT code_postal) AS n FROM lines WHERE insee5 IS NOT NULL GROUP BY insee5),
widest AS (SELECT p.code_postal, max(i.n) AS max_postal_per_insee
           FROM (SELECT DISTINCT code_postal, insee5 FROM lines) p JOIN per_insee i ON p.insee5 = i.insee5
           GROUP BY p.code_postal)
SELECT l.code_postal, COUNT(*) AS lines, COUNT(DISTINCT l.insee5) AS insee_codes, max(w.max_postal_per_insee) AS max_postal_per_insee
FROM lines l LEFT JOIN widest w ON l.code_postal IS NOT DISTINCT FROM w.code_postal
GROUP BY l.code_postal
"""

SCHOOL_IDENTIFIER_CONFLICTS_SQL = f"""
SELECT identifiant_de_l_etablissement AS identifiant, COUNT(*) AS lines,
       COUNT(DISTINCT ({', '.join(SCHOOL_COLUMNS)})) AS versions, COUNT(DISTINCT code_commune) AS communes
FROM schools GROUP BY identifiant_de_l_etablissement HAVING COUNT(*) >= 2
"""

DEPARTMENT_SCHOOL_PROFILE_SQL = f"""
SELECT dept_code, type_etablissement, statut_public_prive, COUNT(*) AS schools,
       CAST(sum(pupils) AS BIGINT) AS pupils, COUNT(pupils) AS with_pupils
FROM (SELECT {R.department_of(R.pad('code_postal'))} AS dept_code, type_etablissement, statut_public_prive,
             {R.whole_number('nombre_d_eleves')} AS pupils FROM schools) s
GROUP BY dept_code, type_etablissement, statut_public_prive
"""

RATING_CRIME_CORRELATION_SQL = f"""
SELECT dept_code, COUNT(*) AS pairs,
       CASE WHEN COUNT(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN covar_pop(x, y) / sqrt(var_pop(x) * var_pop(y)) END
         AS correlation
FROM (
  SELECT {R.department_of('r.postal')} AS dept_code, CAST(r.note_moyenne AS DOUBLE) AS x, CAST(d.safety_rate AS DOUBLE) AS y
  FROM {R.rating_docs_view()} r
  JOIN ({LOCATION_DETAILS_SQL}) d ON r.postal = d.code_postal
  WHERE r.note_moyenne IS NOT NULL AND d.safety_rate IS NOT NULL
) p GROUP BY dept_code
"""

POSTAL_INSEE_GROUPS_SQL = f"""
WITH RECURSIVE links AS (
  SELECT DISTINCT {R.pad('code_postal')} AS p, {R.pad('code_commune_INSEE')} AS i FROM communes
  WHERE {R.pad('code_postal')} IS NOT NULL AND {R.pad('code_commune_INSEE')} IS NOT NULL),
neighbours AS (SELECT DISTINCT a.p AS p, b.p AS q FROM links a JOIN links b ON a.i = b.i),
reach(p, q) AS (
  SELECT p, q FROM neighbours
  UNION
  SELECT r.p, n.q FROM reach r JOIN neighbours n ON r.q = n.p),
groups AS (SELECT p AS code_postal, min(q) AS group_id FROM reach GROUP BY p),
sizes AS (
  SELECT g.group_id, COUNT(DISTINCT l.p) AS group_postal_codes, COUNT(DISTINCT l.i) AS group_insee_codes
  FROM groups g JOIN links l ON g.code_postal = l.p GROUP BY g.group_id)
SELECT g.code_postal, g.group_id, s.group_postal_codes, s.group_insee_codes
FROM groups g JOIN sizes s ON g.group_id = s.group_id
"""


def schools_per_inhabitant_by_commune(schools: DataFrame, crime: DataFrame) -> DataFrame:
    """School lines per thousand inhabitants per commune.

    The population is the commune's readable ``pop`` of its latest year in the
    crime table (the largest figure when classes of that year disagree);
    schools are matched on their padded INSEE code. Communes with schools but
    no readable population stay, without a rate. Both sides are reduced to one
    row per commune before they meet.
    """
    figures = crime.select(
        pad_code("codgeo_2024").alias("code_commune_INSEE"),
        whole_number("annee").alias("annee"),
        whole_number("pop").alias("pop"),
    ).where(F.col("code_commune_INSEE").isNotNull() & F.col("annee").isNotNull() & F.col("pop").isNotNull())
    latest = figures.groupBy("code_commune_INSEE").agg(F.max(F.struct("annee", "pop")).alias("p"))
    counts = (
        schools.select(pad_code("code_commune").alias("_insee"))
        .where(F.col("_insee").isNotNull())
        .groupBy("_insee")
        .agg(F.count(F.lit(1)).alias("schools"))
    )
    joined = latest.join(counts, latest["code_commune_INSEE"] == counts["_insee"], "full")
    schools_n = F.coalesce(F.col("schools"), F.lit(0)).cast("long")
    return joined.select(
        F.coalesce("code_commune_INSEE", "_insee").alias("code_commune_INSEE"),
        F.col("p.pop").cast("long").alias("population"),
        F.col("p.annee").alias("population_year"),
        schools_n.alias("schools"),
        F.when(F.col("p.pop") != 0, schools_n.cast("double") * 1000 / F.col("p.pop").cast("double")).alias(
            "schools_per_1000"
        ),
    )


SCHOOLS_PER_INHABITANT_BY_COMMUNE_SQL = f"""
WITH figures AS (
  SELECT {R.pad('codgeo_2024')} AS code_commune_INSEE, {R.whole_number('annee')} AS annee, {R.whole_number('pop')} AS pop
  FROM crime_counts),
latest AS (
  SELECT code_commune_INSEE, annee, pop FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY code_commune_INSEE ORDER BY annee DESC, pop DESC) AS k
    FROM figures WHERE code_commune_INSEE IS NOT NULL AND annee IS NOT NULL AND pop IS NOT NULL) f WHERE k = 1),
counts AS (
  SELECT {R.pad('code_commune')} AS insee, COUNT(*) AS schools FROM schools
  WHERE {R.pad('code_commune')} IS NOT NULL GROUP BY 1)
SELECT COALESCE(l.code_commune_INSEE, c.insee) AS code_commune_INSEE, CAST(l.pop AS BIGINT) AS population, l.annee AS population_year,
       COALESCE(c.schools, 0) AS schools,
       CASE WHEN l.pop <> 0 THEN CAST(COALESCE(c.schools, 0) AS DOUBLE) * 1000 / CAST(l.pop AS DOUBLE) END AS schools_per_1000
FROM latest l FULL JOIN counts c ON l.code_commune_INSEE = c.insee
"""
