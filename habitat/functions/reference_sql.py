"""SQL text fragments that state the cleaning rules in DuckDB's dialect.

The reference SQL of each query is written with these fragments so that it
reads the raw tables exactly as the Spark plans do. Means are computed in
integer minor units and rounded half up, which needs no decimal division.
"""

from __future__ import annotations

DECIMAL_RE = r"'[+-]?[0-9]+(\.[0-9]+)?'"


def decimal_text(expr: str, data_type: str, comma: bool = True, trim: bool = False) -> str:
    text = expr
    if trim:
        text = f"trim({text})"
    if comma:
        text = f"replace({text}, ',', '.')"
    return f"(CASE WHEN regexp_full_match({text}, {DECIMAL_RE}) THEN TRY_CAST({text} AS {data_type}) END)"


def price(expr: str = "valeur_fonciere") -> str:
    return decimal_text(expr, "DECIMAL(15,2)")


def rate(expr: str = "tauxpourmille") -> str:
    return decimal_text(expr, "DECIMAL(20,10)")


def pad(expr: str, width: int = 5) -> str:
    return f"(CASE WHEN {expr} <> '' THEN lpad({expr}, {width}, '0') END)"


def sale_postal(expr: str = "code_postal") -> str:
    return pad(f"regexp_replace({expr}, '\\.0$', '')")


def department_of(expr: str) -> str:
    return (
        f"(CASE WHEN length({expr}) < 2 THEN NULL "
        f"WHEN {expr} LIKE '97%' OR {expr} LIKE '98%' THEN substr({expr}, 1, 3) "
        f"ELSE substr({expr}, 1, 2) END)"
    )


def department_number(expr: str = "num_dep") -> str:
    return f"(CASE WHEN length({expr}) < 2 THEN lpad({expr}, 2, '0') ELSE {expr} END)"


def whole_number(expr: str) -> str:
    text = f"trim({expr})"
    return f"TRY_CAST(trunc(CASE WHEN regexp_full_match({text}, {DECIMAL_RE}) THEN TRY_CAST({text} AS DECIMAL(38,10)) END) AS INTEGER)"


def strict_date(expr: str = "date_mutation") -> str:
    return (
        f"(CASE WHEN regexp_full_match({expr}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
        f"THEN CAST(try_strptime({expr}, '%d/%m/%Y') AS DATE) END)"
    )


def minor_units(expr: str, scale: int) -> str:
    """A decimal value as a whole number of 10**-scale units."""
    return f"CAST({expr} * {10 ** scale} AS HUGEINT)"


def half_up_mean(total_units: str, count: str, scale: int, data_type: str) -> str:
    """Mean of values given as a sum of minor units and a count, rounded half up."""
    q = f"(sign({total_units}) * ((2 * abs({total_units}) + {count}) // (2 * {count})))"
    unit = "0." + "0" * (scale - 1) + "1"
    return (
        f"(CASE WHEN {count} > 0 THEN CAST(CAST({q} AS DECIMAL(20,0)) * "
        f"CAST({unit} AS DECIMAL(18,{scale})) AS {data_type}) END)"
    )


def price_mean(price_expr: str = "price") -> str:
    """Half-up mean in cents of a DECIMAL(15,2) column, NULLs skipped."""
    return half_up_mean(f"sum({minor_units(price_expr, 2)})", f"count({price_expr})", 2, "DECIMAL(15,2)")


def rate_mean(rate_expr: str = "rate") -> str:
    return half_up_mean(f"sum({minor_units(rate_expr, 10)})", f"count({rate_expr})", 10, "DECIMAL(20,10)")


def json_text(body: str, *path: str) -> str:
    """Text of a JSON field at ``path``; keys are quoted so any character is allowed."""
    keys = ".".join('"' + p.replace("'", "''") + '"' for p in path)
    return f"json_extract_string({body}, '$.{keys}')"


def json_whole(body: str, name: str) -> str:
    """A JSON number without its fraction, or the value of a text of digits."""
    text = json_text(body, name)
    kind = text.replace("json_extract_string", "json_type", 1)
    return (
        f"(CASE WHEN {kind} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(trunc(TRY_CAST({text} AS DOUBLE)) AS INTEGER) "
        f"WHEN regexp_full_match({text}, '[0-9]+') THEN TRY_CAST({text} AS INTEGER) END)"
    )


RUN_AT = "TIMESTAMP '2024-01-01 00:00:00'"


def sales_view(source: str = "mutations") -> str:
    """Sale lines with cleaned price, postal code and department."""
    return (
        f"(SELECT *, {price('valeur_fonciere')} AS price, {sale_postal('code_postal')} AS postal_code, "
        f"{department_of(sale_postal('code_postal'))} AS dept_code FROM {source})"
    )


def crime_view(source: str = "crime_counts") -> str:
    return f"(SELECT *, {pad('codgeo_2024')} AS codgeo, {rate('tauxpourmille')} AS rate FROM {source})"


COMMUNE_TIEBREAK = (
    "nom_commune_postal",
    "libelle_acheminement",
    "ligne_5",
    "latitude",
    "longitude",
    "code_commune",
    "article",
    "nom_commune",
    "nom_commune_complet",
    "code_departement",
    "nom_departement",
    "code_region",
    "nom_region",
)


def commune_order(prefix: str = "") -> str:
    cols = [f"{prefix}insee5", f"{prefix}postal5"] + [f"{prefix}{c}" for c in COMMUNE_TIEBREAK]
    return ", ".join(f"{c} ASC NULLS FIRST" for c in cols)


def commune_lines_view(source: str = "communes") -> str:
    return (
        f"(SELECT *, {pad('code_commune_INSEE')} AS insee5, {pad('code_postal')} AS postal5, "
        f"{decimal_text('latitude', 'DECIMAL(10,8)', comma=False)} AS lat, "
        f"{decimal_text('longitude', 'DECIMAL(11,8)', comma=False)} AS lon FROM {source})"
    )


def commune_indicators_view() -> str:
    """Directory lines with the postal mean price and the commune crime rate."""
    return f"""(
  SELECT l.*, p.average_cost, r.safety_rate
  FROM {commune_lines_view()} l
  LEFT JOIN (SELECT postal_code, {price_mean()} AS average_cost FROM {sales_view()} s
             WHERE postal_code IS NOT NULL GROUP BY postal_code) p ON l.postal5 = p.postal_code
  LEFT JOIN (SELECT codgeo, {rate_mean()} AS safety_rate FROM {crime_view()} c
             WHERE codgeo IS NOT NULL GROUP BY codgeo) r ON l.insee5 = r.codgeo
)"""


def curated_commune_rows_view() -> str:
    return f"""(
  SELECT ROW_NUMBER() OVER (ORDER BY {commune_order()}) AS id,
         insee5 AS code_commune_INSEE, nom_commune_postal, postal5 AS code_postal, libelle_acheminement,
         lat AS latitude, lon AS longitude, nom_region, average_cost, safety_rate
  FROM {commune_indicators_view()} i
)"""


def rating_docs_view(source: str = "city_ratings") -> str:
    note = json_whole("body", "Note moyenne")
    avis = json_whole("body", "Nombre d'avis")
    return f"""(
  SELECT doc_id, {json_text('body', 'Ville')} AS ville, {json_text('body', 'Postal')} AS postal,
         {note} AS note_moyenne, {avis} AS nombre_avis
  FROM {source}
)"""


RATING_ORDER = "note_moyenne DESC NULLS LAST, postal ASC NULLS LAST, doc_id ASC"


def ranked_ratings_view() -> str:
    return f"""(
  SELECT *, ROW_NUMBER() OVER (ORDER BY {RATING_ORDER}) AS rank, COUNT(*) OVER () AS total
  FROM {rating_docs_view()} d
)"""


def valid_departments_view() -> str:
    return f"""(
  SELECT num_dep, dep_name, region_name FROM (
    SELECT *, COUNT(*) OVER (PARTITION BY num_dep) AS versions FROM (
      SELECT DISTINCT {department_number('num_dep')} AS num_dep, dep_name, region_name FROM departements
    ) d
  ) v
  WHERE num_dep IS NOT NULL AND dep_name IS NOT NULL AND region_name IS NOT NULL AND versions = 1
)"""
