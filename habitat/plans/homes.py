"""Homes sold: what they cost against local incomes, and how their prices move over time.

A home is a transfer of exactly one house or flat, rebuilt from its sale lines,
so a sale with many lots or repeated lines counts once.
"""

from __future__ import annotations

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from habitat.functions import reference_sql as R
from habitat.functions.cleaning import decimal_text, department_of, strict_date
from habitat.functions.documents import parse_profile, profile_field
from habitat.operators.percentiles import nearest_rank
from habitat.plans.market import DISTINCT_MUTATIONS_SQL, distinct_mutations

INCOME = ("stat_population", "Revenu moyen")
BASE_QUARTER = date(2022, 1, 1)
HOME_COLUMNS = ("date_text", "valeur_fonciere", "postal_code", "houses")


def home_lines(mutations: DataFrame, surfaces: bool = True) -> DataFrame:
    """Sale lines that say something about a home: houses, flats and, for ``surfaces``, whatever has a built one."""
    counts = F.col("type_local").isin("Maison", "Appartement")
    if surfaces:
        counts |= decimal_text("surface_reelle_bati", "decimal(10,2)", comma=False, trim=True) != 0
    return mutations.where(counts)


def homes_sold(mutations: DataFrame, surfaces: bool = True) -> DataFrame:
    """Transfers of one house or flat with a price above 0; ``built_surface`` only with ``surfaces``.

    Other sale lines change nothing about a home, so they are left out before transfers are rebuilt.
    """
    homes = distinct_mutations(home_lines(mutations, surfaces)).where("houses + flats = 1 and valeur_fonciere > 0")
    return homes.select(*HOME_COLUMNS, *(["built_surface"] if surfaces else []))


def town_incomes(city_profiles: DataFrame) -> DataFrame:
    """Mean income in whole euros per postal code, from the profile that is shown for it."""
    profiles = city_profiles.select(parse_profile("body")["departement"].alias("postal_code"), "body")
    shown = profiles.where("postal_code is not null").groupBy("postal_code").agg(F.min("body").alias("body"))
    euros = F.substring_index(profile_field(parse_profile("body"), INCOME), ",", 1)
    return shown.select("postal_code", F.regexp_replace(euros, "[^0-9]", "").try_cast("bigint").alias("income"))


def home_affordability(city_profiles: DataFrame, mutations: DataFrame) -> DataFrame:
    """Years of mean local income that the median home costs, per town with both figures."""
    homes = homes_sold(mutations, surfaces=False).where("postal_code is not null")
    medians = nearest_rank(homes, ["postal_code"], "valeur_fonciere", {"median_price": 50}, "homes")
    years = F.col("median_price").cast("double") / F.col("income")
    return (
        town_incomes(city_profiles)
        .where("income > 0")
        .join(medians, "postal_code")
        .select("postal_code", "income", "homes", "median_price", years.alias("years_of_income"))
    )


def _department_index(cells: pa.Table, base: date) -> pa.Table:
    """Price index of one department from its counts and summed log prices per place, kind and quarter."""
    quarters, quarter = np.unique(cells.column("quarter").cast(pa.int32()).to_numpy(), return_inverse=True)
    stratum = cells.column("stratum").to_numpy()
    shape = (int(stratum.max()) + 1, len(quarters))
    homes, logs = np.zeros(shape), np.zeros(shape)
    homes[stratum, quarter] = cells.column("homes").to_numpy()
    logs[stratum, quarter] = cells.column("logs").to_numpy()

    # Least squares with the effects of places and kinds eliminated leaves one equation per quarter.
    share = homes / homes.sum(1, keepdims=True)
    left = np.diag(homes.sum(0)) - share.T @ homes
    right = (logs - share * logs.sum(1, keepdims=True)).sum(0)

    together = (homes > 0).T.astype(float) @ (homes > 0) > 0
    start = quarters == (base - date(1970, 1, 1)).days
    linked = start
    while (wider := together[linked].any(0)).sum() > linked.sum():
        linked = wider
    free = np.flatnonzero(linked & ~start)
    effect = np.zeros(len(quarters))
    effect[free] = np.linalg.solve(left[np.ix_(free, free)], right[free])
    return pa.table(
        {
            "dept_code": pa.array([cells.column("dept_code")[0].as_py()] * len(quarters), pa.string()),
            "quarter": pa.array(quarters, pa.int32()).cast(pa.date32()),
            "homes": pa.array(homes.sum(0).astype(np.int64)),
            "price_index": pa.array(100 * np.exp(effect), mask=~linked),
        }
    )


def home_price_index(mutations: DataFrame, base: date = BASE_QUARTER) -> DataFrame:
    """Quarterly index of home prices per square metre and department, 100 in the quarter that begins on ``base``.

    Each postal code and kind of home has a price level of its own, so the index
    follows prices and not which homes happen to sell. It is NULL for quarters
    that no chain of places with sales in both quarters ties to the base.

    Homes are summed per place, kind and quarter first. What one task gets of a
    department grows with its places and quarters, not with its sales.
    """
    homes = homes_sold(mutations).withColumn("day", strict_date("date_text"))
    homes = homes.where("built_surface > 0 and postal_code is not null and day is not null")
    level = F.log(F.col("valeur_fonciere").cast("double") / F.col("built_surface").cast("double"))
    place = [department_of("postal_code").alias("dept_code"), "postal_code", "houses"]
    cells = homes.groupBy(*place, F.trunc("day", "quarter").alias("quarter")).agg(
        F.count(F.lit(1)).alias("homes"), F.sum(level).alias("logs")
    )

    def index(cells: pa.Table) -> pa.Table:
        names = pa.array([f"{p} {h}" for p, h in zip(cells.column("postal_code").to_pylist(), cells.column("houses").to_pylist())])
        return _department_index(cells.append_column("stratum", names.dictionary_encode().indices), base)

    return cells.groupBy("dept_code").applyInArrow(index, "dept_code string, quarter date, homes bigint, price_index double")


# ---------------------------------------------------------------- reference SQL (DuckDB)

HOME_AFFORDABILITY_SQL = f"""
WITH homes AS (
  SELECT postal_code, valeur_fonciere, ROW_NUMBER() OVER (PARTITION BY postal_code ORDER BY valeur_fonciere) AS k,
         COUNT(*) OVER (PARTITION BY postal_code) AS homes
  FROM ({DISTINCT_MUTATIONS_SQL}) t WHERE houses + flats = 1 AND valeur_fonciere > 0),
towns AS (
  SELECT {R.json_text('body', 'departement')} AS postal_code, MIN(body) AS body FROM city_profiles WHERE json_valid(body) GROUP BY 1),
incomes AS (
  SELECT postal_code, TRY_CAST(regexp_replace(split_part({R.json_text('body', *INCOME)}, ',', 1), '[^0-9]', '', 'g') AS BIGINT) AS income
  FROM towns)
SELECT postal_code, income, homes, valeur_fonciere AS median_price, CAST(valeur_fonciere AS DOUBLE) / income AS years_of_income
FROM incomes JOIN homes USING (postal_code) WHERE income > 0 AND k = (homes + 1) // 2
"""
