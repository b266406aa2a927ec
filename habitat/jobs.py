"""Runnable jobs: each reads the raw tables of a folder and returns one result DataFrame.

Every job takes ``(spark, folder)``, where ``folder`` holds one columnar table
per raw dataset (see ``habitat.sources.tables``). Parameters have the
defaults the map application uses and can be passed as keywords.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitat.operators.headers import normalize_headers as _normalize_headers
from habitat.plans import crime as crime_plans
from habitat.plans import (
    curated,
    estimate,
    homes,
    market,
    metrics,
    overview,
    places,
    profiles,
    publish,
    quality,
    ranking,
    reports,
)
from habitat.sources.sinks import catalog_table_refresh, replace_table
from habitat.sources.storage import job_folder
from habitat.sources.tables import RawInputs
from habitat.streaming import sales as sale_streams


def _raw(spark: SparkSession, folder: str) -> RawInputs:
    return RawInputs(spark, folder)


def _commune_rows(raw: RawInputs) -> DataFrame:
    return curated.curated_commune_rows(raw.communes, raw.mutations, raw.crime_counts)


def _details(raw: RawInputs) -> DataFrame:
    return overview.location_details(raw.communes, raw.mutations, raw.crime_counts, raw.schools, raw.city_ratings)


def _overview(raw: RawInputs) -> DataFrame:
    return overview.department_overview(raw.departements, raw.communes, raw.mutations, raw.crime_counts, raw.schools)


# ---------------------------------------------------------------- curated tables
# Each job replaces its table and returns it as read back.


def _curated(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    return replace_table(rows, job_folder(spark, "curated", name))


def curated_sales(
    spark: SparkSession, folder: str, run_at: datetime | None = None, table: str = "habitat_real_estate"
) -> DataFrame:
    """Refill the catalog table of sales, whose definition stays."""
    rows = curated.curated_sales(_raw(spark, folder).mutations, run_at)
    return catalog_table_refresh(spark, rows, table, job_folder(spark, "tables", table))


def curated_communes(spark: SparkSession, folder: str, run_at: datetime | None = None) -> DataFrame:
    raw = _raw(spark, folder)
    rows = curated.curated_communes(raw.communes, raw.mutations, raw.crime_counts, run_at)
    return _curated(spark, "cartography", rows)


def curated_crime(spark: SparkSession, folder: str, run_at: datetime | None = None) -> DataFrame:
    raw = _raw(spark, folder)
    return _curated(spark, "safety_data", curated.curated_crime(raw.crime_counts, raw.communes, run_at))


def curated_schools(spark: SparkSession, folder: str, run_at: datetime | None = None) -> DataFrame:
    return _curated(spark, "schools", curated.curated_schools(_raw(spark, folder).schools, run_at))


def curated_departments(spark: SparkSession, folder: str, run_at: datetime | None = None) -> DataFrame:
    """Also replaces the table of department lines that were set aside."""
    raw = _raw(spark, folder)
    replace_table(curated.quarantined_departments(raw.departements), job_folder(spark, "quarantine", "departements"))
    rows = curated.curated_departments(raw.departements, raw.communes, raw.mutations, raw.crime_counts, run_at)
    return _curated(spark, "departements", rows)


# ---------------------------------------------------------------- overview and drill-down


def department_overview(spark: SparkSession, folder: str) -> DataFrame:
    return _overview(_raw(spark, folder))


def location_details(spark: SparkSession, folder: str) -> DataFrame:
    return _details(_raw(spark, folder))


def featured_cities(spark: SparkSession, folder: str, k: int = 100, every: int = 5) -> DataFrame:
    raw = _raw(spark, folder)
    return overview.featured_cities(_commune_rows(raw), raw.city_ratings, k, every)


def city_search(spark: SparkSession, folder: str, term: str = "l'isle") -> DataFrame:
    return overview.city_search(_commune_rows(_raw(spark, folder)), term)


def department_search(spark: SparkSession, folder: str, term: str = "val") -> DataFrame:
    return overview.department_search(_overview(_raw(spark, folder)), term)


def location_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return reports.location_scorecard(_details(raw), raw.city_profiles)


def commune_scorecard_export(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    # Both halves read the sales through the same per-postal partial sums.
    totals = metrics.shared_postal_totals(raw.mutations)
    details = overview.location_details(
        raw.communes, raw.mutations, raw.crime_counts, raw.schools, raw.city_ratings, totals
    )
    departments = overview.department_overview(
        raw.departements, raw.communes, raw.mutations, raw.crime_counts, raw.schools, totals
    )
    return reports.commune_scorecard_export(reports.location_scorecard(details, raw.city_profiles), departments)


def city_rank(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.city_rank(_raw(spark, folder).city_ratings)


def top_rated_cities(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    return ranking.top_rated_cities(_raw(spark, folder).city_ratings, k)


def top_rated_communes(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    raw = _raw(spark, folder)
    return overview.top_rated_communes(_commune_rows(raw), raw.city_ratings, k)


def profile_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.profile_lookup(_raw(spark, folder).city_profiles)


def profile_year_series(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.profile_year_series(_raw(spark, folder).city_profiles)


def rating_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.rating_lookup(_raw(spark, folder).city_ratings)


# ---------------------------------------------------------------- cleaning


def normalize_headers(spark: SparkSession, folder: str) -> DataFrame:
    return _normalize_headers(_raw(spark, folder).crime_counts)


def clean_decimal_commas(spark: SparkSession, folder: str) -> DataFrame:
    return crime_plans.clean_decimal_commas(_raw(spark, folder).crime_counts)


def clean_sale_dates(spark: SparkSession, folder: str) -> DataFrame:
    return market.clean_sale_dates(_raw(spark, folder).mutations)


def repair_postal_codes(spark: SparkSession, folder: str) -> DataFrame:
    return market.repair_postal_codes(_raw(spark, folder).mutations)


def pad_commune_codes(spark: SparkSession, folder: str) -> DataFrame:
    return market.pad_commune_codes(_raw(spark, folder).communes)


def coerce_sale_types(spark: SparkSession, folder: str) -> DataFrame:
    return market.coerce_sale_types(_raw(spark, folder).mutations)


def normalize_department_codes(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.normalize_department_codes(_raw(spark, folder).departements)


def derive_department(spark: SparkSession, folder: str) -> DataFrame:
    return market.derive_department(_raw(spark, folder).communes)


def department_constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    return curated.department_constraint_violations(_raw(spark, folder).departements)


def assign_commune_ids(spark: SparkSession, folder: str) -> DataFrame:
    return curated.assign_commune_ids(_raw(spark, folder).communes)


# ---------------------------------------------------------------- commune lists and labels


def geolocated_communes(spark: SparkSession, folder: str) -> DataFrame:
    return overview.geolocated_communes(curated.curated_commune_rows(_raw(spark, folder).communes))


def classify_safety(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return reports.classify_safety(curated.curated_commune_rows(raw.communes, crime=raw.crime_counts))


def classify_vote(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.classify_vote(_raw(spark, folder).city_profiles)


def flatten_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.flatten_profiles(_raw(spark, folder).city_profiles)


def scorecard_labels(spark: SparkSession, folder: str) -> DataFrame:
    return reports.scorecard_labels(_details(_raw(spark, folder)))


def city_list(spark: SparkSession, folder: str) -> DataFrame:
    return overview.city_list(_commune_rows(_raw(spark, folder)))


def filter_by_postal(spark: SparkSession, folder: str, codes: list[str] | None = None) -> DataFrame:
    wanted = ["13008", "01400", "99999"] if codes is None else codes
    return overview.filter_by_postal(_commune_rows(_raw(spark, folder)), wanted)


def department_anchor(spark: SparkSession, folder: str) -> DataFrame:
    return overview.department_anchor(_raw(spark, folder).communes)


# ---------------------------------------------------------------- indicators


def avg_price_by_postal(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.avg_price_by_postal(_raw(spark, folder).mutations)


def crime_rate_by_commune(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.crime_rate_by_commune(_raw(spark, folder).crime_counts)


def department_commune_means(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    rows = curated.commune_indicators(raw.communes, raw.mutations, raw.crime_counts).select(
        F.col("postal5").alias("code_postal"), "average_cost", "safety_rate"
    )
    return metrics.department_commune_means(rows)


def department_sale_mean(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.department_sale_mean(_raw(spark, folder).mutations)


def avg_price_by_commune_name(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.avg_price_by_commune_name(_raw(spark, folder).mutations)


def school_count_by_commune_name(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.school_count_by_commune_name(_raw(spark, folder).schools)


def crime_rate_by_commune_name(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return curated.crime_rate_by_commune_name(raw.crime_counts, raw.communes)


def school_count_by_department(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return metrics.school_count_by_department(curated.valid_departments(raw.departements), raw.schools)


# ---------------------------------------------------------------- market


def price_per_m2_by_postal(spark: SparkSession, folder: str) -> DataFrame:
    return market.price_per_m2_by_postal(_raw(spark, folder).mutations)


def price_per_m2_by_department_type(spark: SparkSession, folder: str) -> DataFrame:
    return market.price_per_m2_by_department_type(_raw(spark, folder).mutations)


def monthly_sales_by_department(spark: SparkSession, folder: str) -> DataFrame:
    return market.monthly_sales_by_department(_raw(spark, folder).mutations)


def price_trend_by_department(spark: SparkSession, folder: str) -> DataFrame:
    return market.price_trend_by_department(_raw(spark, folder).mutations)


def sales_by_nature_and_type(spark: SparkSession, folder: str) -> DataFrame:
    return market.sales_by_nature_and_type(_raw(spark, folder).mutations)


def distinct_mutations(spark: SparkSession, folder: str) -> DataFrame:
    return market.distinct_mutations(_raw(spark, folder).mutations)


def approx_median_price_by_department(spark: SparkSession, folder: str) -> DataFrame:
    return market.approx_median_price_by_department(_raw(spark, folder).mutations)


def approx_price_deciles_by_postal(spark: SparkSession, folder: str) -> DataFrame:
    return market.approx_price_deciles_by_postal(_raw(spark, folder).mutations)


def approx_distinct_postal_by_department(spark: SparkSession, folder: str) -> DataFrame:
    return market.approx_distinct_postal_by_department(_raw(spark, folder).mutations)


def profile_price_gap(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return market.profile_price_gap(raw.city_profiles, raw.mutations)


def implausible_sale_prices(spark: SparkSession, folder: str, factor: int = 10) -> DataFrame:
    return market.implausible_sale_prices(_raw(spark, folder).mutations, factor)


def department_price_rank(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return overview.department_price_rank(raw.departements, raw.mutations)


def department_crime_rank(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return overview.department_crime_rank(raw.departements, raw.communes, raw.crime_counts)


def region_summary(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return overview.region_summary(raw.departements, raw.mutations, raw.schools)


def affordable_safe_communes(
    spark: SparkSession, folder: str, max_cost: float = 200000, max_rate: float = 3
) -> DataFrame:
    return overview.affordable_safe_communes(_details(_raw(spark, folder)), max_cost, max_rate)


def safest_communes_by_department(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    raw = _raw(spark, folder)
    return overview.safest_communes_by_department(raw.communes, raw.crime_counts, k)


def rating_crime_correlation(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return quality.rating_crime_correlation(
        raw.city_ratings, overview.postal_crime_rates(raw.communes, raw.crime_counts)
    )


# ---------------------------------------------------------------- places among each other


def nearby_prices(spark: SparkSession, folder: str, radius: float = 15.0) -> DataFrame:
    raw = _raw(spark, folder)
    return places.nearby_prices(raw.communes, raw.mutations, radius)


def similar_towns(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    raw = _raw(spark, folder)
    indicators = overview.location_indicators(raw.communes, raw.mutations, raw.crime_counts, raw.schools)
    return places.similar_towns(indicators, k)


def map_clusters(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return places.map_clusters(raw.communes, raw.mutations, raw.crime_counts)


def link_towns_to_communes(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return places.link_towns_to_communes(raw.city_ratings, raw.city_profiles, raw.communes)


# ---------------------------------------------------------------- crime


def crime_by_department_class_year(spark: SparkSession, folder: str) -> DataFrame:
    return crime_plans.crime_by_department_class_year(_raw(spark, folder).crime_counts)


def commune_crime_trend(spark: SparkSession, folder: str) -> DataFrame:
    return crime_plans.commune_crime_trend(_raw(spark, folder).crime_counts)


def unmatched_crime_codes(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return crime_plans.unmatched_crime_codes(raw.crime_counts, raw.communes)


# ---------------------------------------------------------------- data quality


def quarantine_bad_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the tables of rejected and of accepted sale lines; return the rejected ones."""
    raw = _raw(spark, folder)
    _curated(spark, "accepted_sales", curated.curated_sales(quality.accepted_sales(raw.mutations, raw.communes)))
    rejected = quality.quarantine_bad_sales(raw.mutations, raw.communes)
    return replace_table(rejected, job_folder(spark, "quarantine", "sales"))


def duplicate_sale_lines(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_sale_lines(_raw(spark, folder).mutations)


def unmatched_sale_postal_codes(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return quality.unmatched_sale_postal_codes(raw.mutations, raw.communes)


def communes_without_sales(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return quality.communes_without_sales(raw.communes, raw.mutations)


def postal_commune_fanout(spark: SparkSession, folder: str) -> DataFrame:
    return quality.postal_commune_fanout(_raw(spark, folder).communes)


def postal_insee_groups(spark: SparkSession, folder: str) -> DataFrame:
    return quality.postal_insee_groups(_raw(spark, folder).communes)


def school_identifier_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.school_identifier_conflicts(_raw(spark, folder).schools)


def schools_per_inhabitant_by_commune(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return quality.schools_per_inhabitant_by_commune(raw.schools, raw.crime_counts)


def department_school_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.department_school_profile(_raw(spark, folder).schools)


def profile_parse_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the collection of profiles that do not fit the schema and return it."""
    failing = profiles.profile_parse_quarantine(_raw(spark, folder).city_profiles)
    return replace_table(failing, job_folder(spark, "quarantine", "city_profiles"))


def home_affordability(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return homes.home_affordability(raw.city_profiles, raw.mutations)


def home_price_index(spark: SparkSession, folder: str) -> DataFrame:
    return homes.home_price_index(_raw(spark, folder).mutations)


def nearest_schools(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return places.nearest_schools(raw.communes, raw.schools)


def sale_price_estimate(spark: SparkSession, folder: str) -> DataFrame:
    return estimate.sale_price_estimate(_raw(spark, folder).mutations)


# ---------------------------------------------------------------- publishing
# Outputs go under the session's output folder (see ``habitat.sources.storage``), or under ``target``.


def land_sources(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    return publish.land_sources(_raw(spark, folder), target or job_folder(spark, "landed"))


def refresh_warehouse(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    run_at: datetime | None = None,
    database: str | None = None,
) -> DataFrame:
    """Refresh the warehouse; with ``database`` publish by pointing catalog tables at the staged run."""
    return publish.refresh_warehouse(_raw(spark, folder), target or job_folder(spark, "warehouse"), run_at, database)


def publish_ratings(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    destination = target or job_folder(spark, "collections", "city_rank")
    return publish.publish_ratings(spark, _raw(spark, folder).city_ratings, destination)


def publish_profiles(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    destination = target or job_folder(spark, "collections", "city_data")
    return publish.publish_profiles(spark, _raw(spark, folder).city_profiles, destination)


def publish_crime_documents(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    raw = _raw(spark, folder)
    return publish.publish_crime_documents(raw.crime_counts, raw.communes, target or job_folder(spark, "collections", "crime"))


def append_sales_batch(
    spark: SparkSession, folder: str, table: str | None = None, run_at: datetime | None = None
) -> DataFrame:
    """Append the folder's sale lines to ``table`` (a new, empty table when none is given)."""
    destination = table or job_folder(spark, "real_estate_appends", uuid.uuid4().hex)
    return publish.append_sales_batch(spark, _raw(spark, folder).mutations, destination, run_at)


def upsert_profiles_by_postal(spark: SparkSession, folder: str, collection: str | None = None) -> DataFrame:
    """Merge the folder's profiles into ``collection`` (a new one when none is given)."""
    destination = collection or job_folder(spark, "city_data_merged", uuid.uuid4().hex)
    return publish.upsert_profiles_collection(spark, _raw(spark, folder).city_profiles, destination)


def publish_overview_table(
    spark: SparkSession, folder: str, table: str = "habitat_department_overview", location: str | None = None
) -> DataFrame:
    """Empty and refill the department overview catalog table, then read it back."""
    destination = location or job_folder(spark, "tables", table)
    return catalog_table_refresh(spark, _overview(_raw(spark, folder)), table, destination)


# ---------------------------------------------------------------- streaming
# The stream reads the folder's sale-line files; each call starts from a new
# checkpoint so it replays the whole table, then stops once it has caught up.


def _sale_files(folder: str) -> str:
    return f"{folder.rstrip('/')}/mutations*.parquet"


def _stream_folder(spark: SparkSession, name: str) -> str:
    return job_folder(spark, "streams", name, uuid.uuid4().hex)


def streaming_price_by_postal(spark: SparkSession, folder: str) -> DataFrame:
    work = _stream_folder(spark, "price_by_postal")
    return sale_streams.streaming_price_by_postal(spark, _sale_files(folder), f"{work}/checkpoint", f"{work}/result")


def streaming_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    work = _stream_folder(spark, "monthly_sales")
    return sale_streams.streaming_monthly_sales(spark, _sale_files(folder), f"{work}/checkpoint", f"{work}/result")


def streaming_sale_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    work = _stream_folder(spark, "sale_quarantine")
    communes = _raw(spark, folder).communes
    return sale_streams.streaming_sale_quarantine(
        spark, _sale_files(folder), communes, f"{work}/checkpoint", f"{work}/out"
    )
