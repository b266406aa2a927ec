"""Access to the seven raw inputs of the warehouse.

Each raw dataset is one columnar table named after it inside a folder (the
landed copy of the delivered files). ``RawInputs`` reads them lazily, so a
plan only scans the tables and columns it needs; Parquet pruning and filter
pushdown then reach the files.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "mutations",
    "communes",
    "crime_counts",
    "schools",
    "departements",
    "city_ratings",
    "city_profiles",
)

# Raw columns of a sale line, in file order.
SALE_COLUMNS = (
    "date_mutation",
    "nature_mutation",
    "valeur_fonciere",
    "no_voie",
    "code_voie",
    "code_postal",
    "commune",
    "code_departement",
    "code_commune",
    "section",
    "no_plan",
    "nombre_de_lots",
    "type_local",
    "surface_reelle_bati",
    "nombre_pieces_principales",
    "surface_terrain",
    "type_voie",
)

# Raw columns of a postal-directory line, in file order.
COMMUNE_COLUMNS = (
    "code_commune_INSEE",
    "nom_commune_postal",
    "code_postal",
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

# Raw columns of a school directory line, in file order.
SCHOOL_COLUMNS = (
    "identifiant_de_l_etablissement",
    "nom_etablissement",
    "type_etablissement",
    "statut_public_prive",
    "adresse_1",
    "code_postal",
    "code_commune",
    "nom_commune",
    "code_departement",
    "code_region",
    "nombre_d_eleves",
    "ecole_maternelle",
    "etat",
    "date_ouverture",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table."""
    return spark.read.parquet(table_path(folder, name))


@dataclass
class RawInputs:
    """Lazily read raw tables of one folder."""

    spark: SparkSession
    folder: str
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]

    @property
    def mutations(self) -> DataFrame:
        return self.table("mutations")

    @property
    def communes(self) -> DataFrame:
        return self.table("communes")

    @property
    def crime_counts(self) -> DataFrame:
        return self.table("crime_counts")

    @property
    def schools(self) -> DataFrame:
        return self.table("schools")

    @property
    def departements(self) -> DataFrame:
        return self.table("departements")

    @property
    def city_ratings(self) -> DataFrame:
        return self.table("city_ratings")

    @property
    def city_profiles(self) -> DataFrame:
        return self.table("city_profiles")
