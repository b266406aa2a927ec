"""Schemas and field readers for the two JSON document collections.

Town ratings and town profiles arrive as one JSON text per row. They are
parsed with ``from_json`` against declared schemas, so the JVM parser runs
per row inside the scan stage and unknown fields are skipped cheaply.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from habitat.functions.cleaning import as_column

# Rating document fields read as raw text, so JSON numbers keep their digits.
RATING_FIELDS = T.StructType(
    [
        T.StructField("Ville", T.StringType()),
        T.StructField("Postal", T.StringType()),
        T.StructField("Note moyenne", T.StringType()),
        T.StructField("Nombre d'avis", T.StringType()),
        T.StructField("Notes", T.MapType(T.StringType(), T.DoubleType())),
    ]
)

# The same figures read as JSON numbers; a field that holds text gives NULL here.
RATING_NUMBERS = T.StructType(
    [T.StructField("Note moyenne", T.DoubleType()), T.StructField("Nombre d'avis", T.DoubleType())]
)


def _whole(number: Column, text: Column) -> Column:
    """Whole part of a JSON number, or the value of a text that consists of digits."""
    digits = F.when(text.rlike("^[0-9]+$"), text.try_cast("int"))
    return F.coalesce(number.try_cast("int"), digits)


def parse_rating(body: Column | str = "body") -> Column:
    """Struct of the typed rating fields of one document."""
    doc = F.from_json(as_column(body), RATING_FIELDS)
    numbers = F.from_json(as_column(body), RATING_NUMBERS)
    return F.struct(
        doc["Ville"].alias("ville"),
        doc["Postal"].alias("postal"),
        _whole(numbers["Note moyenne"], doc["Note moyenne"]).alias("note_moyenne"),
        _whole(numbers["Nombre d'avis"], doc["Nombre d'avis"]).alias("nombre_avis"),
        doc["Notes"].alias("notes"),
    )


def _struct(*names: str, leaf: T.DataType = T.StringType()) -> T.StructType:
    return T.StructType([T.StructField(n, leaf) for n in names])


_YEAR_SERIES = T.MapType(T.StringType(), T.IntegerType())
_TEXT_SERIES = T.MapType(T.StringType(), T.StringType())

# Declared town-profile schema: leaves are text unless they are year series.
PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("geocoordinates", _struct("latitude", "longitude")),
        T.StructField("departement", T.StringType()),
        T.StructField("nom_ville", T.StringType()),
        T.StructField(
            "stat_population",
            _struct(
                "Nombre d'habitants", "Age moyen", "Pop active", "Taux chômage", "Pop densité", "Revenu moyen"
            ),
        ),
        T.StructField("evolution_pop", T.StructType([T.StructField("chart_evolution", _YEAR_SERIES)])),
        T.StructField(
            "chart",
            T.StructType(
                [
                    T.StructField(n, _TEXT_SERIES)
                    for n in ("chart_age", "chart_metier", "chart_diplome", "chart_menage")
                ]
            ),
        ),
        T.StructField(
            "secu",
            _struct("Agressions physiques / sexuelles", "Cambriolages", "Vols / dégradations", "Stupéfiants"),
        ),
        T.StructField(
            "secu_chart",
            T.StructType(
                [T.StructField(n, _YEAR_SERIES) for n in ("Agressions", "Cambriolages", "Vols", "Stupéfiants")]
            ),
        ),
        T.StructField(
            "immobilier",
            T.StructType(
                [
                    T.StructField("Maison", _struct("Prix moyen", "Prix moyen au m²")),
                    T.StructField("Appartement", _struct("Prix moyen", "Prix moyen au m²")),
                ]
            ),
        ),
        T.StructField(
            "immo_chart",
            T.StructType([T.StructField(n, _YEAR_SERIES) for n in ("data-appartement", "data-maison")]),
        ),
        T.StructField(
            "services",
            T.StructType(
                [
                    T.StructField(
                        "Commerce",
                        _struct(
                            "Hypermarché(2km)",
                            "Supermarché",
                            "Boulangerie",
                            "Boucherie",
                            "Station-service",
                            "Banque",
                            "LaPoste",
                            "Coiffeur",
                            "Vétérinaire",
                            "Restaurant",
                        ),
                    ),
                    T.StructField("Santé", _struct("Médecin", "Dentiste", "Pharmacie")),
                    T.StructField("Éducation", _struct("Maternelle", "Primaire", "Collège", "Lycée")),
                ]
            ),
        ),
        T.StructField(
            "politique",
            T.StructType(
                [
                    T.StructField("tour1", _TEXT_SERIES),
                    T.StructField("tour2", _TEXT_SERIES),
                ]
            ),
        ),
    ]
)

# Year-to-integer series of a profile, as dotted paths, in schema order.
PROFILE_YEAR_SERIES = (
    ("evolution_pop", "chart_evolution"),
    ("secu_chart", "Agressions"),
    ("secu_chart", "Cambriolages"),
    ("secu_chart", "Vols"),
    ("secu_chart", "Stupéfiants"),
    ("immo_chart", "data-appartement"),
    ("immo_chart", "data-maison"),
)

# Object fields of a profile that must hold an object or null, in schema order.
PROFILE_OBJECTS = (
    ("geocoordinates",),
    ("stat_population",),
    ("evolution_pop",),
    ("chart",),
    ("chart", "chart_age"),
    ("chart", "chart_metier"),
    ("chart", "chart_diplome"),
    ("chart", "chart_menage"),
    ("secu",),
    ("secu_chart",),
    ("immobilier",),
    ("immobilier", "Maison"),
    ("immobilier", "Appartement"),
    ("immo_chart",),
    ("services",),
    ("services", "Commerce"),
    ("services", "Santé"),
    ("services", "Éducation"),
    ("politique",),
    ("politique", "tour1"),
    ("politique", "tour2"),
)

# Text figures shown on a town card: output column and path in the profile.
PROFILE_FIGURES = (
    ("population", ("stat_population", "Nombre d'habitants")),
    ("age_moyen", ("stat_population", "Age moyen")),
    ("taux_chomage", ("stat_population", "Taux chômage")),
    ("maison_prix", ("immobilier", "Maison", "Prix moyen")),
    ("maison_prix_m2", ("immobilier", "Maison", "Prix moyen au m²")),
    ("appartement_prix", ("immobilier", "Appartement", "Prix moyen")),
    ("appartement_prix_m2", ("immobilier", "Appartement", "Prix moyen au m²")),
)


def json_path(*names: str) -> str:
    """JSONPath in bracket notation, safe for keys with spaces, accents and dashes."""
    return "$" + "".join("['" + n + "']" for n in names)


def profile_field(profile: Column, path: tuple[str, ...]) -> Column:
    c = profile
    for name in path:
        c = c.getField(name)
    return c


def parse_profile(body: Column | str = "body") -> Column:
    """Nested profile struct read against the declared schema."""
    return F.from_json(as_column(body), PROFILE_SCHEMA)


def _with_leaves(kind: T.DataType, old: T.DataType, new: T.DataType) -> T.DataType:
    """A schema with every leaf of type ``old`` replaced."""
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, _with_leaves(f.dataType, old, new)) for f in kind])
    return new if kind == old else kind


def parse_profile_series(body: Column | str = "body") -> Column:
    """The nested profile with the values of its year series as found, so that one unreadable value spoils no other."""
    return F.from_json(as_column(body), _with_leaves(PROFILE_SCHEMA, _YEAR_SERIES, T.MapType(T.StringType(), T.VariantType())))


def whole_values(series: Column) -> Column:
    """The integers of a series as found; anything else is NULL and keeps its key."""
    return F.transform_values(
        series, lambda _, v: F.when(F.schema_of_variant(v) == "BIGINT", F.try_variant_get(v, "$", "bigint"))
    )


def profile_objects() -> T.StructType:
    """Schema in which each object field of a profile is NULL unless it holds an object."""
    children: dict[str, list[str]] = {}
    for top, *below in (*PROFILE_OBJECTS, *PROFILE_YEAR_SERIES):
        children.setdefault(top, []).extend(below)
    return T.StructType(
        [
            T.StructField(top, T.StructType([T.StructField(n, _TEXT_SERIES) for n in below]) if below else _TEXT_SERIES)
            for top, below in children.items()
        ]
    )
