"""Places among each other: prices nearby, similar towns, nearest schools, map tiles, and which commune a town is.

Searches for neighbours go through cells of a grid, so a place only ever meets
the places of the cells around it, never all others.
"""

from __future__ import annotations

import math
import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from habitat.functions import reference_sql as R
from habitat.functions.cleaning import PRICE_TYPE, RATE_TYPE, half_up_mean, pad_code
from habitat.functions.documents import parse_profile, parse_rating
from habitat.operators.tables import ranked_within
from habitat.plans.curated import commune_indicators, commune_lines, line_order_key
from habitat.plans.metrics import postal_price_totals
from habitat.sources.storage import ensure_checkpoint_dir

EARTH_RADIUS_KM = 6371.0
# Web maps end at this latitude.
MAP_LATITUDE = 85.05
ZOOMS = range(5, 13)

# ---------------------------------------------------------------- prices nearby


def postal_places(communes: DataFrame) -> DataFrame:
    """Coordinates of each postal code: those of its first directory line, where that has both."""
    first = F.min(F.struct(line_order_key(), "lat", "lon")).alias("first")
    lines = commune_lines(communes).where(F.col("postal5").isNotNull())
    places = lines.groupBy(F.col("postal5").alias("code_postal")).agg(first)
    return places.select(
        "code_postal", F.col("first.lat").cast("double").alias("lat"), F.col("first.lon").cast("double").alias("lon")
    ).dropna()


def great_circle_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    across = F.sin(F.radians(other_lat - lat) / 2) ** 2
    along = F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * F.sin(F.radians(other_lon - lon) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(across + along, F.lit(1.0))))


def nearby_pairs(places: DataFrame, radius: float) -> DataFrame:
    """(``code_postal``, ``near``) of all places at most ``radius`` km apart, each with itself.

    The globe is cut into bands of latitude one radius high, and each band into
    columns at least as wide as the radius reaches there, so bands near the
    poles have few. A place looks into the cells that the radius can touch.
    """
    height = math.degrees(radius / EARTH_RADIUS_KM) * 1.000001
    band = F.floor((F.col("lat") + 90) / height)

    def columns(band: Column) -> Column:
        """Number of columns of a band, by the circle of latitude where it is narrowest."""
        edge = F.greatest(F.abs(band * height - 90), F.abs((band + 1) * height - 90))
        return F.greatest(F.floor(360 * F.cos(F.radians(F.least(edge, F.lit(90.0)))) / height), F.lit(1)).cast("bigint")

    # How far the circle around a place reaches east and west; all around when it holds a pole.
    polar = F.abs(F.col("lat")) + height >= 90
    reach = F.degrees(F.asin(F.sin(F.radians(F.lit(height))) / F.cos(F.radians("lat"))))
    wide = F.when(polar, F.lit(180.0)).otherwise(F.least(reach * 1.000001, F.lit(180.0)))

    def column_at(lon: Column, count: Column) -> Column:
        return F.floor((lon + 180) / 360 * count)

    here = places.withColumn("band", band).withColumn("count", columns(F.col("band")))
    cells = here.select(
        F.col("code_postal").alias("near"), F.col("lat").alias("near_lat"), F.col("lon").alias("near_lon"), "band",
        F.pmod(column_at(F.col("lon"), F.col("count")), F.col("count")).alias("cell"),
    )
    looking = places.withColumn("wide", wide).withColumn("band", F.explode(F.sequence(band - 1, band + 1)))
    looking = looking.withColumn("count", columns(F.col("band")))
    touched = F.sequence(
        column_at(F.col("lon") - F.col("wide"), F.col("count")), column_at(F.col("lon") + F.col("wide"), F.col("count"))
    )
    cell = F.explode(F.array_distinct(F.transform(touched, lambda c: F.pmod(c, F.col("count")))))
    looking = looking.select("code_postal", "lat", "lon", "band", cell.alias("cell"))
    apart = great_circle_km(F.col("lat"), F.col("lon"), F.col("near_lat"), F.col("near_lon"))
    return looking.join(cells, ["band", "cell"]).where(apart <= radius).select("code_postal", "near")


def nearby_prices(communes: DataFrame, mutations: DataFrame, radius: float = 15.0) -> DataFrame:
    """Mean sale price within ``radius`` km of every postal code, each priced sale line counting once."""
    totals = postal_price_totals(mutations).select(F.col("postal_code").alias("near"), "total", "priced")
    pairs = nearby_pairs(postal_places(communes), radius).join(totals, "near", "left")
    return pairs.groupBy("code_postal").agg(
        F.count("near").alias("nearby_codes"),
        F.coalesce(F.sum("priced"), F.lit(0)).cast("bigint").alias("nearby_sales"),
        half_up_mean(F.sum("total"), F.sum("priced"), PRICE_TYPE, 2).alias("nearby_average_cost"),
    )


# ---------------------------------------------------------------- similar towns

FIGURES = ("average_cost", "safety_rate", "school_count")


def similar_towns(indicators: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` places most like each place in price, crime rate and schools.

    Figures are measured in standard deviations. A place looks for others in the
    cells around its own. All places closer than the side of a cell lie there,
    so once ``k`` are that close the answer is final; the other places look
    again in cells twice as large. Of places with equal figures only the first
    ``k + 1`` can appear in an answer.
    """
    ensure_checkpoint_dir(indicators.sparkSession)
    places = indicators.where("average_cost is not null and safety_rate is not null")
    numbers = {c: F.col(c).cast("double") for c in FIGURES}
    spread = places.select(*(f(x).alias(f"{f.__name__}_{c}") for c, x in numbers.items() for f in (F.avg, F.stddev_pop))).first()
    scaled = {c: (x - F.lit(spread[f"avg_{c}"])) / F.lit(spread[f"stddev_pop_{c}"] or 1.0) for c, x in numbers.items()}
    points = places.select("code_postal", *(v.alias(c) for c, v in scaled.items())).checkpoint()
    ends = points.agg(*(f(c) for c in FIGURES for f in (F.min, F.max))).first()
    extent = max(((high or 0) - (low or 0) for low, high in zip(ends[::2], ends[1::2])), default=0)
    others = ranked_within(points, list(FIGURES), [F.col("code_postal")], k + 1, "copy").select(
        F.col("code_postal").alias("similar_postal"), *(F.col(c).alias(f"other_{c}") for c in FIGURES)
    )
    apart = F.sqrt(sum((F.col(c) - F.col(f"other_{c}")) ** 2 for c in FIGURES))
    order = [F.round("distance", 9), F.col("similar_postal")]
    answers, searching, side = None, points, 0.25
    while True:
        cell = {c: F.floor(F.col(c) / side) for c in FIGURES}
        around = searching
        for c in FIGURES:
            around = around.withColumn(f"cell_{c}", F.explode(F.sequence(cell[c] - 1, cell[c] + 1)))
        there = others.withColumns({f"cell_{c}": F.floor(F.col(f"other_{c}") / side) for c in FIGURES})
        met = around.join(there, [f"cell_{c}" for c in FIGURES]).where("code_postal != similar_postal")
        found = ranked_within(met.select("code_postal", "similar_postal", apart.alias("distance")), ["code_postal"], order, k)
        found = found.select("code_postal", "position", "similar_postal", "distance").checkpoint()
        if side > extent:
            return found if answers is None else answers.unionByName(found)
        final = found.where((F.col("position") == k) & (F.col("distance") < side - 1e-8)).select("code_postal")
        settled = found.join(final, "code_postal", "left_semi")
        answers = settled if answers is None else answers.unionByName(settled)
        searching = searching.join(final, "code_postal", "left_anti").checkpoint()
        side *= 2


# ---------------------------------------------------------------- nearest schools

SCHOOL_TYPES = ("Ecole", "Collège", "Lycée")
CLOSED = "FERME"


def _on_globe(places: DataFrame) -> DataFrame:
    """Places with their point on a globe of radius 1, where near points have near coordinates at the poles too."""
    lat, lon = F.radians("lat"), F.radians("lon")
    return places.withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})


def nearest_schools(communes: DataFrame, schools: DataFrame, types: tuple[str, ...] = SCHOOL_TYPES) -> DataFrame:
    """The nearest place with an open school of each type, for every postal code with coordinates.

    A place with such a school is its own nearest. The others look in the cells
    around their own, cubes that the globe's surface passes through. Every place
    within the side of a cube lies there, so a nearer find is final; who has
    none looks again in cubes twice as large. Distances count to the metre, and
    of equally near places the smallest postal code is taken.
    """
    ensure_checkpoint_dir(communes.sparkSession)
    places = _on_globe(postal_places(communes)).checkpoint()
    open_schools = schools.where(F.col("type_etablissement").isin(*types) & ~F.col("etat").eqNullSafe(CLOSED))
    counts = open_schools.groupBy("type_etablissement", pad_code("code_postal").alias("code_postal")).agg(F.count(F.lit(1)).alias("schools"))
    names = {"code_postal": "nearest_postal", "lat": "near_lat", "lon": "near_lon", "x": "near_x", "y": "near_y", "z": "near_z"}
    sites = counts.join(places, "code_postal").withColumnsRenamed(names).checkpoint()
    present = [r[0] for r in sites.select("type_etablissement").distinct().collect()]
    asking = places.withColumn("type_etablissement", F.explode(F.array(*map(F.lit, present)).cast("array<string>")))
    own = sites.withColumnRenamed("nearest_postal", "code_postal").select("code_postal", "type_etablissement", "schools")
    found = own.select("code_postal", "type_etablissement", F.col("code_postal").alias("nearest_postal"), F.lit(0.0).alias("distance_km"), "schools")
    searching = asking.join(own, ["code_postal", "type_etablissement"], "left_anti").checkpoint()
    side = 1 / 512
    while not searching.isEmpty():
        around = searching
        for axis in "xyz":
            cell = F.floor(F.col(axis) / side)
            around = around.withColumn(f"cell_{axis}", F.explode(F.sequence(cell - 1, cell + 1)))
        there = sites.withColumns({f"cell_{axis}": F.floor(F.col(f"near_{axis}") / side) for axis in "xyz"})
        apart = great_circle_km(F.col("lat"), F.col("lon"), F.col("near_lat"), F.col("near_lon"))
        met = around.join(there, ["type_etablissement", *(f"cell_{axis}" for axis in "xyz")]).withColumn("distance_km", apart)
        nearest = met.groupBy("code_postal", "type_etablissement").agg(
            F.min(F.struct(F.round("distance_km", 3), "nearest_postal", "distance_km", "schools")).alias("n")
        )
        # The globe fits into cubes of side 2, so nothing is further than that.
        final = nearest.where((F.col("n.distance_km") + 0.002 < EARTH_RADIUS_KM * side) | F.lit(side >= 2)).checkpoint()
        found = found.unionByName(final.select("code_postal", "type_etablissement", "n.nearest_postal", "n.distance_km", "n.schools"))
        searching = searching.join(final, ["code_postal", "type_etablissement"], "left_anti").checkpoint()
        side *= 2
    return found


# ---------------------------------------------------------------- map tiles


def map_clusters(communes: DataFrame, mutations: DataFrame, crime: DataFrame, zooms: range = ZOOMS) -> DataFrame:
    """Places per map tile and zoom level, with their centre and mean indicators.

    Exact sums are taken once, for the tiles of the deepest zoom. Each tile lies
    in one tile of every level above, found by halving its numbers.
    """
    deepest = zooms[-1]
    lines = commune_indicators(communes, mutations, crime).where(F.col("lon").isNotNull() & (F.abs("lat") <= MAP_LATITUDE))
    angle = F.radians(F.col("lat").cast("double"))
    across = (F.col("lon").cast("double") + 180) / 360
    down = (1 - F.log(F.tan(angle) + 1 / F.cos(angle)) / math.pi) / 2
    sums = [
        F.count(F.lit(1)).alias("places"),
        *(F.sum(c).alias(c) for c in ("lat", "lon", "average_cost", "safety_rate")),
        *(F.count(c).alias(f"{c}_count") for c in ("average_cost", "safety_rate")),
    ]
    tiles = lines.groupBy(F.floor(across * 2**deepest).alias("x"), F.floor(down * 2**deepest).alias("y")).agg(*sums)
    levels = tiles.withColumn("zoom", F.explode(F.array(*map(F.lit, zooms))))
    up = F.pow(F.lit(2), deepest - F.col("zoom"))
    counts = ("places", "lat", "lon", "average_cost", "safety_rate", "average_cost_count", "safety_rate_count")
    summed = levels.groupBy("zoom", F.floor(F.col("x") / up).alias("x"), F.floor(F.col("y") / up).alias("y")).agg(
        *(F.sum(c).alias(c) for c in counts)
    )
    return summed.select(
        "zoom",
        F.col("x").cast("int").alias("tile_x"),
        F.col("y").cast("int").alias("tile_y"),
        "places",
        (F.col("lat").cast("double") / F.col("places")).alias("latitude"),
        (F.col("lon").cast("double") / F.col("places")).alias("longitude"),
        half_up_mean(F.col("average_cost"), F.col("average_cost_count"), PRICE_TYPE, 2).alias("average_cost"),
        half_up_mean(F.col("safety_rate"), F.col("safety_rate_count"), RATE_TYPE, 10).alias("safety_rate"),
    )


# ---------------------------------------------------------------- towns and communes


def _unaccented() -> tuple[str, str]:
    """Lower-case Latin letters with marks, and the same letters without."""
    letters = [(chr(i), unicodedata.normalize("NFD", chr(i))) for i in (*range(0xC0, 0x250), *range(0x1E00, 0x1F00))]
    plain = [(c, parts[0]) for c, parts in letters if len(parts) > 1 and parts[0].isascii() and c == c.lower()]
    return "".join(c for c, _ in plain), "".join(p for _, p in plain)


def name_key(name: Column | str) -> Column:
    """A town name as it compares: no case, accents, hyphens or apostrophes; ``st`` and ``ste`` written out."""
    text = F.translate(F.lower(name), "-'’", "   ")
    text = F.regexp_replace(F.translate(F.replace(text, F.lit("œ"), F.lit("oe")), *_unaccented()), r"\p{M}", "")
    text = F.trim(F.regexp_replace(text, r"\s+", " "))
    return F.regexp_replace(F.regexp_replace(text, r"(?<!\S)st(?!\S)", "saint"), r"(?<!\S)ste(?!\S)", "sainte")


def link_towns_to_communes(city_ratings: DataFrame, city_profiles: DataFrame, communes: DataFrame) -> DataFrame:
    """The one commune of each rating and profile document, by postal code and name.

    A commune counts only if no other of that postal code has the name.
    """

    def towns(collection: str, documents: DataFrame, town: Column, name: str, postal: str) -> DataFrame:
        read = documents.select("doc_id", town.alias("t"))
        return read.select(
            F.lit(collection).alias("collection"), "doc_id", pad_code(f"t.{postal}").alias("postal_code"), name_key(f"t.{name}").alias("name")
        )

    documents = towns("ratings", city_ratings, parse_rating(), "ville", "postal").unionByName(
        towns("profiles", city_profiles, parse_profile(), "nom_ville", "departement")
    )
    lines = communes.select(
        pad_code("code_postal").alias("postal_code"), pad_code("code_commune_INSEE").alias("insee"), "nom_commune_complet", "nom_commune_postal"
    ).distinct()
    candidates = lines.groupBy("postal_code").agg(F.count_distinct("insee").alias("candidates"))
    names = F.explode(F.array(name_key("nom_commune_complet"), name_key("nom_commune_postal")))
    named = lines.select("postal_code", "insee", names.alias("name")).where("name != ''")
    matches = named.groupBy("postal_code", "name").agg(F.count_distinct("insee").alias("matches"), F.min("insee").alias("insee"))
    return documents.join(candidates, "postal_code", "left").join(matches, ["postal_code", "name"], "left").select(
        "collection",
        "doc_id",
        "postal_code",
        F.when(F.col("matches") == 1, F.col("insee")).alias("code_commune_INSEE"),
        F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
        F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches"),
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

_PLACES = f"""(
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY code_postal ORDER BY id) AS k
                 FROM {R.curated_commune_rows_view()} c WHERE code_postal IS NOT NULL) f WHERE k = 1
)"""

NEARBY_PRICES_SQL = f"""
WITH places AS (SELECT code_postal, radians(CAST(latitude AS DOUBLE)) AS f, radians(CAST(longitude AS DOUBLE)) AS l
                FROM {_PLACES} p WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
pairs AS (SELECT a.code_postal, b.code_postal AS near FROM places a, places b
          WHERE a.code_postal = b.code_postal
             OR 6371 * acos(least(1, sin(a.f) * sin(b.f) + cos(a.f) * cos(b.f) * cos(a.l - b.l))) <= 15),
totals AS (SELECT postal_code, SUM(price) AS total, COUNT(price) AS priced FROM {R.sales_view()} s GROUP BY postal_code)
SELECT code_postal, COUNT(*) AS nearby_codes, COALESCE(SUM(priced), 0) AS nearby_sales,
       {R.half_up_mean(f"sum({R.minor_units('total', 2)})", 'sum(priced)', 2, 'DECIMAL(15,2)')} AS nearby_average_cost
FROM pairs LEFT JOIN totals ON near = postal_code GROUP BY code_postal
"""

MAP_CLUSTERS_SQL = f"""
WITH places AS (
  SELECT *, CAST(latitude AS DOUBLE) AS lat, CAST(longitude AS DOUBLE) AS lon, radians(CAST(latitude AS DOUBLE)) AS f
  FROM {R.curated_commune_rows_view()} c WHERE longitude IS NOT NULL AND abs(latitude) <= 85.05)
SELECT zoom, CAST(floor((lon + 180) / 360 * pow(2, zoom)) AS INTEGER) AS tile_x,
       CAST(floor((1 - ln(tan(f) + 1 / cos(f)) / pi()) / 2 * pow(2, zoom)) AS INTEGER) AS tile_y,
       COUNT(*) AS places, CAST(SUM(latitude) AS DOUBLE) / COUNT(*) AS latitude, CAST(SUM(longitude) AS DOUBLE) / COUNT(*) AS longitude,
       {R.price_mean('average_cost')} AS average_cost, {R.rate_mean('safety_rate')} AS safety_rate
FROM places, (SELECT CAST(unnest(range(5, 13)) AS INTEGER) AS zoom) z GROUP BY 1, 2, 3
"""


def _sql_name_key(name: str) -> str:
    text = f"replace(translate(lower({name}), '-''’', '   '), 'œ', 'oe')"
    text = f"' ' || trim(regexp_replace(strip_accents({text}), '\\s+', ' ', 'g')) || ' '"
    return f"trim(replace(replace(replace({text}, ' ', '  '), ' st ', ' saint '), ' ste ', ' sainte '))"


LINK_TOWNS_TO_COMMUNES_SQL = f"""
WITH towns AS (
  SELECT 'ratings' AS collection, doc_id, {R.pad(R.json_text('body', 'Postal'))} AS postal_code,
         {_sql_name_key(R.json_text('body', 'Ville'))} AS name FROM city_ratings
  UNION ALL SELECT 'profiles', doc_id, {R.pad(R.json_text('body', 'departement'))}, {_sql_name_key(R.json_text('body', 'nom_ville'))}
  FROM city_profiles),
lines AS (SELECT {R.pad('code_postal')} AS p, {R.pad('code_commune_INSEE')} AS insee,
                 {_sql_name_key('nom_commune_complet')} AS one, {_sql_name_key('nom_commune_postal')} AS other FROM communes)
SELECT collection, doc_id, postal_code, CASE WHEN matches = 1 THEN insee END AS code_commune_INSEE, candidates, matches
FROM (
  SELECT t.collection, t.doc_id, t.postal_code, COUNT(DISTINCT l.insee) AS candidates,
         COUNT(DISTINCT CASE WHEN t.name <> '' AND (t.name = l.one OR t.name = l.other) THEN l.insee END) AS matches,
         MIN(CASE WHEN t.name <> '' AND (t.name = l.one OR t.name = l.other) THEN l.insee END) AS insee
  FROM towns t LEFT JOIN lines l ON t.postal_code = l.p GROUP BY 1, 2, 3) m
"""

SIMILAR_TOWNS_ROUNDED_SQL = f"""
WITH schools_per_code AS (SELECT {R.pad('code_postal')} AS p, COUNT(*) AS n FROM schools GROUP BY 1),
places AS (SELECT code_postal, CAST(average_cost AS DOUBLE) AS a, CAST(safety_rate AS DOUBLE) AS r, COALESCE(n, 0)::DOUBLE AS s
           FROM {_PLACES} f LEFT JOIN schools_per_code ON code_postal = p
           WHERE average_cost IS NOT NULL AND safety_rate IS NOT NULL),
spread AS (SELECT avg(a) AS ma, stddev_pop(a) AS sa, avg(r) AS mr, stddev_pop(r) AS sr, avg(s) AS ms, stddev_pop(s) AS ss FROM places),
points AS (SELECT code_postal, (a - ma) / sa AS a, (r - mr) / sr AS r, (s - ms) / ss AS s FROM places, spread),
pairs AS (SELECT p.code_postal, q.code_postal AS similar_postal, sqrt((p.a - q.a) ** 2 + (p.r - q.r) ** 2 + (p.s - q.s) ** 2) AS distance
          FROM points p, points q WHERE p.code_postal <> q.code_postal)
SELECT code_postal, CAST(position AS INTEGER) AS position, similar_postal, round(distance, 6) AS distance FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY code_postal ORDER BY round(distance, 9), similar_postal) AS position FROM pairs) x
WHERE position <= 5
"""

NEAREST_SCHOOLS_ROUNDED_SQL = f"""
WITH places AS (SELECT code_postal, radians(CAST(latitude AS DOUBLE)) AS f, radians(CAST(longitude AS DOUBLE)) AS l
                FROM {_PLACES} p WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
sites AS (SELECT type_etablissement, p.code_postal AS nearest_postal, f, l, COUNT(*) AS schools
          FROM schools s JOIN places p ON {R.pad('s.code_postal')} = p.code_postal
          WHERE type_etablissement IN ('Ecole', 'Collège', 'Lycée') AND etat IS DISTINCT FROM 'FERME' GROUP BY ALL),
pairs AS (SELECT a.code_postal, type_etablissement, nearest_postal, schools, a.code_postal <> nearest_postal AS other,
                 2 * 6371 * asin(sqrt(least(1, sin((b.f - a.f) / 2) ** 2 + cos(a.f) * cos(b.f) * sin((b.l - a.l) / 2) ** 2))) AS km
          FROM places a, sites b)
SELECT code_postal, type_etablissement, nearest_postal, round(km, 6) AS distance_km, schools FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY code_postal, type_etablissement ORDER BY round(km, 3), other, nearest_postal) AS k FROM pairs) x
WHERE k = 1
"""
