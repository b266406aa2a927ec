"""Sale price estimates learned from property type, surfaces, rooms and location.

A Spark ML pipeline fits a regularized linear model of the log price on the
property type, the kind of transfer, the department (one-hot), the log built
and land surfaces and the number of rooms. Fitting runs as distributed
aggregations over the sale lines; scoring is a per-row expression, so both
scale with the cluster. Reported estimates come from a model that has not seen
the line: two models are fitted on half of the transfers each.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from habitat.functions.cleaning import PRICE_TYPE, number_text, whole_number
from habitat.plans.metrics import sale_prices


def sale_features(mutations: DataFrame) -> DataFrame:
    """Sale lines with model inputs; ``usable`` marks lines whose features are all readable."""
    lines = sale_prices(mutations).select(
        "date_mutation",
        "postal_code",
        "dept_code",
        "nature_mutation",
        "type_local",
        "price",
        number_text("surface_reelle_bati", trim=True).alias("built"),
        number_text("surface_terrain", trim=True).alias("land"),
        whole_number("nombre_pieces_principales").alias("rooms"),
    )
    filled = lines.select(
        "*",
        F.log1p(F.coalesce(F.col("built"), F.lit(0.0))).alias("log_built"),
        F.log1p(F.coalesce(F.col("land"), F.lit(0.0))).alias("log_land"),
        F.coalesce(F.col("rooms"), F.lit(0)).cast("double").alias("room_count"),
        F.coalesce(F.col("type_local"), F.lit("land")).alias("type_key"),
    )
    usable = (F.col("built").isNotNull() | F.col("land").isNotNull()) & (
        (F.coalesce("built", F.lit(0.0)) > 0) | (F.coalesce("land", F.lit(0.0)) > 0)
    )
    return filled.withColumn("usable", usable).fillna("unknown", subset=["nature_mutation", "dept_code"])


def price_pipeline() -> Pipeline:
    """Indexing, one-hot encoding, feature assembly and a ridge regression of the log price."""
    indexer = StringIndexer(
        inputCols=["type_key", "nature_mutation", "dept_code"],
        outputCols=["type_index", "nature_index", "dept_index"],
        handleInvalid="keep",
    )
    encoder = OneHotEncoder(
        inputCols=indexer.getOutputCols(),
        outputCols=["type_vec", "nature_vec", "dept_vec"],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(
        inputCols=["type_vec", "nature_vec", "dept_vec", "log_built", "log_land", "room_count"],
        outputCol="features",
    )
    model = LinearRegression(featuresCol="features", labelCol="log_price", regParam=0.01, elasticNetParam=0.0)
    return Pipeline(stages=[indexer, encoder, assembler, model])


def training_lines(features: DataFrame) -> DataFrame:
    """Lines with readable surfaces and a positive price, labelled with the log price."""
    return features.where(F.col("usable") & (F.col("price") > 0)).withColumn(
        "log_price", F.log(F.col("price").cast("double"))
    )


def fit_price_model(mutations: DataFrame) -> PipelineModel:
    """Fit the price pipeline on the sale lines."""
    return price_pipeline().fit(training_lines(sale_features(mutations)))


def estimate_prices(model: PipelineModel, mutations: DataFrame) -> DataFrame:
    """Every sale line with its estimate; NULL where no surface is readable."""
    return _estimates(model.transform(sale_features(mutations)))


def _estimates(scored: DataFrame) -> DataFrame:
    estimate = F.when(F.col("usable"), F.exp("prediction")).cast(PRICE_TYPE)
    return scored.select(
        "date_mutation",
        "postal_code",
        "dept_code",
        "nature_mutation",
        "type_local",
        F.col("built").alias("surface_reelle_bati"),
        F.col("land").alias("surface_terrain"),
        "rooms",
        F.col("price").alias("valeur_fonciere"),
        estimate.alias("estimated_price"),
    )


def transfer_half() -> Column:
    """Half (0 or 1) of a line of ``sale_features``; lines of one transfer share a date, place and price, so a half."""
    return F.pmod(F.xxhash64("date_mutation", "postal_code", "price"), F.lit(2))


def sale_price_estimate(mutations: DataFrame) -> DataFrame:
    """Estimate the price of every sale line by a model fitted on the other half of the transfers.

    Estimates are NULL where no surface is readable, or where the other half
    has no line to learn from.
    """
    lines = sale_features(mutations).withColumn("half", transfer_half())
    halves = []
    for half in (0, 1):
        known, asked = training_lines(lines.where(F.col("half") != half)), lines.where(F.col("half") == half)
        if known.isEmpty():
            scored = asked.withColumn("prediction", F.lit(None).cast("double"))
        else:
            scored = price_pipeline().fit(known).transform(asked)
        halves.append(_estimates(scored))
    return halves[0].unionByName(halves[1])
