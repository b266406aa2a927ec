"""The price model beats a per-department median on held-out sale lines."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from habitat.plans import estimate
from habitat.sources.tables import read_table


def test_estimates_beat_department_median_on_held_out_lines(spark):
    mutations = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "mutations")
    train, test = mutations.randomSplit([0.8, 0.2], seed=5)
    model = estimate.fit_price_model(train)
    scored = estimate.estimate_prices(model, test).where(
        F.col("estimated_price").isNotNull() & (F.col("valeur_fonciere") > 0)
    )
    medians = (
        estimate.training_lines(estimate.sale_features(train))
        .groupBy("dept_code")
        .agg(F.percentile_approx("price", 0.5).alias("median"))
    )
    compared = scored.join(medians, "dept_code", "left").select(
        F.abs(F.log(F.col("estimated_price") / F.col("valeur_fonciere"))).alias("model_err"),
        F.abs(F.log(F.coalesce("median", F.lit(1)) / F.col("valeur_fonciere"))).alias("base_err"),
    )
    errors = compared.agg(F.percentile_approx("model_err", 0.5), F.percentile_approx("base_err", 0.5)).first()
    assert errors[0] < errors[1]
    every = estimate.sale_price_estimate(mutations)
    assert every.count() == mutations.count()


def test_no_line_is_estimated_from_its_own_transfer(spark):
    mutations = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "mutations")
    # Made-up sale, far dearer than any other of its kind and listed many times.
    outlier = mutations.where("type_local = 'Maison'").limit(1).withColumn("valeur_fonciere", F.lit("900000000000,00"))
    repeated = outlier.crossJoin(spark.range(3000)).drop("id")
    found = estimate.sale_price_estimate(mutations.unionByName(repeated)).where("valeur_fonciere = 900000000000")
    assert found.count() == 3000
    assert found.where("estimated_price > 100000000").isEmpty()


def test_a_table_without_readable_prices_has_no_estimates(spark):
    mutations = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "mutations")
    unpriced = mutations.limit(20).withColumn("valeur_fonciere", F.lit(None).cast("string"))
    found = estimate.sale_price_estimate(unpriced)
    assert found.count() == 20
    assert found.where("estimated_price IS NOT NULL").isEmpty()
    assert estimate.sale_price_estimate(mutations.limit(0)).isEmpty()
