"""Structured Streaming jobs over arriving sale lines.

Sale lines arrive as files in a folder (or any path glob). Each job keeps
its progress and aggregation state in a checkpoint location, so a stopped
job resumes from the last committed batch: the file source never re-reads
a committed file and the state store holds exact partial sums, so no line
is counted twice or missed. Aggregates carry no watermark on purpose: late
registrations may concern any past month and must still be counted; state
stays bounded because it holds one row per postal code or per department
and month, not per line.

Results are published by ``foreachBatch`` as a complete snapshot keyed by
batch id, so replaying a batch after a failure rewrites the same files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from habitat.functions.cleaning import PRICE_TYPE, half_up_mean, strict_date
from habitat.plans.curated import curated_sales
from habitat.plans.market import MONTHLY_SALES_BY_DEPARTMENT_SQL
from habitat.plans.metrics import AVG_PRICE_BY_POSTAL_SQL, sale_prices
from habitat.plans.quality import QUARANTINE_BAD_SALES_SQL, QUARANTINE_COLUMNS, validated_sales
from habitat.sources.tables import SALE_COLUMNS

SALE_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in SALE_COLUMNS])


def sale_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream of raw sale lines from the files under ``source`` (a folder or a glob)."""
    reader = spark.readStream.schema(SALE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _run(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Start the query; with ``available_now`` process every file present and wait until done."""
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def _snapshot_writer(output: str, finish):
    def publish(batch: DataFrame, batch_id: int) -> None:
        finish(batch).write.mode("overwrite").parquet(output)

    return publish


def streaming_price_by_postal(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    output: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> DataFrame | StreamingQuery:
    """Keep the mean price and line count per postal code current as sale lines arrive.

    With ``available_now`` the job processes every file present, stops, and
    returns the published table; otherwise it keeps running and returns the
    running query.
    """
    totals = sale_prices(sale_stream(spark, source, files_per_batch)).groupBy("postal_code").agg(
        F.sum("price").alias("total"), F.count("price").alias("priced"), F.count(F.lit(1)).alias("sales")
    )

    def finish(batch: DataFrame) -> DataFrame:
        mean = half_up_mean(F.col("total"), F.col("priced"), PRICE_TYPE, 2)
        return batch.select("postal_code", mean.alias("average_cost"), "sales")

    writer = totals.writeStream.outputMode("complete").foreachBatch(_snapshot_writer(output, finish))
    query = _run(writer, checkpoint, available_now)
    return spark.read.parquet(output) if available_now else query


def streaming_monthly_sales(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    output: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> DataFrame | StreamingQuery:
    """Sale lines and mean price per department and month, updated by late lines of any month."""
    lines = sale_prices(sale_stream(spark, source, files_per_batch)).withColumn("sale_date", strict_date("date_mutation"))
    totals = (
        lines.where(F.col("sale_date").isNotNull())
        .groupBy("dept_code", F.trunc("sale_date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("sales"), F.sum("price").alias("total"), F.count("price").alias("priced"))
    )

    def finish(batch: DataFrame) -> DataFrame:
        mean = half_up_mean(F.col("total"), F.col("priced"), PRICE_TYPE, 2)
        return batch.select("dept_code", "month", "sales", mean.alias("avg_valeur_fonciere"))

    writer = totals.writeStream.outputMode("complete").foreachBatch(_snapshot_writer(output, finish))
    query = _run(writer, checkpoint, available_now)
    return spark.read.parquet(output) if available_now else query


def streaming_sale_quarantine(
    spark: SparkSession,
    source: str,
    communes: DataFrame,
    checkpoint: str,
    output: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> DataFrame | StreamingQuery:
    """Route each arriving sale line to the quarantine (with reasons) or onward as a curated row.

    Each micro-batch writes both outputs under its batch id with overwrite,
    so a replayed batch replaces its own files and nothing is duplicated.
    Curated rows get ids unique across batches (batch id in the high bits).
    """
    checked = validated_sales(sale_stream(spark, source, files_per_batch), communes)

    def route(batch: DataFrame, batch_id: int) -> None:
        batch.where(F.size("reasons") > 0).select(*QUARANTINE_COLUMNS, "reasons").write.mode("overwrite").parquet(
            f"{output}/quarantine/batch={batch_id}"
        )
        passing = curated_sales(batch.where(F.size("reasons") == 0).select(*SALE_COLUMNS))
        passing.withColumn("id", F.col("id") + F.lit(batch_id).cast("long") * (1 << 40)).write.mode(
            "overwrite"
        ).parquet(f"{output}/curated/batch={batch_id}")

    writer = checked.writeStream.outputMode("append").foreachBatch(route)
    query = _run(writer, checkpoint, available_now)
    if not available_now:
        return query
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{output}/quarantine").select(*QUARANTINE_COLUMNS, "reasons")


QUARANTINE_SCHEMA = (
    "date_mutation string, valeur_fonciere string, code_postal string, commune string, "
    "code_departement string, code_commune string, reasons array<string>"
)


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Once the whole table has arrived, each stream equals its batch counterpart.

STREAMING_PRICE_BY_POSTAL_SQL = AVG_PRICE_BY_POSTAL_SQL
STREAMING_MONTHLY_SALES_SQL = MONTHLY_SALES_BY_DEPARTMENT_SQL
STREAMING_SALE_QUARANTINE_SQL = QUARANTINE_BAD_SALES_SQL
