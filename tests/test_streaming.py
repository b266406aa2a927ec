"""Streams resume after a stop without double counting and end equal to the batch jobs."""

from __future__ import annotations

import os

from compare import normalize_rows

from habitat.plans import metrics, quality
from habitat.plans.market import monthly_sales_by_department
from habitat.sources.tables import read_table
from habitat.streaming import sales as streams


def split_sales(spark, folder, target):
    """Write the sale lines as eight files: the first four arrive before a stop, the rest after."""
    lines = read_table(spark, folder, "mutations").repartition(8)
    lines.write.parquet(f"{target}/all")
    files = sorted(f for f in os.listdir(f"{target}/all") if f.endswith(".parquet"))
    os.makedirs(f"{target}/incoming")
    return [f"{target}/all/{f}" for f in files], f"{target}/incoming"


def arrive(paths, incoming):
    for path in paths:
        os.link(path, os.path.join(incoming, os.path.basename(path)))


def test_price_stream_resumes_without_double_counting(spark, small_folder, scratch):
    files, incoming = split_sales(spark, small_folder, scratch)
    arrive(files[:4], incoming)
    streams.streaming_price_by_postal(spark, incoming, f"{scratch}/ck", f"{scratch}/out", files_per_batch=1)
    arrive(files[4:], incoming)
    result = streams.streaming_price_by_postal(spark, incoming, f"{scratch}/ck", f"{scratch}/out", files_per_batch=1)
    again = streams.streaming_price_by_postal(spark, incoming, f"{scratch}/ck", f"{scratch}/out", files_per_batch=1)
    expected = metrics.avg_price_by_postal(read_table(spark, small_folder, "mutations"))
    assert normalize_rows(result.collect()) == normalize_rows(expected.collect())
    assert normalize_rows(again.collect()) == normalize_rows(expected.collect())


def test_monthly_stream_counts_late_lines(spark, small_folder, scratch):
    files, incoming = split_sales(spark, small_folder, scratch)
    arrive(files[:3], incoming)
    streams.streaming_monthly_sales(spark, incoming, f"{scratch}/ck", f"{scratch}/out", files_per_batch=2)
    arrive(files[3:], incoming)
    result = streams.streaming_monthly_sales(spark, incoming, f"{scratch}/ck", f"{scratch}/out", files_per_batch=2)
    expected = monthly_sales_by_department(read_table(spark, small_folder, "mutations"))
    assert normalize_rows(result.collect()) == normalize_rows(expected.collect())


def test_quarantine_stream_neither_loses_nor_repeats(spark, small_folder, scratch):
    files, incoming = split_sales(spark, small_folder, scratch)
    communes = read_table(spark, small_folder, "communes")
    arrive(files[:5], incoming)
    streams.streaming_sale_quarantine(spark, incoming, communes, f"{scratch}/ck", f"{scratch}/out", files_per_batch=2)
    arrive(files[5:], incoming)
    result = streams.streaming_sale_quarantine(
        spark, incoming, communes, f"{scratch}/ck", f"{scratch}/out", files_per_batch=2
    )
    mutations = read_table(spark, small_folder, "mutations")
    expected = quality.quarantine_bad_sales(mutations, communes)
    assert normalize_rows(result.collect()) == normalize_rows(expected.collect())
    curated = spark.read.parquet(f"{scratch}/out/curated")
    assert curated.count() + result.count() == mutations.count()
    assert curated.select("id").distinct().count() == curated.count()
