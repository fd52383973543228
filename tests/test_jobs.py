"""Job semantics: upserts, history appends, quarantine routing, run summary, stable dimension rows."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from rentscope.operators import reports
from rentscope.plans import quality
from rentscope.plans.delivery import Delivery
from rentscope.sources.tables import read_raw


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_history_appends_only_new_versions(spark, data_root, tmp_path):
    raw = read_raw(spark, f"{data_root}/odd", "listings")
    path = str(tmp_path / "versions")
    latest = raw.agg(F.max("last_scraped")).first()[0]
    quality.record_listing_history(spark, raw.where(F.col("last_scraped") < latest), path)
    first_files = set(p.name for p in (tmp_path / "versions").glob("*.parquet"))
    full = quality.record_listing_history(spark, raw, path)
    n_versions = spark.read.parquet(path).count()
    again = quality.record_listing_history(spark, raw, path)
    assert spark.read.parquet(path).count() == n_versions
    assert first_files <= set(p.name for p in (tmp_path / "versions").glob("*.parquet"))
    assert rows(again) == rows(full)
    current = full.where("is_current").count()
    assert current == raw.select("id").distinct().count()


def test_run_summary_formats_and_rounds(spark, data_root):
    enriched = Delivery(spark, f"{data_root}/sf0.01").enriched
    at = dt.datetime(2026, 7, 1, 6, 30)
    row = reports.etl_run_summary(enriched, F.lit(at)).first()
    pdf = enriched.select("price", "occupancy_rate", "investment_score").toPandas()
    assert row["run_at"] == at
    assert row["total_listings"] == len(pdf)
    assert row["avg_price"] == "R" + f"{np.rint(pdf.price.mean()):,.0f}"
    assert row["avg_occupancy"] == np.rint(pdf.occupancy_rate.mean() * 10) / 10
    top = reports.top_neighbourhoods(enriched, 1).first()["neighbourhood_cleansed"]
    assert row["top_neighbourhood"] == top
