"""CSV export round trip, raw CSV source, landing and the batch job's outputs."""
from rentscope.plans.delivery import Delivery
from rentscope.sources.sinks import export_csv, read_csv_export, to_csv_frame
from rentscope.sources.tables import read_raw


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_csv_export_is_lossless(spark, data_root, tmp_path):
    enriched = Delivery(spark, f"{data_root}/odd").enriched
    schema = export_csv(enriched, str(tmp_path / "csv"))
    back = read_csv_export(spark, str(tmp_path / "csv"), schema)
    assert back.columns == enriched.columns
    assert rows(back) == rows(to_csv_frame(enriched))


def test_awkward_text_survives_csv(spark, tmp_path):
    # Invented text values for the test: quotes, commas, newlines, spaces, emoji, empty and NULL.
    values = [(1, ' lead and trail ', 'say "hi", ok'), (2, "multi\nline\r\ntext", "🌊✨ café"),
              (3, "", None), (4, None, "  ")]
    df = spark.createDataFrame(values, "id bigint, a string, b string")
    schema = export_csv(df, str(tmp_path / "csv"))
    assert rows(read_csv_export(spark, str(tmp_path / "csv"), schema)) == rows(df)


def test_missing_required_column_fails(spark, tmp_path):
    spark.createDataFrame([(1, "t")], "listing_id bigint, available string").write.parquet(
        str(tmp_path / "reviews.parquet"))
    try:
        read_raw(spark, str(tmp_path), "reviews")
    except ValueError as e:
        assert "date" in str(e)
    else:
        raise AssertionError("missing column accepted")
