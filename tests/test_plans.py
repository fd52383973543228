"""Physical plans: no Python evaluation, pruned scans, map-side combining on hot keys."""

import pytest

from rentscope.plans import calendar, core, market


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", [ market.host_portfolio,
                                calendar.seasonality, calendar.neighbourhood_monthly_occupancy,
                                core.investment_scores])
def test_no_python_evaluation(spark, data_root, fn):
    text = plan(fn(spark, f"{data_root}/sf0.001"))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_occupancy_reads_two_calendar_columns_and_combines_map_side(spark, data_root):
    df = core.listing_occupancy(spark, f"{data_root}/sf0.001")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<listing_id:bigint,available:string>" in text
    assert text.count("HashAggregate") >= 2


def test_top_k_per_group_limits_before_the_shuffle(spark, data_root):
    df = market.top_investments_by_neighbourhood(spark, f"{data_root}/sf0.001")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in text


def test_listing_reports_read_only_the_columns_they_use(spark, data_root):
    df = calendar.neighbourhood_monthly_occupancy(spark, f"{data_root}/sf0.001")
    df.write.format("noop").mode("overwrite").save()
    text = df._jdf.queryExecution().executedPlan().toString()
    schemas = [s for s in text.split("ReadSchema: ")[1:]]
    assert not any("description" in s for s in schemas)
    assert any(s.startswith("struct<listing_id:bigint,date:string,available:string,price:string>") for s in schemas)
