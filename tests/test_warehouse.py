"""Warehouse loads: stable ids across loads, views equal reports, constraint checks."""

from rentscope.operators import warehouse
from rentscope.plans.delivery import Delivery


def test_dim_date_covers_the_span_with_iso_weeks_and_full_names(spark, data_root):
    d = Delivery(spark, f"{data_root}/sf0.01")
    rows = warehouse.dim_date(d.calendar, d.reference("holidays")).orderBy("date_id").collect()
    assert (rows[-1]["date_id"] - rows[0]["date_id"]).days + 1 == len(rows)
    jan1 = [r for r in rows if r["date_id"].isoformat() == "2027-01-01"][0]
    assert jan1["week"] == 53 and jan1["day_name"] == "Friday" and jan1["month_name"] == "January"
    assert jan1["is_holiday"] is True and jan1["is_weekend"] is False
