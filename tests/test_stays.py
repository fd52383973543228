"""Unbookable gaps against a plain loop over each listing's nights."""

import datetime as dt
from collections import defaultdict

from rentscope.operators.stays import unbookable_gaps
from rentscope.plans import competition
from rentscope.plans.delivery import Delivery


def plain_gaps(rows):
    nights, last = defaultdict(dict), {}
    for listing, date, available, minimum, price in rows:
        last[listing] = max(date, last.get(listing, date))
        if available == "t":
            nights[listing].setdefault(date, []).append((minimum, price))
    day = dt.timedelta(1)
    for listing, open_rows in nights.items():
        for start in open_rows:
            if start - day in open_rows:
                continue
            gap = [start]
            while gap[-1] + day in open_rows:
                gap.append(gap[-1] + day)
            minimums = [min((m for m, _ in open_rows[d] if m is not None), default=1) for d in gap]
            value = sum(min((p for _, p in open_rows[d] if p is not None), default=0) for d in gap)
            if gap[-1] < last[listing] and all(m > len(gap) - i for i, m in enumerate(minimums)):
                yield listing, gap[0], gap[-1], len(gap), min(minimums), value


def test_gaps_equal_a_plain_loop(spark, data_root):
    data = f"{data_root}/odd"
    calendar = Delivery(spark, data).calendar.where("date is not null")
    rows = calendar.select("listing_id", "date", "available", "minimum_nights", "price").collect()
    got = {tuple(row) for row in competition.unbookable_gaps(spark, data).collect()}
    assert got == set(plain_gaps(rows)) and any(row[0] == 999983 for row in rows)


def test_invented_calendar(spark):
    def nights(listing, kinds, minimum, price=10.0):
        start = dt.date(2026, 2, 26)
        return [(listing, start + dt.timedelta(i), kind == "o", minimum, price) for i, kind in enumerate(kinds) if kind != " "]

    rows = (nights(1, "xooxooox", 3) + nights(2, "ox", None) + nights(3, "xoo", 9) + nights(4, "oo oox", 3, None)
            + nights(5, "oox", 3) * 2 + nights(5, "xxx", 1) + [(6, None, True, 9, 1.0)])
    found = unbookable_gaps(spark.createDataFrame(
        rows, "listing_id long, date date, is_available boolean, minimum_nights long, price double")).collect()
    day = dt.date(2026, 2, 26)
    assert {(r.listing_id, (r.gap_start - day).days, r.nights, r.open_value) for r in found} == {
        (1, 1, 2, 20.0), (4, 0, 2, 0.0), (4, 3, 2, 0.0), (5, 0, 2, 20.0)}
