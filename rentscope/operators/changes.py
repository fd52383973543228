"""Reporting figures kept current from changed listings alone.

Figures are kept as counts and exact decimal sums per view and group. A change
takes the listing's old figures away and adds its new ones; decimals make the
two cancel exactly, so the sums equal those of a full rebuild after any number
of loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope import rules as R
from rentscope.functions import price_segment
from rentscope.sources.store import Load, TableStore

MEASURES = {"avg_price": "price", "avg_occupancy": "occupancy_rate", "avg_revenue": "estimated_monthly_revenue",
            "avg_score": "investment_score"}
KEYS = ["view_name", "group_name"]
COUNTS = ["total_listings", "high_potential"]
EXACT = "decimal(28,12)"


def listing_figures(listings: DataFrame) -> DataFrame:
    """What the views need of enriched listings: id, neighbourhood and measures."""
    return listings.select("id", "neighbourhood_cleansed", *MEASURES.values())


def group_sums(figures: DataFrame, negative: bool = False) -> DataFrame:
    """Counts and sums of ``figures`` per view and group, or what takes them away again."""
    groups = {"market_summary": F.lit("all"), "price_segments": price_segment("price"),
              "neighborhood_performance": F.col("neighbourhood_cleansed")}
    placed = figures.select("*", F.inline(F.array(*[
        F.struct(F.lit(view).alias("view_name"), group.alias("group_name")) for view, group in groups.items()]))).where(F.col("group_name").isNotNull())
    high = F.count_if(F.col("investment_score") >= R.HIGH_POTENTIAL_SCORE)
    sums = {"total_listings": F.count(F.lit(1)), "high_potential": high,
            **{m: F.sum(F.col(m).cast(EXACT)) for m in MEASURES.values()}}
    # Negation keeps all decimals, which a product would round.
    return placed.groupBy(*KEYS).agg(*[(F.negate(s) if negative else s).alias(name) for name, s in sums.items()])


def load_changes(store: TableStore, changed: DataFrame, removed: DataFrame, label: str) -> Load:
    """Bring the stored figures up to date from ``changed`` (new and changed listings) and ``removed`` (id).

    Repeating a load changes nothing: its listings then replace themselves, and its removed ids are
    gone already. Only stored figures of the listings concerned are read again.
    """
    new = listing_figures(changed)
    last = store.latest()
    if last is None:
        listings = store.write("figures", new)
        return store.record({"figures": listings, "sums": store.write("sums", group_sums(store.read(listings)))}, label)
    stored = store.table("figures", last)
    concerned = new.select("id").union(removed.select("id")).distinct()
    old = stored.join(concerned, "id", "left_semi")
    parts = store.table("sums", last).unionByName(group_sums(old, negative=True)).unionByName(group_sums(new))
    sums = parts.groupBy(*KEYS).agg(*[F.sum(c).cast(t).alias(c) for c, t in parts.dtypes if c not in KEYS])
    return store.record({
        "sums": store.write("sums", sums.where(F.col("total_listings") > 0)),
        "figures": store.write("figures", stored.join(concerned, "id", "left_anti").unionByName(new)),
    }, label)


def view_figures(store: TableStore, load: Load | None = None) -> DataFrame:
    """Listings, means and high-potential listings per view and group after ``load``."""
    means = [(F.col(measure).cast("double") / F.col("total_listings")).alias(name) for name, measure in MEASURES.items()]
    return store.table("sums", load).select(*KEYS, "total_listings", *means, "high_potential")
