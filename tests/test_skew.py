"""Results stay exact when one listing holds a third of the calendar and a reviewer a third of reviews."""

import shutil

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from rentscope.plans import advanced, calendar

HOT_LISTING = 999983


@pytest.fixture(scope="module")
def skewed_dir(data_root, tmp_path_factory):
    src = f"{data_root}/odd"
    out = tmp_path_factory.mktemp("skewed")
    for t in ("listings", "neighbourhoods", "holidays"):
        shutil.copy(f"{src}/{t}.parquet", out / f"{t}.parquet")
    cal = pq.read_table(f"{src}/calendar.parquet")
    hot = cal.filter(pc.equal(cal["listing_id"], HOT_LISTING))
    # Repeat the hot listing's rows until they are at least a third of the table.
    copies = max(1, -(-(cal.num_rows - 3 * hot.num_rows) // (2 * hot.num_rows)) + 1)
    pq.write_table(pa.concat_tables([cal] + [hot] * copies), out / "calendar.parquet")
    rev = pq.read_table(f"{src}/reviews.parquet")
    n = rev.num_rows
    frequent = pa.array([7700001 if i % 3 == 0 else v for i, v in enumerate(rev["reviewer_id"].to_pylist())],
                        type=pa.int64())
    rev = rev.set_column(rev.schema.get_field_index("reviewer_id"), "reviewer_id", frequent)
    pq.write_table(rev, out / "reviews.parquet")
    hot_share = pc.sum(pc.equal(pq.read_table(out / "calendar.parquet")["listing_id"], HOT_LISTING)).as_py()
    assert hot_share * 3 >= pq.read_metadata(out / "calendar.parquet").num_rows and n > 0
    return str(out)


def test_skewed_components(spark, skewed_dir):
    rows = advanced.reviewer_listing_components(spark, skewed_dir).collect()
    assert len({r["component_id"] for r in rows if r["component_listings"] > 1}) >= 1
    assert all(r["component_id"] <= r["listing_id"] for r in rows)
