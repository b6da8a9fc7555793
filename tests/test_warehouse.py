"""The snapshot warehouse: readers see only finished snapshots."""

import os

from kpiwatch.sources.warehouse import Warehouse


def test_unfinished_snapshot_is_skipped(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    wh.replace("t", spark.range(3))
    # A write that died midway: its folder exists without _SUCCESS.
    os.makedirs(f"{scratch}/wh/t/snapshot=000002")
    assert wh.read("t").count() == 3
    path = wh.replace("t", spark.range(5))
    assert path.endswith("snapshot=000003")
    assert wh.read("t").count() == 5
    wh.append("t", spark.range(2))
    assert wh.read("t").count() == 7


def test_missing_table(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    assert not wh.exists("nothing")
    assert wh.read_or_empty("nothing", "id long").count() == 0


def test_extract_missing_a_column_is_refused(spark, scratch):
    import pytest

    from kpiwatch.sources.tables import read_table

    # A made-up region extract that lost its country column.
    spark.createDataFrame([(1, "North")], "region_id long, region_name string").write.parquet(
        f"{scratch}/dim_regions.parquet")
    with pytest.raises(ValueError, match="country"):
        read_table(spark, scratch, "dim_regions")
    with pytest.raises(ValueError, match="country"):  # not only the first time
        read_table(spark, scratch, "dim_regions")
