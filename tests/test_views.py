"""Plain views of the logs: filters, labels, unions and the work folders."""

from __future__ import annotations

from promolens.operators import cleaning
from promolens.session import checkpoint_root, work_folder
from tests import fixture_data as fx


def test_filter_reports_matches_exactly(spark):
    clean = cleaning.clean_sales_log(fx.sales_raw(spark))
    assert {r["seq"] for r in cleaning.filter_reports(clean, outlet="North", unit="dus").collect()} == {1, 2}
    assert cleaning.filter_reports(clean, outlet="north").count() == 0
    assert cleaning.filter_reports(clean, unit="botol").count() == 4


def test_relabel_by_mapping_and_position(spark):
    df = fx.baselines(spark)
    assert cleaning.relabel(df, {"outlet": "Nama Toko"}).columns == ["Nama Toko", "history_avg", "growth"]
    assert cleaning.relabel(df, ["a", "b", "c"]).columns == ["a", "b", "c"]


def test_union_reports_fills_missing_columns(spark):
    log = fx.sales_raw(spark).where("seq = 1")
    new = fx.sales_raw(spark).where("seq = 2").drop("liters_sold")
    rows = {r["seq"]: r["liters_sold"] for r in cleaning.union_reports(log, new).collect()}
    assert rows == {1: "12", 2: None}


def test_raw_view_shows_missing_text_as_empty(spark):
    row = cleaning.raw_log_view(fx.sales_raw(spark)).where("seq = 7").first()
    assert (row["date"], row["outlet"], row["unit"], row["quantity"], row["liters_sold"]) == ("", "", "", "", "")


def test_work_folders_are_new_and_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark).replace("file:", "")
    a, b = work_folder(spark, "job"), work_folder(spark, "job")
    assert a != b and a.startswith(root.rstrip("/")) and b.startswith(root.rstrip("/"))
