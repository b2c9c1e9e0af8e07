"""The command line runs reports by name and stores them when asked."""

from orderlens.__main__ import REPORTS, main


def test_report_to_parquet(spark, data_dir, tmp_path):
    assert "delays_by_customer_state" in REPORTS and "check_suite" in REPORTS
    out = str(tmp_path / "report")
    assert main(["report", "on_time_delivery_rate", str(data_dir / "sf0.001"), "--out", out]) == 0
    row = spark.read.parquet(out).first()
    assert row.delivered_orders > 0 and 0 <= row.on_time_rate <= 1
