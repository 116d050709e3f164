"""The command-line runner."""

from ridewatch.__main__ import available, main


def test_lists_every_query(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "daily_city_metrics:" in out and "stream_daily_metrics [state_horizon]:" in out
    assert len(available()) == 87


def test_runs_a_query_to_parquet(spark, data_root, scratch_dir):
    out = f"{scratch_dir}/metrics"
    assert main(["daily_city_metrics", str(data_root / "sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_passes_parameters(spark, data_root, scratch_dir, capsys):
    out = f"{scratch_dir}/top"
    assert main(["top_drivers_by_alerts", str(data_root / "sf0.01"), "--param", "k=5", "--output", out]) == 0
    assert spark.read.parquet(out).count() == 5
    main(["--list"])
    assert "top_drivers_by_alerts [k]:" in capsys.readouterr().out


def test_explains_a_plan(data_root, capsys):
    assert main(["daily_city_metrics", str(data_root / "sf0.001"), "--explain"]) == 0
    assert "Physical Plan" in capsys.readouterr().out
