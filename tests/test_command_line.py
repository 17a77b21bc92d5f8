"""The command line runs the ingest job once and prints the serving figures."""

import os

from meteoflux.__main__ import main
from meteoflux.streaming.store import open_store


def test_ingest_once_then_serve(spark, small, scratch, capsys):
    root = os.path.join(scratch, "store")
    main(["ingest", "--root", root, "--files", os.path.join(small, "weather_messages.parquet"),
          "--reading-log", os.path.join(small, "reading_log.parquet"),
          "--alert-log", os.path.join(small, "alert_log.parquet"), "--once"])
    store = open_store(spark, root)
    assert len(store.commits()) == 2           # the seed and one batch
    assert store.serving_figures().first()["total_readings"] > 0
    main(["serve", "--tables", small])
    assert "total_readings" in capsys.readouterr().out
