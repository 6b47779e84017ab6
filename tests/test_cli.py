"""The command-line entry points run the jobs with locations given as parameters."""

from __future__ import annotations

import glob

from rowsmith.cli import main


def test_label_export_and_report(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    assert main(["label-export", "--table", f"{tables}/name_tallies.parquet", "--out", f"{scratch}/out"]) == 0
    assert glob.glob(f"{scratch}/out/outbound-*.csv")
    lines = spark.read.text(f"{scratch}/out/outbound-*.csv").count()
    assert lines == spark.read.parquet(f"{tables}/name_tallies.parquet").count()
    assert main(["report", "category_player_counts", "--tables", tables, "--out", f"{scratch}/report"]) == 0
    assert spark.read.parquet(f"{scratch}/report").count() > 0


def test_four_join_export_writes_four_files(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    main(["four-join-export", "--rate-card", f"{tables}/payment_categories.parquet", "--players", f"{tables}/players.parquet",
          "--out", f"{scratch}/joins"])
    for prefix in ("InnerJoin_", "LeftJoin_", "RightJoin_", "OuterJoin_"):
        assert len(glob.glob(f"{scratch}/joins/{prefix}-00000-of-00001.csv")) == 1
