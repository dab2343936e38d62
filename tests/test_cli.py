"""End-to-end CLI tests, from the initial warehouse build through incremental updates."""

import pyarrow.parquet as pq

from tests.support import make_arrow_table, make_feed_records, make_order
from tiffin.cli import main
from tiffin.named_queries import get_named_queries
from tiffin.schemas import ORDER_FEED


def test_generates_builds_validates_and_updates_warehouse(spark, tmp_path, capsys):
    csv_dir = str(tmp_path / "csv")
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    as_of_args = ["--as-of", "2025-01-01"]
    assert main(["generate", "--out", csv_dir, *as_of_args]) == 0
    assert main(["build", "--csv", csv_dir, *warehouse_args, *as_of_args]) == 0
    assert main(["test", *warehouse_args]) == 0
    assert "fct_delivery" in capsys.readouterr().out
    assert [
        spark.table(f"gold.dim_{role}").count()
        for role in ("customer", "rider", "restaurant")
    ] == [300, 50, 200]
    initial_count = spark.table("gold.fct_delivery").count()
    assert 1400 < initial_count < spark.table("bronze.bronze_orders").count() == 1500

    for name in ("load", "feed"):
        (tmp_path / name).mkdir()
        pq.write_table(
            make_arrow_table(ORDER_FEED, make_feed_records([make_order(name)])),
            tmp_path / name / "orders.parquet",
        )
    main(["refresh", "--incremental", *warehouse_args, *as_of_args])
    main(
        [
            "apply",
            "--load-id",
            "first",
            "--orders",
            str(tmp_path / "load"),
            *warehouse_args,
            *as_of_args,
        ]
    )
    main(
        [
            "stream",
            "star_schema",
            "--source",
            str(tmp_path / "feed"),
            *warehouse_args,
            *as_of_args,
        ]
    )
    assert spark.table("gold.fct_delivery").count() == initial_count + 2
    main(["compact", *warehouse_args])
    main(["show", "gold.dim_rider", *warehouse_args])
    assert (
        "rider_tier" in capsys.readouterr().out
        and spark.table("gold.fct_delivery").count() == initial_count + 2
    )
    # Validation fails because the two new orders reference IDs that are missing from the master tables.
    assert main(["test", *warehouse_args]) == 1


def test_named_queries_can_be_listed_and_run(spark, data_root, tmp_path, capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        get_named_queries()
    )
    main(
        [
            "query",
            "peak_hour_analysis",
            "--data",
            str(data_root / "sf0.001"),
            "--out",
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 6
