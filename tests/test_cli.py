"""End-to-end CLI tests, from creating empty books to running a report."""

import inspect

import pytest

from tests.support import collect_as_dict, run_sql
from tillbook import jobs
from tillbook.cli import main
from tillbook.sources.feeds_sql import ORDERS_CTE


@pytest.mark.parametrize("job", jobs.ALL)
def test_every_job_has_a_command_with_its_options(job, capsys):
    with pytest.raises(SystemExit):
        main([job.__name__.replace("_", "-"), "--help"])
    usage = capsys.readouterr().out
    for name in set(inspect.getfullargspec(job).kwonlyargs) - {"stamp", "on_version"}:
        assert f"--{name.replace('_', '-')}" in usage


def test_new_seller_workflow_end_to_end(spark, tmp_path, books_folder, capsys):
    def run_cli(*args):
        main([*args, "--books", books_folder, "--user", "ann"])
        return capsys.readouterr().out

    catalog_path = tmp_path / "catalog.csv"
    costs_path = tmp_path / "costs.csv"
    catalog_path.write_text(
        '"sku","vendor","title","description"\n"H-1","Acme","3" hook","steel"\n'
    )
    costs_path.write_bytes(b"SKU,cost\r\nH-1,1.00\r\nH-1,2.50\r\nH-2,9\r\n")
    expense_args = [
        "--source-name=shop",
        "--time=2024-06-01 09:00:00",
        "--type=Rent",
        "--description=June",
        "--value=-80",
    ]

    run_cli("create-books")
    run_cli("add-vendor", "Acme")
    run_cli("load-files", "catalog", str(catalog_path))
    run_cli("load-files", "cost", str(costs_path))
    assert "inserted" in run_cli("add-expense", *expense_args)
    assert "duplicate" in run_cli("add-expense", *expense_args)
    assert "unknown_sku" in run_cli("show-table", "rejects")

    main(
        [
            "sku-cost-history",
            books_folder,
            "--sku",
            "H-1",
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert collect_as_dict(
        spark.read.parquet(str(tmp_path / "out")), "sku", "cost"
    ) == {"H-1": 2.5}
    main(["sga-by-month", books_folder, "--year", "2024"])
    assert "-80.00" in capsys.readouterr().out


def test_order_summary_options(spark, dirty_folder, tmp_path):
    output_path = str(tmp_path / "out")
    options = [
        "--start=2025-06-30",
        "--end=2025-07-02",
        "--statuses",
        "Shipped",
        "Pending",
        "--channels=AFN",
    ]
    main(["order-feed-summary", dirty_folder, *options, "--output", output_path])
    _, expected = run_sql(
        dirty_folder,
        f"""WITH {ORDERS_CTE} SELECT order_status, count(*) FROM last_orders
        WHERE purchased_at >= '2025-06-30' AND purchased_at < '2025-07-02'
            AND order_status IN ('Shipped', 'Pending') AND fulfillment_channel = 'AFN'
        GROUP BY ALL""",
    )
    summary_df = spark.read.parquet(output_path)
    assert expected and collect_as_dict(
        summary_df, "order_status", "order_count"
    ) == dict(expected)


def test_report_reconciles_books_with_input_feeds(
    spark, dirty_folder, books_folder, capsys
):
    main(["create-books", "--books", books_folder])
    with pytest.raises(SystemExit, match="2"):
        main(["match-orders-to-settlements", books_folder])
    assert "do not hold order_feed" in capsys.readouterr().err

    main(["match-orders-to-settlements", books_folder, "--inputs", dirty_folder])
    report = capsys.readouterr().out
    assert "unsettled" in report and "units_differ" not in report


def test_invalid_option_exits_with_error_message(spark, dirty_folder, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["order-feed-summary", dirty_folder, "--start", "2999-01-01"])
    assert "starts in the future" in capsys.readouterr().err
