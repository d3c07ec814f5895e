"""End-to-end CLI tests covering operator workflows on a small warehouse."""

from __future__ import annotations

import shlex
from datetime import datetime
from fractions import Fraction

import pytest

from slicehouse.cli.main import main
from slicehouse.cli.options import count_or_share, moment, open_sales
from slicehouse.dimensions.current import current_table
from slicehouse.dimensions.products import dimension_table
from slicehouse.marts import facts
from slicehouse.queries import QUERIES
from slicehouse.sources.folder import DataFolder
from slicehouse.streaming.landing import get_deduplicated_lines_table
from tests.support import march_at, to_multiset, march, values, write_tables

HEADER = "Product Name,Category,Sub-Category,downloaded"


@pytest.fixture
def shop(spark, tmp_path) -> DataFolder:
    """Create a sales source with one customer, last updated at midnight, and one product."""
    customers = [{"id": 1, "name": "Ada", "last_update": march_at(1)}]
    products = [
        {"id": 1, "name": "desk", "category": "Office", "last_update": march_at(1, 8)}
    ]
    path = write_tables(
        tmp_path / "sales", src_customers=customers, src_products=products
    )
    return DataFolder(spark, path)


@pytest.fixture
def run(shop, warehouse, tmp_path, capsys):
    """Return a command runner that expands `{sales}` and `{warehouse}` to those CLI options."""
    path_options = {
        "sales": f"--sales '{shop.path}'",
        "warehouse": f"--warehouse '{warehouse.root}'",
    }

    def run_command(command: str) -> str:
        main(shlex.split(command.format(tmp=tmp_path, **path_options)))
        return capsys.readouterr().out

    return run_command


def test_daily_run_propagates_generated_orders_to_fact_tables(run, shop, warehouse):
    assert "5 orders" in run(
        "generate-orders {sales} --count 5 --seed 1 --run-time 2022-03-01T09"
    )
    report = run("daily-run {sales} {warehouse} --day 2022-03-01")
    run("merge-orders {warehouse} --day 2022-03-01")
    run("build-facts {sales} {warehouse}")
    run("refresh-daily-sales {sales} {warehouse}")

    assert "stg.orders: 0 deleted, 5 inserted, 0 closed, 5 stored" in report
    assert run("count-products {warehouse}") == "1\n"
    assert current_table(warehouse, "orders").read().count() == 5
    assert to_multiset(facts.fact_table(warehouse).read(), "category") == {
        ("Office",): 5
    }
    assert values(facts.daily_sales_table(warehouse).read(), "order_count") == [5]
    assert "1 dates" in run(
        "refresh-daily-sales {sales} {warehouse} --since 2022-03-01"
    )


def test_product_history_handles_updates_late_arrivals_and_deletes(
    run, warehouse, tmp_path
):
    def stage_product_update(day):
        write_tables(
            tmp_path / "sales",
            src_products=[{"id": 1, "last_update": march_at(day, 8)}],
        )
        run(
            f"transfer {{sales}} --staging {warehouse.root} --feeds products --day {march(day)}"
        )

    def get_validity_periods():
        return sorted(
            to_multiset(dimension_table(warehouse).read(), "valid_from", "valid_to")
        )

    run("backfill {sales} {warehouse} --first 2022-02-27 --last 2022-03-02")
    run("rebuild-products {warehouse}")
    stage_product_update(9)
    run("advance-products {warehouse}")
    stage_product_update(5)
    run("merge-late-products {warehouse} --day 2022-03-05")
    assert get_validity_periods() == [
        (march(1), march(4)),
        (march(5), march(8)),
        (march(9), None),
    ]

    write_tables(tmp_path / "sales")
    run("close-deleted-products {sales} {warehouse} --run-time 2022-03-20T02:00")
    assert get_validity_periods()[-1] == (march(9), march(19))


def test_midnight_rows_are_staged_on_request(spark, run, warehouse):
    customer_options = f"--staging {warehouse.root} --feeds customers"
    reload_command = (
        f"reload-days {{sales}} {customer_options} --first 2022-03-01 --last 2022-03-02"
    )
    run(reload_command)
    assert warehouse.staging("customers").read().isEmpty()

    run(reload_command + " --take-midnight")
    run("trim-staging {warehouse} --feeds customers --cutoff 2022-04-01")
    run("rebuild-customers {warehouse}")
    assert values(spark.read.parquet(warehouse.path("dds.customers")), "name") == [
        "Ada"
    ]

    run(f"delete-slice {customer_options} --day 2022-03-01")
    assert warehouse.staging("customers").read().isEmpty()
    run(
        "repair-staging {sales} {warehouse} --feeds customers --first 2022-03-01 --last 2022-03-02"
    )
    assert values(warehouse.staging("customers").read(), "name") == ["Ada"]


def test_released_catalogue_records_are_exported_as_downloaded(run, shop, tmp_path):
    (tmp_path / "in.csv").write_text(f'{HEADER}\n"Lamp, red",Home,Lamps,0\nbroken\n')
    catalogue_option = "--catalogue {tmp}/in.csv"

    assert "1 valid records, 1 rejected" in run(
        f"ingest-catalogue {catalogue_option} {{warehouse}}"
    )
    assert "1 products" in run(
        f"release-products {catalogue_option} {{sales}} --seed 1"
    )
    assert "0 products" in run(
        f"release-products {catalogue_option} {{sales}} --seed 2"
    )
    run(f"export-catalogue {catalogue_option} {{sales}} --output {{tmp}}/out")

    assert values(shop.source("products"), "name") == ["Lamp, red", "desk"]
    (output_file,) = (tmp_path / "out").glob("*.csv")
    assert output_file.read_text().splitlines() == [
        f"{HEADER},record_no,rejected_text",
        '"Lamp, red",Home,Lamps,1,1,',
        ",,,,2,broken",
    ]


def test_cycle_catalogue_continues_from_latest_edition(run, shop, tmp_path):
    (tmp_path / "in.csv").write_text(
        f"{HEADER}\nbroken\na,Home,Lamps,0\nb,Home,Lamps,0\n"
    )
    cycle_command = "cycle-catalogue --editions {tmp}/editions {sales} --seed 1"
    assert "1 products" in run(cycle_command + " --catalogue {tmp}/in.csv")
    assert "1 products" in run(cycle_command + " --size 5")
    assert values(shop.source("products"), "name") == ["a", "b", "desk"]


def test_stream_once_deduplicates_inbox_lines(spark, run, warehouse, tmp_path):
    spark.range(4).selectExpr("id % 2 AS order_id").write.parquet(
        f"{tmp_path}/inbox/order_items"
    )
    run("stream --job drop-resent-lines --inbox {tmp}/inbox {warehouse} --once")
    assert values(get_deduplicated_lines_table(warehouse).read(), "order_id") == [0, 1]


def test_query_output_does_not_overwrite_existing_folder(spark, run, tmp_path):
    run("copy-customers {sales} --output {tmp}/copy --share 1 --seed 1")
    run("query --name dds_products_count --data {tmp}/sales --output {tmp}/count")
    assert to_multiset(spark.read.parquet(f"{tmp_path}/count")) == {(0,): 1}

    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        run("query --name dds_products_count --data {tmp}/sales --output {tmp}/copy")
    assert DataFolder(spark, f"{tmp_path}/copy").source("customers").count() == 1


def test_query_reads_warehouse_with_custom_date_range(spark, run, warehouse, tmp_path):
    staging_option = f"--staging {warehouse.root}"
    run(f"transfer {{sales}} {staging_option} --feeds products --day 2022-03-01")
    date_option = "--arguments first=2022-03-01,last=2022-03-02"
    run(
        f"query --name slice_health {staging_option} {date_option} --output {{tmp}}/health"
    )

    health_df = spark.read.parquet(f"{tmp_path}/health").filter(
        "table_name = 'stg_products'"
    )
    assert to_multiset(health_df, "execution_date", "status") == to_multiset(
        [(march(1), "ok"), (march(2), "missing")]
    )
    assert "match" in run(f"query --name products_reconcile {{sales}} {staging_option}")


def test_all_queries_are_listed(run):
    assert [
        line.partition("(")[0] for line in run("list-queries").splitlines()
    ] == list(QUERIES)


@pytest.mark.parametrize(
    "options, complaint",
    [
        ("--feeds prodcts --day 2022-03-01", "is not one of products"),
        ("--feeds products --day yesterday", "--day"),
        ("--feeds products", "required: --day"),
    ],
)
def test_invalid_options_are_rejected(capsys, options, complaint):
    with pytest.raises(SystemExit):
        main(["delete-slice", "--staging", "unused", *options.split()])
    assert complaint in capsys.readouterr().err


def test_commands_preserve_existing_spark_conf(spark, run):
    run("count-products {warehouse}")
    assert spark.conf.get("spark.sql.session.timeZone") == "America/New_York"


def test_parses_option_values():
    assert moment("2022-03-02T00:00:00+03:00") == datetime(2022, 3, 1, 21)
    assert repr([count_or_share("1"), count_or_share("1.0")]) == repr([1, Fraction(1)])


def test_connection_properties_are_read_from_spark_conf(spark):
    session = spark.newSession()
    # Dummy password, used only in this test.
    session.conf.set("spark.slicehouse.sales.password", "not-a-real-one")
    session.conf.set("spark.slicehouse.sales.connections", "32")
    database = open_sales(session, "jdbc:postgresql://sales.invalid/shop")

    assert (database.properties, database.connections) == (
        {"password": "not-a-real-one"},
        32,
    )
    assert "not-a-real-one" not in repr(database)
