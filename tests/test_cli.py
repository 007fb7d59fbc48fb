import pytest
from pyspark.errors import AnalysisException

from starmart import schemas
from starmart.catalog import QUERIES
from starmart.cli import main
from starmart.warehouse.bronze import MissingExtractError
from starmart.warehouse.layers import Warehouse
from tests.extract_files import FILES, write_files
from tests.support import to_multiset, run_reference_sql


@pytest.fixture
def run(spark, capsys):
    def run_command(*arguments, status=0):
        assert main(["--catalog-prefix", "cli_", *map(str, arguments)]) == status
        return capsys.readouterr().out

    return run_command


def test_full_refresh_end_to_end(run, tmp_path):
    root = tmp_path / "warehouse"
    source = write_files(tmp_path / "source")
    assert "fact_sales" in run("refresh", root, source, "--as-of", "2025-01-01")
    assert "|27 " in run(
        "sql", root, "SELECT sum(sales_amount) FROM cli_gold.fact_sales"
    )
    output = run("show", root, "silver.crm_cust_info", "--key", "cst_key", "k1 ")
    assert "Ana" in output and "Bo" not in output
    assert "check_sales_products" in run("check", root, status=1)
    run("export-gold", root, "--year", 2024)
    assert "order_year=2024" in run("superseded", root)
    assert "reload_year" in run("audit", root)


def test_incremental_load_end_to_end(spark, run, odd, odd_dir, tmp_path):
    root = tmp_path / "warehouse"
    warehouse = Warehouse(spark, str(root), catalog_prefix=None)
    for name, table in warehouse.bronze.items():
        table.replace(odd.bronze[name])
    run("load-silver", root, "--as-of", "2025-01-01")

    def assert_output_matches_reference(name, *command, without=()):
        output_dir = tmp_path / name
        run(*command, "--output", output_dir)
        actual_df = spark.read.parquet(str(output_dir)).drop(*without)
        assert to_multiset(actual_df) == to_multiset(
            run_reference_sql(f"FROM {{{name}}}", odd_dir).select(actual_df.columns)
        )

    assert_output_matches_reference("rfm_scores", "query", "rfm_scores", root)
    assert "gate_sales" in run("gate", root)
    assert_output_matches_reference(
        "quarantine_bad_sales", "show", root, "quarantine.bad_sales"
    )

    run("hold-placeholders", root)
    assert "updated" in run("merge-customers", root, f"{odd_dir}/crm_cust_next.parquet")
    assert_output_matches_reference(
        "late_arriving_customers", "show", root, "gold.customer_placeholders"
    )
    assert run("issue-keys", root) != run("issue-keys", root) == "0 keys issued\n"

    feed_path = f"{odd_dir}/crm_sales_feed.parquet"
    assert (
        run("append-deliveries", root, feed_path)
        == f"{odd.sales_feed.count()} lines appended\n"
    )
    run("merge-orders", root, feed_path, "--aggregate")
    run("merge-products", root, f"{odd_dir}/crm_prd_changes.parquet")
    run("publish-merges", root)
    assert "gold.monthly_sales" in run("tables", root)
    assert_output_matches_reference(
        "refresh_monthly_sales", "show", root, "gold.monthly_sales"
    )
    published_tables = {
        "merge_sales_orders": schemas.SALES,
        "merge_product_versions": schemas.PRODUCTS,
    }
    for name, table in published_tables.items():
        assert_output_matches_reference(
            name, "show", root, f"silver.{table}", without=[schemas.LOAD_TIME_COLUMN]
        )


def test_refresh_fails_on_missing_extract(run, tmp_path):
    remaining_files = {
        name: text for name, text in FILES.items() if "prd_info" not in name
    }
    with pytest.raises(MissingExtractError):
        run(
            "refresh",
            tmp_path / "warehouse",
            write_files(tmp_path / "source", remaining_files),
        )


def test_update_curate_and_erase(spark, run, odd_dir, tmp_path):
    root = tmp_path / "warehouse"
    run("refresh", root, write_files(tmp_path / "source"), "--as-of", "2025-01-01")
    inputs = ["crm_cust_next", "crm_prd_changes", "crm_sales_feed"]
    assert "flat_sales" in run(
        "update", root, *[f"{odd_dir}/{name}.parquet" for name in inputs]
    )
    run("curate", root)
    customer_count_sql = (
        "SELECT count(*) FROM cli_gold.curated_dim_customers WHERE customer_id = 1"
    )
    assert "|1 " in run("sql", root, customer_count_sql)
    spark.sql("SELECT 1L AS cst_id").write.parquet(str(tmp_path / "ids"))
    assert "bronze/crm_cust_info/v000001" in run("erase", root, tmp_path / "ids")
    assert "|0 " in run("sql", root, customer_count_sql)
    assert "|2 " in run("sql", root, "SELECT count(*) FROM cli_gold.stored_flat_sales")


def test_rejects_input_with_mismatched_schema(run, odd_dir, tmp_path):
    with pytest.raises(AnalysisException, match="delivered_at"):
        run("merge-orders", tmp_path, f"{odd_dir}/crm_sales_details.parquet")


def test_stream_ingests_available_files_once(run, tmp_path):
    root = tmp_path / "warehouse"
    source = write_files(tmp_path / "source")
    for _ in range(2):
        run("stream", "extracts", root, source)
    assert "|2 " in run("sql", root, "SELECT count(*) FROM cli_bronze.crm_cust_info")


def test_named_query_writes_to_new_directory(spark, run, odd_dir, tmp_path):
    assert all(name in run("list") for name in ("fact_sales", "list_countries"))
    run("query", "list_countries", odd_dir, "--output", tmp_path / "out")
    assert spark.read.parquet(str(tmp_path / "out")).columns == ["position", "cntry"]


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in QUERIES.values())
