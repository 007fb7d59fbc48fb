"""CLI handlers. Each public function is a subcommand, and its docstring is the help text."""

from argparse import Namespace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starmart import erasure, schemas
from starmart.catalog import QUERIES
from starmart.incremental import curated, customers, deliveries, orders, publishing
from starmart.incremental.products import ProductHistory
from starmart.incremental.refresh import ChangeBatch, incremental_refresh
from starmart.inventory import list_stored_tables, list_superseded_folders
from starmart.operators.frames import conform_to_schema
from starmart.operators.profiling import count_by
from starmart.quality import profiles, suites
from starmart.quality.gate import gate_sales
from starmart.streaming import master_data, sales
from starmart.streaming.bronze import watch_extracts
from starmart.streaming.runner import LandingZone
from starmart.warehouse import bronze, export, silver
from starmart.warehouse.layers import Warehouse
from starmart.warehouse.refresh import register_in_catalog, full_refresh

MAX_AUDIT_ROWS = 100


def _start_fact_stream(warehouse: Warehouse, inbox: LandingZone) -> StreamingQuery:
    return sales.log_facts(warehouse, export.read_exported_dimensions(warehouse), inbox)


STREAMS = {
    "extracts": watch_extracts,
    "facts": _start_fact_stream,
    "orders": sales.track_orders,
    "revenue": sales.track_daily_revenue,
    "defects": sales.monitor_quality,
    "customers": master_data.track_customers,
    "products": master_data.track_product_versions,
}


def _open_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    warehouse = register_in_catalog(Warehouse(spark, args.root, args.catalog_prefix))
    curated.get_curated_release(warehouse).register()
    return warehouse


def _read_input(spark: SparkSession, path: str, schema: schemas.Schema) -> DataFrame:
    """Read Parquet conformed to ``schema``. Missing columns raise instead of being null-filled."""
    return conform_to_schema(spark.read.parquet(path), schema)


def _show_audit(entries: DataFrame) -> None:
    entries.orderBy("started_at", ascending=False).drop("started_at").show(
        MAX_AUDIT_ROWS, truncate=60
    )


def _write_or_show(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def init(spark: SparkSession, args: Namespace) -> None:
    """Create any missing layers, tables and views."""
    _open_warehouse(spark, args).define_layers(args.reset)


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Load the CSV extracts through bronze and silver into gold."""
    warehouse = _open_warehouse(spark, args)
    now = datetime.now()
    require_all = not args.allow_absent
    run = full_refresh(
        warehouse, args.source, args.as_of, now, args.max_errors, require_all
    )
    _show_audit(run.entries())


def update(spark: SparkSession, args: Namespace) -> None:
    """Merge customer, product and order changes into silver, and publish gold as one release."""
    changes = ChangeBatch(
        _read_input(spark, args.customers, schemas.BRONZE[schemas.CUSTOMERS]),
        _read_input(spark, args.products, schemas.BRONZE[schemas.PRODUCTS]),
        _read_input(spark, args.sales, schemas.SALES_FEED),
    )
    _show_audit(
        incremental_refresh(
            _open_warehouse(spark, args), changes, datetime.now()
        ).entries()
    )


def curate(spark: SparkSession, args: Namespace) -> None:
    """Publish the curated star schema with validated order lines, stable keys and placeholders."""
    _show_audit(curated.publish_curated_star(_open_warehouse(spark, args)).entries())


def erase(spark: SparkSession, args: Namespace) -> None:
    """Erase the input's cst_id values from all tables, and list the folders left to purge."""
    warehouse = _open_warehouse(spark, args)
    ids = _read_input(spark, args.input, {"cst_id": "bigint"})
    erasure.erase_customers(warehouse, ids, datetime.now())
    for folder in erasure.list_folders_to_purge(warehouse):
        print(folder.uri)


def load_bronze(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the bronze tables with the CSV extracts."""
    warehouse = _open_warehouse(spark, args)
    require_all = not args.allow_absent
    run = bronze.load_bronze(
        warehouse, args.source, args.max_errors, require_all=require_all
    )
    _show_audit(run.entries())


def load_silver(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the silver tables with cleaned bronze data."""
    warehouse = _open_warehouse(spark, args)
    run = silver.load_silver(warehouse, args.as_of, datetime.now(), strict=args.strict)
    _show_audit(run.entries())


def resume(spark: SparkSession, args: Namespace) -> None:
    """Resume an interrupted silver load."""
    warehouse = _open_warehouse(spark, args)
    silver.resume_silver_load(warehouse, args.run_id)
    _show_audit(warehouse.run(args.run_id).entries())


def export_gold(spark: SparkSession, args: Namespace) -> None:
    """Export the star schema, or rewrite one order year of the fact table."""
    warehouse = _open_warehouse(spark, args)
    run = (
        export.reload_year(warehouse, args.year)
        if args.year
        else export.export_star(warehouse)
    )
    _show_audit(run.entries())


def append_deliveries(spark: SparkSession, args: Namespace) -> None:
    """Idempotently append raw sales deliveries to bronze."""
    feed = _read_input(spark, args.input, schemas.SALES_FEED)
    print(
        f"{deliveries.append_deliveries(_open_warehouse(spark, args), feed)} lines appended"
    )


def merge_orders(spark: SparkSession, args: Namespace) -> None:
    """Merge new, resent and corrected orders into the working copy of the silver sales table."""
    feed = _read_input(spark, args.input, schemas.SALES_FEED)
    changes = orders.merge_orders(_open_warehouse(spark, args), feed, args.aggregate)
    print(f"{changes.line_count} lines merged, {len(changes.months)} months rewritten")


def merge_products(spark: SparkSession, args: Namespace) -> None:
    """Merge new and corrected versions into the working copy of the silver products table."""
    changes = _read_input(spark, args.input, schemas.BRONZE[schemas.PRODUCTS])
    ProductHistory(_open_warehouse(spark, args)).merge(changes)


def publish_merges(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the silver sales and products tables with their working copies."""
    _show_audit(
        publishing.publish_merges(
            _open_warehouse(spark, args), datetime.now()
        ).entries()
    )


def merge_customers(spark: SparkSession, args: Namespace) -> None:
    """Upsert a customer extract into silver and resolve any matching placeholders."""
    warehouse = _open_warehouse(spark, args)
    extract = _read_input(spark, args.input, schemas.BRONZE[schemas.CUSTOMERS])
    count_by(
        customers.merge_customers(warehouse, extract, datetime.now()), "action"
    ).show()
    if customers.placeholders(warehouse).exists():
        customers.resolve_placeholders(warehouse, extract)


def hold_placeholders(spark: SparkSession, args: Namespace) -> None:
    """Store a placeholder for each customer with sales but no silver customer record."""
    warehouse = _open_warehouse(spark, args)
    silver_layer = warehouse.read_silver()
    placeholder_count = customers.hold_placeholders(
        warehouse, silver_layer.sales, silver_layer.customers
    )
    print(f"{placeholder_count} placeholders held")


def issue_keys(spark: SparkSession, args: Namespace) -> None:
    """Assign new silver customers surrogate keys that are stable across loads."""
    warehouse = _open_warehouse(spark, args)
    print(
        f"{customers.issue_keys(warehouse, warehouse.read_silver().customers)} keys issued"
    )


def stream(spark: SparkSession, args: Namespace) -> None:
    """Ingest each file in a landing zone once (CSV for extracts, otherwise Parquet)."""
    landing_zone = LandingZone(args.inbox, args.interval)
    STREAMS[args.stream](_open_warehouse(spark, args), landing_zone).awaitTermination()


def check(spark: SparkSession, args: Namespace) -> int:
    """Run all data quality checks and store their findings. Exit with status 1 if any fail."""
    warehouse = _open_warehouse(spark, args)
    silver_layer = warehouse.read_silver()
    suite = suites.source_checks(warehouse.read_bronze(), silver_layer, args.as_of)
    results = suites.run_checks(
        suite | suites.gold_checks(silver_layer), warehouse.root / "findings"
    )
    results.show(MAX_AUDIT_ROWS, truncate=False)
    return 0 if results.filter("NOT passed").isEmpty() else 1


def gate(spark: SparkSession, args: Namespace) -> None:
    """Publish valid silver order lines and quarantine the rest with their rejection reasons."""
    _show_audit(gate_sales(_open_warehouse(spark, args)).entries())


def audit(spark: SparkSession, args: Namespace) -> None:
    """Show the latest entries in the load audit log."""
    _show_audit(Warehouse(spark, args.root).audit())


def tables(spark: SparkSession, args: Namespace) -> None:
    """List the stored tables."""
    print("\n".join(list_stored_tables(Warehouse(spark, args.root))))


def superseded(spark: SparkSession, args: Namespace) -> None:
    """List the folders of superseded table versions, which a retention job may delete."""
    for folder in list_superseded_folders(Warehouse(spark, args.root)):
        print(folder.uri)


def show(spark: SparkSession, args: Namespace) -> None:
    """Show a stored table or gold view, optionally filtered by key values."""
    table = list_stored_tables(_open_warehouse(spark, args)).get(args.table)
    df = table.read() if table else spark.table(args.catalog_prefix + args.table)
    _write_or_show(
        profiles.preview_rows(df, args.key[0], args.key[1:]) if args.key else df, args
    )


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a Spark SQL query against the bronze, silver and gold layers."""
    _write_or_show(_open_warehouse(spark, args).spark.sql(args.statement), args)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query against a warehouse or a snapshot."""
    _write_or_show(QUERIES[args.name](spark, args.data_dir), args)
