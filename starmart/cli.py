"""Command-line interface. See ``python -m starmart --help``."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from starmart import commands
from starmart.catalog import QUERIES
from starmart.session import build_session

OPTIONS = {
    "root": {"help": "the warehouse's folder"},
    "source": {"help": "the folder that holds source_crm/ and source_erp/"},
    "input": {"help": "a Parquet file or folder with the raw rows"},
    "customers": {"help": "the next full customer extract, as Parquet"},
    "products": {"help": "new and corrected product versions, as Parquet"},
    "sales": {"help": "delivered order lines, as Parquet"},
    "inbox": {"help": "the folder in which files land"},
    "stream": {"choices": list(commands.STREAMS)},
    "run_id": {"help": "the stopped run, as the audit names it"},
    "table": {"help": "such as silver.crm_cust_info or gold.fact_sales"},
    "statement": {},
    "name": {
        "choices": list(QUERIES),
        "metavar": "name",
        "help": "see the list command",
    },
    "data_dir": {"help": "the warehouse's or the snapshot's folder"},
    "--reset": {"action": "store_true", "help": "empty the bronze and silver tables"},
    "--as-of": {
        "type": date.fromisoformat,
        "default": date.today(),
        "help": "default: today",
    },
    "--max-errors": {
        "type": int,
        "help": "refuse a file with more bad lines than this",
    },
    "--allow-absent": {
        "action": "store_true",
        "help": "empty a table that has no extract",
    },
    "--strict": {"action": "store_true", "help": "fail on unconvertible order lines"},
    "--year": {"type": int, "help": "rewrite only this order year"},
    "--aggregate": {
        "action": "store_true",
        "help": "from now on, keep gold.monthly_sales too",
    },
    "--interval": {"help": "keep watching, such as every '1 minute'"},
    "--key": {"nargs": "+", "metavar": ("COLUMN", "VALUE")},
    "--rows": {"type": int, "default": 20, "help": "how many rows to print"},
    "--output": {"help": "write all rows as Parquet to this new folder instead"},
}

COMMANDS: dict[Callable, tuple[str, ...]] = {
    commands.init: ("root", "--reset"),
    commands.refresh: ("root", "source", "--as-of", "--max-errors", "--allow-absent"),
    commands.update: ("root", "customers", "products", "sales"),
    commands.curate: ("root",),
    commands.erase: ("root", "input"),
    commands.load_bronze: ("root", "source", "--max-errors", "--allow-absent"),
    commands.load_silver: ("root", "--as-of", "--strict"),
    commands.resume: ("root", "run_id"),
    commands.export_gold: ("root", "--year"),
    commands.append_deliveries: ("root", "input"),
    commands.merge_orders: ("root", "input", "--aggregate"),
    commands.merge_products: ("root", "input"),
    commands.publish_merges: ("root",),
    commands.merge_customers: ("root", "input"),
    commands.hold_placeholders: ("root",),
    commands.issue_keys: ("root",),
    commands.stream: ("stream", "root", "inbox", "--interval"),
    commands.check: ("root", "--as-of"),
    commands.gate: ("root",),
    commands.audit: ("root",),
    commands.tables: ("root",),
    commands.superseded: ("root",),
    commands.show: ("root", "table", "--key", "--rows", "--output"),
    commands.sql: ("root", "statement", "--rows", "--output"),
    commands.query: ("name", "data_dir", "--rows", "--output"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starmart", description="A layered sales warehouse."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names one"
    )
    parser.add_argument(
        "--catalog-prefix", default="", help="goes before the layers' names"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="List the named queries.").set_defaults(
        action=None
    )
    for handler, options in COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"), help=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.action is None:
        for name, query in QUERIES.items():
            print(f"{name:30} {query.__doc__}")
        return 0
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("starmart").setLevel(logging.INFO)
    return args.action(build_session(args.master), args) or 0
