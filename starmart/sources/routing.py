"""Route source files to tables by their path relative to the source folder."""

import re

from starmart import schemas

# Source system folder and file name prefix for each table.
FILE_STEMS = {
    schemas.CUSTOMERS: ("source_crm", "cust_info"),
    schemas.PRODUCTS: ("source_crm", "prd_info"),
    schemas.SALES: ("source_crm", "sales_details"),
    schemas.DEMOGRAPHICS: ("source_erp", "cust_az12"),
    schemas.LOCATIONS: ("source_erp", "loc_a101"),
    schemas.CATEGORIES: ("source_erp", "px_cat_g1v2"),
}
COMPRESSION_SUFFIX_PATTERN = r"\.(gz|bz2)"

# Paths match case-insensitively and may have extra folders above or below the system folder.
PATH_PATTERNS = {
    table: rf"(?i:(^|/){system}/(.*/)?{stem}[^/]*\.csv)({COMPRESSION_SUFFIX_PATTERN})?$"
    for table, (system, stem) in FILE_STEMS.items()
}


def is_extract_for_table(relative_path: str, table: str) -> bool:
    """Return whether the path matches the table's extract file pattern."""
    return table in PATH_PATTERNS and bool(
        re.search(PATH_PATTERNS[table], relative_path)
    )


def describe_expected_files(table: str) -> str:
    """Return the table's expected file name pattern, for use in messages."""
    return "/".join(FILE_STEMS[table]) + "*.csv"
