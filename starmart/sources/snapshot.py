"""Read a Parquet snapshot of the raw extracts and subsequent CRM updates."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from starmart import schemas
from starmart.layer import Layer
from starmart.operators.frames import empty_dataframe
from starmart.sources.folders import Folder

# The snapshot's extract date and load time, and the load time of the next customer extract.
AS_OF = date(2025, 1, 1)
LOADED_AT = datetime(2025, 1, 1)
NEXT_LOADED_AT = datetime(2025, 3, 1)


class Snapshot:
    """Reads ``<data_dir>/<table>.parquet`` with the declared schemas."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.bronze = Layer(lambda name: self._read(name, schemas.BRONZE[name]))

    def _read(self, name: str, schema: schemas.Schema) -> DataFrame:
        reader = self.spark.read.schema(schemas.to_ddl(schema))
        return reader.parquet(f"{self.data_dir}/{name}.parquet")

    @property
    def next_customers(self) -> DataFrame:
        """The next full customer extract."""
        return self._read("crm_cust_next", schemas.BRONZE[schemas.CUSTOMERS])

    @property
    def product_changes(self) -> DataFrame:
        """New and corrected product versions."""
        return self._read("crm_prd_changes", schemas.BRONZE[schemas.PRODUCTS])

    @property
    def sales_feed(self) -> DataFrame:
        """Order lines from the sales feed. Lines with the same ``delivered_at`` form a delivery."""
        return self._read("crm_sales_feed", schemas.SALES_FEED)

    @property
    def sales_inbox(self) -> DataFrame:
        """Unvalidated deliveries received after the sales feed; empty if the table is missing."""
        if not (Folder(self.spark, self.data_dir) / "crm_sales_inbox.parquet").exists():
            return empty_dataframe(self.spark, schemas.SALES_FEED)
        return self._read("crm_sales_inbox", schemas.SALES_FEED)

    @property
    def extract_lines(self) -> DataFrame:
        """Archived CSV extracts, one row per line."""
        return self._read("extract_lines", schemas.EXTRACT_LINES)
