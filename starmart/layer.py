"""Container for the six tables of a warehouse layer."""

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

from starmart import schemas


class Layer:
    """Bronze or silver tables by name. Each is built lazily on first access and then reused."""

    names = tuple(schemas.BRONZE)

    def __init__(self, build_table: Callable[[str], DataFrame]):
        self._build = cache(build_table)

    def __getitem__(self, name: str) -> DataFrame:
        return self._build(name)

    @property
    def customers(self) -> DataFrame:
        return self[schemas.CUSTOMERS]

    @property
    def products(self) -> DataFrame:
        return self[schemas.PRODUCTS]

    @property
    def sales(self) -> DataFrame:
        return self[schemas.SALES]

    @property
    def demographics(self) -> DataFrame:
        return self[schemas.DEMOGRAPHICS]

    @property
    def locations(self) -> DataFrame:
        return self[schemas.LOCATIONS]

    @property
    def categories(self) -> DataFrame:
        return self[schemas.CATEGORIES]

    @property
    def customer_ids(self) -> DataFrame:
        """The distinct non-null ``cst_id`` values."""
        return self.customers.select("cst_id").dropna().distinct()
