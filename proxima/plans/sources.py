"""The three source tables, computed from the landed raw tables of a folder.

These are the rows the load jobs store; analytic jobs that only read the
source tables use them directly instead of a stored copy.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from proxima.operators.cleaning import clean_facilities, clean_postal, clean_sales, flatten_facilities
from proxima.operators.features import geocode
from proxima.settings import FACILITIES_DATASET, POSTAL_DATASET, SALES_DATASET
from proxima.sources.raw import current_landings, read_raw, rows_of_landings


@dataclass
class RawTables:
    """The four landed raw tables of one folder."""

    landings: DataFrame
    sale_rows: DataFrame
    postal_rows: DataFrame
    facility_locations: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "RawTables":
        return cls(*(read_raw(spark, folder, n) for n in ("landings", "sale_rows", "postal_rows", "facility_locations")))

    def current(self, dataset: str, as_of=None) -> DataFrame:
        return current_landings(self.landings, dataset, as_of)

    def current_sale_rows(self, as_of=None) -> DataFrame:
        return rows_of_landings(self.sale_rows, self.current(SALES_DATASET, as_of))

    def current_postal_rows(self, as_of=None) -> DataFrame:
        return rows_of_landings(self.postal_rows, self.current(POSTAL_DATASET, as_of))

    def current_locations(self, as_of=None) -> DataFrame:
        return rows_of_landings(self.facility_locations, self.current(FACILITIES_DATASET, as_of))

    def sales(self, as_of=None) -> DataFrame:
        """The sales source table over every tag."""
        return clean_sales(self.current_sale_rows(as_of))

    def postal(self, as_of=None) -> DataFrame:
        """The postal source table over every tag."""
        return clean_postal(self.current_postal_rows(as_of))

    def flat_facilities(self, as_of=None) -> DataFrame:
        """Facility children of the current documents, before cleaning."""
        return flatten_facilities(self.current_locations(as_of))

    def facilities(self, as_of=None) -> DataFrame:
        """The facilities source table over every tag."""
        return clean_facilities(self.flat_facilities(as_of))

    def geocoded(self, as_of=None) -> DataFrame:
        """Stored facilities with the coordinates of their postal code."""
        return geocode(self.facilities(as_of), self.postal(as_of))
