"""Locating a data folder's tables and building the shared upstream frames."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from voucherflow.operators import cleaning
from voucherflow.sources import materialize, raw_union, read_city_country, read_column_notes, read_feed, working_tables

HISTORICAL_FEED = "feed_historical"
RECENT_FEED = "feed_recent"
CITY_LOOKUP = "city_country"
COLUMN_NOTES = "column_notes"


@dataclass
class Inputs:
    """The tables of one data folder, each stored as ``<name>.parquet``."""

    spark: SparkSession
    data_dir: str
    _stored: dict = field(default_factory=dict, repr=False)

    def path(self, table: str) -> str:
        return f"{self.data_dir.rstrip('/')}/{table}.parquet"

    def feed(self, table: str) -> DataFrame:
        return read_feed(self.spark, self.path(table))

    def historical(self) -> DataFrame:
        return self.feed(HISTORICAL_FEED)

    def recent(self) -> DataFrame:
        return self.feed(RECENT_FEED)

    def city_country(self) -> DataFrame:
        return read_city_country(self.spark, self.path(CITY_LOOKUP))

    def column_notes(self) -> DataFrame:
        return read_column_notes(self.spark, self.path(COLUMN_NOTES))

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def raw(self) -> DataFrame:
        return raw_union(self.historical(), self.recent())

    def typed(self) -> DataFrame:
        return cleaning.typed_orders(self.raw())

    def standardised(self) -> DataFrame:
        return cleaning.standardised_orders(self.typed())

    def clean(self) -> DataFrame:
        return cleaning.clean_orders(self.standardised(), self.city_country())

    def deduped(self) -> DataFrame:
        return cleaning.deduped_orders(self.clean())

    def orders(self) -> DataFrame:
        """Published orders, built lazily from the raw feeds in one plan."""
        return cleaning.publish_orders(self.deduped())

    def stored(self, layer: str, *columns: str) -> DataFrame:
        """A layer written once per job, for jobs that read it in several
        branches; see :func:`voucherflow.sources.materialize`. Published orders are
        de-duplicated from stored rows, which spares shuffling most of them. Jobs that
        need few ``columns`` of the layer name them, and only those are written."""
        key = (layer, *columns)
        if key not in self._stored:
            if layer == "orders":
                with working_tables(self.spark, "clean") as store:
                    orders = cleaning.publish_orders(cleaning.deduped_stored_orders(store(self.clean())))
                    self._stored[key] = materialize(self.spark, orders.select(*columns or "*"), layer)
            else:
                self._stored[key] = materialize(self.spark, getattr(self, layer)().select(*columns or "*"), layer)
        return self._stored[key]
