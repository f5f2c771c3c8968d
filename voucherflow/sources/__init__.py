"""Readers for the raw feeds and lookups, and a store for published tables."""

from voucherflow.sources.feeds import FeedSchemaError, raw_union, read_feed, union_sources
from voucherflow.sources.lookups import read_city_country, read_column_notes
from voucherflow.sources.tables import (
    COMPACT,
    TableStore,
    drop_finished_shuffles,
    ensure_checkpoint_dir,
    folders,
    materialize,
    new_run_dir,
    register_view,
    remove_folder,
    resolve_work_dir,
    working_tables,
)

__all__ = [
    "COMPACT",
    "FeedSchemaError",
    "TableStore",
    "drop_finished_shuffles",
    "ensure_checkpoint_dir",
    "folders",
    "materialize",
    "new_run_dir",
    "raw_union",
    "read_city_country",
    "read_column_notes",
    "read_feed",
    "register_view",
    "remove_folder",
    "resolve_work_dir",
    "union_sources",
    "working_tables",
]
