"""Feed readers keep every column as text and refuse a different layout."""

import csv
import os

import pytest
from feeds import GOLDEN, feed

from voucherflow.schema import FEED_COLUMNS
from voucherflow.sources import FeedSchemaError, TableStore, raw_union, read_feed


def _write_csv(path, header, rows):
    with open(path, "w", newline="") as f:
        w = csv.writer(f)
        w.writerow(header)
        for r in rows:
            w.writerow(["" if v is None else v for v in r])


def test_csv_feed_reads_text_and_union_keeps_repeats(spark, workdir):
    rows = [r[1:] for r in GOLDEN]
    path = os.path.join(workdir, "feed.csv")
    _write_csv(path, FEED_COLUMNS, rows + rows[:2])
    df = read_feed(spark, path, "csv")
    assert df.columns == FEED_COLUMNS
    assert all(t == "string" for _, t in df.dtypes)
    union = raw_union(df, df)
    assert union.count() == 2 * (len(rows) + 2)
    assert {r["source_file"] for r in union.select("source_file").distinct().collect()} == {"historical", "2024_2025"}


def test_csv_feed_with_reordered_header_is_refused(spark, workdir):
    path = os.path.join(workdir, "bad.csv")
    header = list(FEED_COLUMNS)
    header[0], header[1] = header[1], header[0]
    _write_csv(path, header, [r[1:] for r in GOLDEN])
    with pytest.raises(Exception):
        read_feed(spark, path, "csv").collect()


def test_parquet_feed_with_other_columns_is_refused(spark, workdir):
    path = os.path.join(workdir, "bad.parquet")
    feed(spark, [r[1:] for r in GOLDEN]).withColumnRenamed("platform", "channel").write.parquet(path)
    with pytest.raises(FeedSchemaError):
        read_feed(spark, path)


def test_table_store_replaces_and_reads_back(spark, workdir):
    store = TableStore(spark, workdir)
    data = feed(spark, [r[1:] for r in GOLDEN])
    store.write(data, "staging.sample")
    store.write(data.limit(3), "staging.sample")
    assert store.read("staging.sample").count() == 3
    assert store.exists("staging.sample") and not store.exists("staging.missing")
