"""Builders for small hand-written feeds used by the tests."""

from voucherflow.schema import FEED_SCHEMA

# City lookup with the cities the golden feed uses, plus the rest of the
# default list; rows are made up for the tests.
CITY_ROWS = [
    ("New York", "US"), ("Los Angeles", "US"), ("Chicago", "US"), ("Houston", "US"),
    ("London", "GB"), ("Manchester", "GB"), ("Birmingham", "GB"),
    ("Berlin", "DE"), ("Munich", "DE"), ("Hamburg", "DE"),
    ("Paris", "FR"), ("Lyon", "FR"), ("Madrid", "ES"), ("Barcelona", "ES"),
    ("Rome", "IT"), ("Milan", "IT"), ("Amsterdam", "NL"), ("Rotterdam", "NL"),
    ("Sydney", "AU"), ("Melbourne", "AU"), ("Toronto", "CA"), ("Vancouver", "CA"),
]

# The hand-worked golden feed: (feed, 15 text columns). H is the historical
# feed, R the recent one. Values are made up for the tests.
GOLDEN = [
    ("H", "2021-01-10", " u1 ", "new york", "us", "o01", "p01", "Mobile", "1", "100", "20", "80", "20", "10", "SAVE", "Redeemed"),
    ("H", "2022-01-10", "u1", "NEW YORK", None, "o02", "p02", "desktop", "1", "50", "0", "50", "10", "5", "  ", "redeemed"),
    ("H", "2023-01-11", "u1", "New York", "US", "o03", "p03", "web", "1", "40", "0", "40", "8", "4", None, "expired"),
    ("R", "2023-01-09", "u1", "New York", "US", "o03", "p03", "web", "1", "99", "0", "99", "8", "4", None, "redeemed"),
    ("R", "2024-12-01", "u1", None, "US", "o04", "p04", "app", "1", "60", "10", "50", "10", "5", None, "unredeemed"),
    ("H", "2023-06-01", "u2", "london", None, "o05", "p05", "touch", "1.25", "40", "0", "40", "8", "4", None, "redeemed"),
    ("R", "2024-01-15", "u2", "london", None, "o06", "p06", "touch", "1.25", "40", "0", "-40", "-8", "-4", None, "refunded"),
    ("R", "2024-09-01", "u2", "london", None, "o07", "p07", "touch", "1.25", "80", "0", "80", "16", "8", "SAVE", "redeemed"),
    ("R", "2025-02-28", "u3", "porto", None, "o08", "p08", "kiosk", "1", "30", "0", "30", "6", "3", None, "redeemed"),
    ("R", "2025-02-28", "u3", "porto", None, "o09", "p08", "web", "1", "20", "0", "20", "4", "2", None, "redeemed"),
    ("H", "2022-05-05", "u4", "berlin", "DE", "o10", "p10", None, "1.125", "16", "0", "-16", "-8", "-4", None, "refunded"),
    ("H", "2022-05-07", "u4", "berlin", "DE", "o10", "p10", "app", "1.125", "16", "0", "16", "8", "4", None, "redeemed"),
    ("R", "2024-10-10", None, "paris", "FR", "o11", "p11", "app", "1", "10", "0", "10", "2", "abc", None, "redeemed"),
]


def feed(spark, rows):
    return spark.createDataFrame(rows, FEED_SCHEMA)


def golden_feeds(spark):
    hist = [r[1:] for r in GOLDEN if r[0] == "H"]
    rec = [r[1:] for r in GOLDEN if r[0] == "R"]
    return feed(spark, hist), feed(spark, rec)


def city_lookup(spark, rows=CITY_ROWS):
    return spark.createDataFrame(rows, "city string, country string")


def line(date="2024-01-01", user="u", city=None, country="US", order="o", parent="p", platform="app",
         fx="1", list_price="10", discount="0", gross="10", margin="2", vfm="1", promo=None, status="redeemed"):
    """One feed row with defaults that break no rule."""
    return (date, user, city, country, order, parent, platform, fx, list_price, discount, gross, margin, vfm, promo, status)
