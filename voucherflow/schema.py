"""Column names and schemas shared by every layer."""

from pyspark.sql import types as T

# The 15 text columns of each raw order feed, in delivery order.
FEED_COLUMNS = [
    "operational_view_date",
    "user_uuid",
    "customer_city",
    "customer_country",
    "order_uuid",
    "parent_order_uuid",
    "platform",
    "fx_rate_loc_to_usd_fxn",
    "list_price_operational",
    "deal_discount_operational",
    "gross_bookings_operational",
    "margin_1_operational",
    "vfm_operational",
    "incentive_promo_code",
    "last_status",
]

FEED_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in FEED_COLUMNS])

DATE = "operational_view_date"
USER = "user_uuid"
CITY = "customer_city"
COUNTRY = "customer_country"
ORDER = "order_uuid"
PARENT = "parent_order_uuid"
PLATFORM = "platform"
FX = "fx_rate_loc_to_usd_fxn"
LIST_PRICE = "list_price_operational"
DISCOUNT = "deal_discount_operational"
GROSS = "gross_bookings_operational"
MARGIN = "margin_1_operational"
VFM = "vfm_operational"
PROMO = "incentive_promo_code"
STATUS = "last_status"
SOURCE = "source_file"

# The FX rate and the five local-currency amounts, in the order checks report them.
AMOUNT_COLUMNS = [FX, LIST_PRICE, DISCOUNT, GROSS, MARGIN, VFM]

# Lineage tags of the two feeds.
HISTORICAL = "historical"
RECENT = "2024_2025"

# Audit columns added by standardisation and cleaning.
AUDIT_COLUMNS = ["country_was_null", "platform_unknown", "platform_raw"]

RAW_UNION_COLUMNS = FEED_COLUMNS + [SOURCE]
TYPED_COLUMNS = RAW_UNION_COLUMNS
STANDARDISED_COLUMNS = RAW_UNION_COLUMNS + ["platform_unknown", "platform_raw"]
CLEAN_COLUMNS = RAW_UNION_COLUMNS + AUDIT_COLUMNS
ORDERS_COLUMNS = RAW_UNION_COLUMNS
QUALITY_LOG_COLUMNS = [ORDER, SOURCE] + AUDIT_COLUMNS

MASTER_CUSTOMER_COLUMNS = [
    "user_uuid",
    "customer_city",
    "customer_country",
    "primary_platform",
    "first_order_date",
    "cohort_month",
    "last_order_date",
    "days_since_last_order",
    "total_orders",
    "total_sessions",
    "first_platform",
    "is_multi_platform",
    "gross_bookings_usd",
    "margin_1_usd",
    "vfm_usd",
    "avg_order_value_usd",
    "promo_usage_rate",
    "total_refunds",
    "refund_rate",
    "total_reactivations",
    "is_active_last_12m",
    "customer_segment",
]
