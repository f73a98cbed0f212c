"""Registry of the tables managed by the streaming jobs."""

from tillmart.plans.sales_loads import QUARANTINE
from tillmart.streaming import (
    dimensions,
    ingest,
    marts,
    returns,
    spend_tiers,
    web_activity,
)

STREAM_TABLES = (
    QUARANTINE,
    ingest.INGESTED_ORDERS,
    ingest.INGESTED_STORE_SALES,
    ingest.KNOWN_ORDER_IDS,
    ingest.KNOWN_TRANSACTION_IDS,
    ingest.QUARANTINED_FILES,
    dimensions.QUARANTINED_CUSTOMER_ROWS,
    dimensions.LIVE_CATALOG,
    dimensions.INCOMPLETE_EDITS,
    marts.PARKED_SALES,
    marts.STORE_DAILY_TOTALS,
    marts.STORE_DAY_ADJUSTMENTS,
    returns.MATCHABLE_SALES,
    returns.RETURN_MATCHES,
    spend_tiers.CUSTOMER_TOTALS,
    spend_tiers.TIER_NOTICES,
    web_activity.SLIDING_REVENUE,
    web_activity.SESSIONS,
)
