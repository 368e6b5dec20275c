"""Streaming jobs that never drop late data and resume exactly where they left off on restart."""

from tillroll.streaming.cards import (
    stream_loyal_customer_profile,
    stream_shared_card_alerts,
)
from tillroll.streaming.landing import stream_receipt_dedup
from tillroll.streaming.revenue import (
    stream_pilot_daily_revenue,
    stream_store_week_revenue,
    stream_weekly_category_sales,
)

__all__ = [
    "stream_loyal_customer_profile",
    "stream_pilot_daily_revenue",
    "stream_receipt_dedup",
    "stream_shared_card_alerts",
    "stream_store_week_revenue",
    "stream_weekly_category_sales",
]
