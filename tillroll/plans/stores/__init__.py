"""Store jobs: study panel, store similarity, weekly sales activity and customer overlap."""

from tillroll.plans.stores.catchment import (
    store_catchment_groups,
    store_customer_overlap,
)
from tillroll.plans.stores.panel import (
    active_store_receipts,
    numeric_panel,
    panel_stores,
    receipts_in_period,
    store_week_coverage,
    store_week_panel,
    store_week_pivot,
    store_week_revenue,
    study_candidates,
)
from tillroll.plans.stores.similarity import (
    store_nearest_neighbours,
    store_pair_distances,
    store_shape_clusters,
    store_twin_pairs,
)
from tillroll.plans.stores.trading import (
    store_revenue_forecast,
    store_trading_gaps,
    store_week_anomalies,
)

__all__ = [
    "active_store_receipts",
    "numeric_panel",
    "panel_stores",
    "receipts_in_period",
    "store_catchment_groups",
    "store_customer_overlap",
    "store_nearest_neighbours",
    "store_pair_distances",
    "store_revenue_forecast",
    "store_shape_clusters",
    "store_trading_gaps",
    "store_twin_pairs",
    "store_week_anomalies",
    "store_week_coverage",
    "store_week_panel",
    "store_week_pivot",
    "store_week_revenue",
    "study_candidates",
]
