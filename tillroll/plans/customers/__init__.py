"""Customer jobs: loyalty profiles, lifecycle, preferences and predictions."""

from tillroll.plans.customers.lapse import customer_lapse_prediction
from tillroll.plans.customers.lifecycle import (
    cohort_retention,
    customer_monthly_flow,
    customer_rfm_scores,
    customer_visit_rhythm,
)
from tillroll.plans.customers.loyalty import (
    customer_store_ranking,
    loyal_customer_profile,
    loyal_customer_receipts,
    loyalty_visits,
    rolling_loyal_profiles,
)
from tillroll.plans.customers.preferences import (
    approx_customer_neighbours,
    customer_favourite_category,
    customer_segments,
    favourite_store_migration,
)
from tillroll.plans.customers.reach import approx_customer_reach
from tillroll.plans.customers.recommendations import product_recommendations
from tillroll.plans.customers.steps import (
    customer_favourite,
    customer_features,
    customer_metrics,
    loyal_cards,
    store_averages,
    visit_counts,
    visit_ranking,
    visits_by_month,
    visits_by_weekday,
)

__all__ = [
    "approx_customer_neighbours",
    "approx_customer_reach",
    "cohort_retention",
    "customer_favourite",
    "customer_favourite_category",
    "customer_features",
    "customer_lapse_prediction",
    "customer_metrics",
    "customer_monthly_flow",
    "customer_rfm_scores",
    "customer_segments",
    "customer_store_ranking",
    "customer_visit_rhythm",
    "favourite_store_migration",
    "loyal_cards",
    "loyal_customer_profile",
    "loyal_customer_receipts",
    "loyalty_visits",
    "product_recommendations",
    "rolling_loyal_profiles",
    "store_averages",
    "visit_counts",
    "visit_ranking",
    "visits_by_month",
    "visits_by_weekday",
]
