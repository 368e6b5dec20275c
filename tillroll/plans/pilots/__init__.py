"""Pilot jobs: control selection and effect estimation for real experiments."""

from tillroll.plans.pilots.controls import (
    pilot_control_pool,
    pilot_match_balance,
    pilot_matched_controls,
    pilot_pool_difference,
    pilot_spillover_risk,
    pilot_synthetic_control,
)
from tillroll.plans.pilots.effects import pilot_effect, pilot_randomization_test
from tillroll.plans.pilots.uplift import pilot_customer_uplift

__all__ = [
    "pilot_control_pool",
    "pilot_customer_uplift",
    "pilot_effect",
    "pilot_match_balance",
    "pilot_matched_controls",
    "pilot_pool_difference",
    "pilot_randomization_test",
    "pilot_spillover_risk",
    "pilot_synthetic_control",
]
