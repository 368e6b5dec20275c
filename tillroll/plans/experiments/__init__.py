"""Experiment design: A/A studies, sampling and group assignment for stores and cards."""

from tillroll.plans.experiments.card_studies import (
    aa_false_positive_rate,
    customer_aa_study,
    customer_sample_per_store,
    customer_variance_reduction,
    stratified_customer_split,
)
from tillroll.plans.experiments.store_studies import (
    aa_difference_histogram,
    aa_holdout_study,
    aa_power_curve,
    aa_replicate_differences,
    aa_study_by_area,
    aa_summary,
    export_aa_summary,
    minimum_detectable_effect,
    nearest_store_groups,
    random_store_groups,
    store_aa_study,
    store_samples,
)

__all__ = [
    "aa_difference_histogram",
    "aa_false_positive_rate",
    "aa_holdout_study",
    "aa_power_curve",
    "aa_replicate_differences",
    "aa_study_by_area",
    "aa_summary",
    "customer_aa_study",
    "customer_sample_per_store",
    "customer_variance_reduction",
    "export_aa_summary",
    "minimum_detectable_effect",
    "nearest_store_groups",
    "random_store_groups",
    "store_aa_study",
    "store_samples",
    "stratified_customer_split",
]
