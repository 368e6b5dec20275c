"""Sales jobs: the weekly report and its variants, trends, assortment and baskets."""

from tillroll.plans.sales.assortment import product_abc_classes, top_products_per_store
from tillroll.plans.sales.baskets import (
    frequent_category_sets,
    keyword_basket_attachment,
    product_pair_affinity,
)
from tillroll.plans.sales.check_sizes import (
    approx_check_quantiles,
    avg_check_bootstrap,
    check_size_histogram,
)
from tillroll.plans.sales.promotion import (
    keyword_promotion_uplift,
    keyword_trial_and_repeat,
)
from tillroll.plans.sales.refresh import weekly_sales_late_refresh
from tillroll.plans.sales.steps import (
    keyword_coverage,
    keyword_purchases,
    keyword_report_lines,
    lines_in_period,
    loyalty_receipts,
    product_margins,
    report_products,
    report_stores,
    sales_by_channel,
    sales_by_iso_week,
)
from tillroll.plans.sales.trends import (
    category_weekly_growth,
    like_for_like_growth,
    loyalty_share_weekly,
    sales_rollup,
)
from tillroll.plans.sales.weekly import (
    keyword_sales_batch,
    loyalty_sales_lines,
    weekly_category_sales,
    weekly_sales_history,
    weekly_sales_preview,
)

__all__ = [
    "approx_check_quantiles",
    "avg_check_bootstrap",
    "category_weekly_growth",
    "check_size_histogram",
    "frequent_category_sets",
    "keyword_basket_attachment",
    "keyword_coverage",
    "keyword_promotion_uplift",
    "keyword_purchases",
    "keyword_report_lines",
    "keyword_sales_batch",
    "keyword_trial_and_repeat",
    "like_for_like_growth",
    "lines_in_period",
    "loyalty_receipts",
    "loyalty_sales_lines",
    "loyalty_share_weekly",
    "product_abc_classes",
    "product_margins",
    "product_pair_affinity",
    "report_products",
    "report_stores",
    "sales_by_channel",
    "sales_by_iso_week",
    "sales_rollup",
    "top_products_per_store",
    "weekly_category_sales",
    "weekly_sales_history",
    "weekly_sales_late_refresh",
    "weekly_sales_preview",
]
