"""Data quality jobs: validation, latest-version upserts and audits of the fact tables."""

from tillroll.plans.quality.audits import (
    late_arrival_report,
    missing_cost_margin,
    receipt_line_reconciliation,
    sales_join_audit,
)
from tillroll.plans.quality.receipts import (
    export_table,
    receipt_validation,
    receipts_latest_upsert,
    scan_table,
)

__all__ = [
    "export_table",
    "late_arrival_report",
    "missing_cost_margin",
    "receipt_line_reconciliation",
    "receipt_validation",
    "receipts_latest_upsert",
    "sales_join_audit",
    "scan_table",
]
