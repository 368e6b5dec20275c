"""Default settings for the recurring reports and studies."""

from tillroll.functions.dates import Period
from tillroll.operators.replicates import ReplicateDesign

# Weekly sales report: five-week period, product keyword (popcorn) and store formats.
REPORT_PERIOD = Period.through("2019-11-04", "2019-12-08")
REPORT_KEYWORD = "попкорн"
REPORT_FORMATS = ("O", "S")

# Customer profiles: year, store format and number of active months required of a loyal card.
LOYALTY_YEAR = Period.until("2019-01-01", "2020-01-01")
LOYALTY_FORMAT = "D"
LOYALTY_MONTHS = 12

# Store experiments: ten-week observation period, store format and area, and replicate settings.
STUDY_PERIOD = Period.until("2020-02-24", "2020-05-03")
STUDY_FORMAT = "D"
STUDY_AREA = 77
SEED = 328
ITERATIONS = 1000
GROUP_SIZES = (5, 20, 100)
HISTOGRAM_BINS = 50

DEFAULT_DESIGN = ReplicateDesign(SEED, ITERATIONS, GROUP_SIZES)

# Stored receipt tables are range-partitioned by id; aim for about a day's receipts per partition.
IDS_PER_PARTITION = 100_000
