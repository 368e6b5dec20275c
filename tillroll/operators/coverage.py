"""Finds the cards or stores that were active in every period."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct

from tillroll.operators.placement import prepare_lookup_table


def find_fully_covered_entities(
    df: DataFrame, entity_col: str, period_col: str, n_periods: int
) -> DataFrame:
    """Return the entities that have rows in exactly ``n_periods`` distinct periods."""
    return (
        df.groupBy(entity_col)
        .agg(count_distinct(period_col).alias("n_periods"))
        .filter(col("n_periods") == n_periods)
        .select(entity_col)
    )


def filter_fully_covered_rows(
    df: DataFrame, entity_col: str, period_col: str, n_periods: int
) -> DataFrame:
    """Keep all rows, including duplicates, of entities seen in exactly ``n_periods`` periods."""
    covered_entities = prepare_lookup_table(
        find_fully_covered_entities(df, entity_col, period_col, n_periods)
    )
    return df.join(covered_entities, entity_col, "left_semi").select(*df.columns)
