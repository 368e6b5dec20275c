"""Business rules for loyalty cards, sales channels and product keywords."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, when

from tillroll.functions.columns import ColumnOrName, as_column


def has_card(card: ColumnOrName = "card_no") -> Column:
    """Check that the card number is neither null nor empty. Whitespace is not trimmed."""
    return as_column(card).isNotNull() & (as_column(card) != "")


def channel_label(store_format: ColumnOrName = "store_format") -> Column:
    """Map store format S to 'Offline', O to 'Online' and any other format to null."""
    format_code = as_column(store_format)
    return (
        when(format_code == "S", "Offline")
        .when(format_code == "O", "Online")
        .alias("shop_type")
    )


def contains_keyword(
    keyword: Column | str, text: ColumnOrName = "category_l4"
) -> Column:
    """Check whether ``text`` contains the literal keyword, ignoring case. False for null text."""
    return coalesce(lower(text).contains(lower(lit(keyword))), lit(False))
