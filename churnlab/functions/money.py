"""Exact monetary aggregations and display formatting."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, format_number, lit, replace, when

from churnlab.functions.values import total

MONEY_TYPE = "decimal(28,2)"

# The two transaction types that move money out of and into an account.
WITHDRAWAL = "withdrawal"
DEPOSIT = "deposit"


def amount_for_type(txn_type: str) -> Column:
    """Return the transaction amount if its type exactly matches ``txn_type``, else null."""
    return when(col("txn_type") == txn_type, col("amount"))


def sum_amounts(amounts: Column | str) -> Column:
    """Return the exact sum of the non-null amounts in a group, or 0 if there are none."""
    return total(amounts).cast(MONEY_TYPE)


def format_dollars(value: Column) -> Column:
    """Format an amount as dollars, e.g. '$1,234.50', rounding half to even."""
    return concat(lit("$"), format_number(value, 2))


def format_percent(fraction: Column) -> Column:
    """Format a fraction as a percentage, e.g. '27.10%', rounding half to even."""
    return concat(replace(format_number(fraction * 100, 2), lit(",")), lit("%"))
