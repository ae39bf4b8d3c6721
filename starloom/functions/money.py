"""Exact decimal aggregation of monetary amounts."""

TOTAL_TYPE = "decimal(18,2)"


def total(amount: str) -> str:
    """Sum individual amounts as ``decimal(18,2)``, the widest sum that Spark stores in a 64-bit integer."""
    return f"sum(CAST({amount} AS decimal(8,2)))"


def amount_or_zero(amount: str) -> str:
    """Cast ``amount`` to ``decimal(18,2)``, replacing null with 0."""
    return f"CAST(coalesce({amount}, 0) AS {TOTAL_TYPE})"
