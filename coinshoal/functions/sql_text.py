"""Build columns from SQL expression strings.

Spark parses a whole expression in one call, whereas building it from ``Column`` operators costs a
dozen JVM calls per operator. Long expressions used by most jobs are therefore written as SQL strings.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def aliased_exprs(**expressions: str) -> list[Column]:
    """Return one column per SQL expression, aliased to its keyword name."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]
