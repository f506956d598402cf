"""Convert Python values to SQL literals and SQL expressions to named columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    # Spark substitutes ${name} even inside literals, unless the brace is escaped.
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def identifier(name: str) -> str:
    """Quote a column name that may contain spaces, dots or other punctuation."""
    return "`" + name.replace("`", "``") + "`"


def double(value: float) -> str:
    """Format a double literal. A bare ``0.5`` would be parsed as a decimal and coerce other operands to decimal."""
    return f"({float(value)!r}D)"


def is_in(text: str, values: Iterable[str]) -> str:
    """Check whether ``text`` equals one of ``values``."""
    literals = ", ".join(map(quoted, values))
    return f"{text} IN ({literals})" if literals else "false"


def named_columns(**expressions: str) -> list[Column]:
    """Build one aliased column per keyword argument, for use in ``select`` and ``agg``."""
    return [F.expr(f"{sql} AS {identifier(name)}") for name, sql in expressions.items()]


def assign(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace one column of ``df`` per keyword argument."""
    return df.withColumns({name: F.expr(sql) for name, sql in expressions.items()})


def explode_rows(*rows: dict[str, str]) -> Column:
    """Build a generator column that explodes each input row into ``rows``, each mapping column names to expressions."""
    struct_args = (
        ", ".join(f"{quoted(name)}, {sql}" for name, sql in row.items()) for row in rows
    )
    return F.expr(
        "inline(array("
        + ", ".join(f"named_struct({args})" for args in struct_args)
        + "))"
    )
