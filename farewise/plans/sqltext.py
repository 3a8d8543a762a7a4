"""SQL fragments shared by the SQL statements in :mod:`farewise.plans`.

The statements state, in plain SQL over the same tables, what each query
returns; tests run them in DuckDB and compare. Means are computed on integer
cents so that half-up rounding is exact there too.
"""


def mean_half_up(column: str, type_name: str = "decimal(14,2)") -> str:
    """Half-up mean to cents of a decimal(10,2) column (positive values)."""
    cents = f"cast({column} * 100 as bigint)"
    return (f"cast(cast((2 * sum({cents}) + count({column})) // (2 * count({column}))"
            f" as decimal(18,0)) * 0.01 as {type_name})")


def iso_date(column: str) -> str:
    return f"strftime({column}, '%Y-%m-%d')"
