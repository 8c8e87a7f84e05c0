"""Building blocks for the DuckDB statements that restate the jobs' results.

The statements live beside each plan (``*_sql.py``) and serve as independent
checks: they say what a job returns in plain SQL over the same tables. DuckDB
divides decimals into doubles, so exact half-up means are written here with
integer arithmetic on hundredths.
"""

from __future__ import annotations


def half_up_mean(expr: str, scale: int = 2, units: int = 100, type_: str = "DECIMAL(18,2)") -> str:
    """SQL for mean(expr) rounded half-up (away from zero) at ``scale`` places.

    ``units`` scales ``expr`` to whole numbers (100 for money, 1 for counts).
    """
    factor = 10 ** scale
    total = f"sum(CAST(round(({expr}) * {units}) AS HUGEINT))"
    n = f"count({expr})"
    # rounded = (2 * total * factor / units + n) // (2 * n), mirrored for negatives
    num = f"(2 * {total} * {factor})"
    den = f"(2 * {n} * {units})"
    rounded = (
        f"CASE WHEN {n} = 0 THEN NULL WHEN {total} >= 0 THEN ({num} + {n} * {units}) // {den} "
        f"ELSE -((-{num} + {n} * {units}) // {den}) END"
    )
    return f"CAST(CAST({rounded} AS DECIMAL(38,0)) / {factor}::DECIMAL(38,{scale}) AS {type_})"


def half_up_ratio(num: str, den: str, scale: int, type_: str) -> str:
    """SQL for num / den rounded half-up at ``scale`` places (decimal money inputs)."""
    factor = 10 ** scale
    n = f"CAST(round(({num}) * 100) AS HUGEINT)"
    d = f"CAST(round(({den}) * 100) AS HUGEINT)"
    rounded = (
        f"CASE WHEN {d} IS NULL OR {d} = 0 OR {n} IS NULL THEN NULL "
        f"WHEN ({n} >= 0) = ({d} > 0) THEN (2 * abs({n}) * {factor} + abs({d})) // (2 * abs({d})) "
        f"ELSE -((2 * abs({n}) * {factor} + abs({d})) // (2 * abs({d}))) END"
    )
    return f"CAST(CAST({rounded} AS DECIMAL(38,0)) / {factor}::DECIMAL(38,{scale}) AS {type_})"
