"""Version ids (surrogate keys) for SCD2 history tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tablecraft.functions.temporal import to_timestamp_ntz_sql


def version_id_sql(df: DataFrame, key_exprs: Sequence[str], time_expr: str) -> str:
    """Return SQL for the MD5 hash of the key values and the time, cast to strings and joined with ``|``.

    ``key_exprs`` and ``time_expr`` are SQL expressions over ``df``. Nulls are hashed as empty strings and
    timestamps are normalized to UTC, so ids do not depend on session settings. In composite keys, pipes
    and backslashes are escaped so that ``('a|b', 'c')`` and ``('a', 'b|c')`` do not collide.
    """
    exprs = [*key_exprs, time_expr]
    *key_strings, time_string = (
        f"coalesce(string({to_timestamp_ntz_sql(expr, field.dataType)}), '')"
        for expr, field in zip(exprs, df.selectExpr(*exprs).schema, strict=True)
    )
    if len(key_strings) > 1:
        key_strings = [
            rf"replace(replace({key_string}, '\\', '\\\\'), '|', '\\|')"
            for key_string in key_strings
        ]
    return f"md5(concat_ws('|', {', '.join(key_strings)}, {time_string}))"
