"""DuckDB SQL for the staging steps that several jobs share."""

STATUS_LIST = "('pending', 'posted', 'voided', 'refunded')"

LATEST_USAGE = """(
    SELECT * FROM usage_batches
    WHERE usage_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY usage_id ORDER BY batch_no DESC, row_id DESC) = 1
)"""

POSTED_USAGE = f"(SELECT * FROM {LATEST_USAGE} WHERE status = 'posted')"

NUMBERED_BATCHES = (
    "(SELECT *, dense_rank() OVER (ORDER BY batch_no) AS run FROM usage_batches)"
)

MEMBER_RUNS = """(
    SELECT * FROM (SELECT *, dense_rank() OVER (ORDER BY extracted_at) AS run FROM member_extracts)
    WHERE member_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY member_id, run ORDER BY row_id DESC) = 1
)"""


def scd_id_sql(key: str, valid_from: str) -> str:
    """Return SQL for a version's surrogate key, a hash of its business key and start time."""
    return f"md5(coalesce(({key})::VARCHAR, '') || '|' || coalesce(({valid_from})::VARCHAR, ''))"


def timestamp_snapshot_sql(source_sql: str, key: str, updated_at: str) -> str:
    """Return SQL for the SCD Type 2 history of timestamp-strategy snapshots over rows numbered by ``run``.

    A key's first row opens a version. If its timestamp is not null, so does each row newer than all earlier ones.
    """
    return f"""(
        SELECT *, {updated_at} AS valid_from, lead({updated_at}) OVER (PARTITION BY {key} ORDER BY run) AS valid_to
        FROM (
            SELECT * FROM {source_sql}
            WINDOW earlier AS (
                PARTITION BY {key} ORDER BY run ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
            )
            QUALIFY count(*) OVER earlier = 0
                OR (first_value({updated_at}) OVER earlier IS NOT NULL AND {updated_at} > max({updated_at}) OVER earlier)
        )
    )"""


def check_snapshot_sql(
    source_sql: str, key: str, run_time: str, check_columns: str
) -> str:
    """Return SQL for the SCD Type 2 history of snapshots that compare ``check_columns`` at each ``run_time``."""
    return f"""(
        SELECT *, {run_time} AS valid_from, lead({run_time}) OVER (PARTITION BY {key} ORDER BY {run_time}) AS valid_to
        FROM (
            SELECT * FROM {source_sql}
            QUALIFY row({check_columns}) IS DISTINCT FROM
                lag(row({check_columns})) OVER (PARTITION BY {key} ORDER BY {run_time})
        )
    )"""


MEMBER_VERSIONS = timestamp_snapshot_sql(MEMBER_RUNS, "member_id", "updated_at")
