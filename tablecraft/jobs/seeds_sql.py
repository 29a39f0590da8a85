"""DuckDB SQL for the expected results of the seed jobs."""

from tablecraft.jobs.inputs_sql import timestamp_snapshot_sql

_CSV_FIELD_PATTERN = r'"(?:[^"]|"")*"|[^",\r\n]*'

# Non-header records with their fields parsed into the list column f, which is null if the quoting is malformed.
PARSED_CSV_RECORDS = f"""(
    SELECT *, if(
        regexp_full_match(csv_text, '(?:{_CSV_FIELD_PATTERN})(?:,(?:{_CSV_FIELD_PATTERN}))*'),
        list_transform(
            regexp_extract_all(',' || csv_text, ',({_CSV_FIELD_PATTERN})', 1),
            lambda raw: nullif(if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), raw), '')
        ),
        NULL
    ) AS f
    FROM csv_records WHERE record_no != 0
)"""


def _parse_integer_sql(field: str, data_type: str = "BIGINT") -> str:
    return rf"try_cast(nullif(regexp_extract({field}, '^(-?[0-9]+)(\.0+)?$', 1), '') AS {data_type})"


def _parse_number_sql(field: str, data_type: str = "DOUBLE") -> str:
    return _cast_if_matches_sql(field, r"-?[0-9]+(\.[0-9]+)?", data_type)


def _parse_boolean_sql(field: str) -> str:
    return _cast_if_matches_sql(
        field, "[Tt][Rr][Uu][Ee]|[Ff][Aa][Ll][Ss][Ee]", "BOOLEAN"
    )


def _parse_date_sql(field: str) -> str:
    return f"if({field} LIKE '0000%', NULL, {_cast_if_matches_sql(field, r'\d{4}-\d\d-\d\d', 'DATE')})"


def _parse_timestamp_sql(field: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d(T([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"
    return f"if({field} LIKE '0000%', NULL, {_cast_if_matches_sql(field, pattern, 'TIMESTAMP')})"


def _cast_if_matches_sql(field: str, pattern: str, data_type: str) -> str:
    return f"if(regexp_full_match({field}, '{pattern}'), try_cast({field} AS {data_type}), NULL)"


_TARIFFS = f"(SELECT f FROM {PARSED_CSV_RECORDS} WHERE dataset = 'tariffs' AND revision = 1 AND len(f) = 8)"

TARIFFS_WITH_INFERRED_TYPES = f"""
SELECT {_parse_integer_sql("f[1]")} AS code, f[2] AS title, {_parse_number_sql("f[3]")} AS price, {_parse_integer_sql("f[4]")} AS seats,
       {_parse_boolean_sql("f[5]")} AS active, {_parse_date_sql("f[6]")} AS starts_on, f[7] AS opens_at,
       {_parse_timestamp_sql("f[8]")} AS changed_at
FROM {_TARIFFS}
"""

TARIFFS_WITH_DECLARED_TYPES = f"""
SELECT f[1] AS code, f[2] AS title, {_parse_number_sql("f[3]", "DECIMAL(10, 2)")} AS price,
       {_parse_integer_sql("f[4]", "INTEGER")} AS seats
FROM {_TARIFFS}
WHERE (f[3] IS NULL OR price IS NOT NULL) AND (f[4] IS NULL OR seats IS NOT NULL)
"""

CONTACTS = f"""(
    SELECT revision, record_id, {_parse_integer_sql("f[1]")} AS id, f[2] AS name,
           {_parse_timestamp_sql("f[3]")} AS some_date, f[4] AS last_initial
    FROM {PARSED_CSV_RECORDS}
    WHERE dataset = 'contacts' AND len(f) = if(revision >= 3, 4, 3)
)"""

CONTACTS_AFTER_EACH_LOAD = f"""
SELECT load_no, id, name, some_date, last_initial
FROM {CONTACTS} JOIN (VALUES (1, 1), (2, 2), (3, 2), (4, 3)) AS loads(load_no, revision) USING (revision)
"""

_CONTACT_RUNS = f"""(
    SELECT *, revision AS run FROM {CONTACTS}
    WHERE id IS NOT NULL
    QUALIFY record_id = max(record_id) OVER (PARTITION BY id, revision)
)"""

CONTACT_HISTORY = f"""
SELECT id, name, last_initial, valid_from, valid_to
FROM {timestamp_snapshot_sql(_CONTACT_RUNS, "id", "some_date")}
"""

INFERRED_COLUMN_TYPES = f"""
WITH headers AS (
    SELECT dataset, revision, string_split(arg_min(csv_text, record_id), ',') AS names
    FROM csv_records WHERE record_no = 0 GROUP BY ALL
),
fields AS (
    SELECT columns.dataset, columns.revision, column_index, column_name, f[column_index + 1] AS field
    FROM (
        SELECT *, unnest(names) AS column_name, unnest(range(len(names)))::INTEGER AS column_index
        FROM headers
    ) AS columns
    LEFT JOIN {PARSED_CSV_RECORDS} AS records
        ON records.dataset = columns.dataset AND records.revision = columns.revision AND len(f) = len(names)
)
SELECT dataset, revision, column_index, column_name,
       CASE count(field)
           WHEN count({_parse_integer_sql("field")}) THEN 'bigint'
           WHEN count({_parse_number_sql("field", "VARCHAR")}) THEN 'double'
           WHEN count({_parse_boolean_sql("field")}) THEN 'boolean'
           WHEN count({_parse_date_sql("field")}) THEN 'date'
           WHEN count({_parse_timestamp_sql("field")}) THEN 'datetime'
           ELSE 'string'
       END AS inferred_type,
       count(field) AS n_values
FROM fields GROUP BY ALL
"""

REJECTED_DEPOTS = f"""
WITH judged AS (
    SELECT *, CASE
        WHEN len(f) != 10 THEN NULL
        WHEN f[1] IS NOT NULL AND {_parse_integer_sql("f[1]")} IS NULL THEN 'depot_no'
        WHEN f[3] IS NOT NULL AND {_parse_integer_sql("f[3]")} IS NULL THEN 'docks'
        WHEN f[4] IS NOT NULL AND {_parse_integer_sql("f[4]")} IS NULL THEN 'capacity'
        WHEN f[5] IS NOT NULL AND {_parse_integer_sql("f[5]")} IS NULL THEN 'barcode'
        WHEN f[8] IS NOT NULL AND {_parse_date_sql("f[8]")} IS NULL THEN 'opened_on'
    END AS column_name
    FROM {PARSED_CSV_RECORDS} WHERE dataset = 'depots' AND revision = 1
)
SELECT record_id, file_id, record_no,
       CASE
           WHEN f IS NULL THEN 'quoting'
           WHEN len(f) != 10 THEN 'field_count'
           WHEN column_name IS NOT NULL THEN 'value'
       END AS reason,
       column_name, csv_text
FROM judged WHERE reason IS NOT NULL
"""
