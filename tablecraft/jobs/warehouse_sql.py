"""DuckDB reference queries for the warehouse audit jobs."""

DATA_DICTIONARY = """
SELECT relation_id, table_database, coalesce(table_schema, 'default') AS table_schema, table_name,
       if(is_view, 'VIEW', 'TABLE') AS table_type, table_comment, table_owner,
       entry.column_name, column_index, entry.column_type, entry.column_comment
FROM (
    SELECT *, unnest(entries) AS entry, unnest(range(len(entries)))::INTEGER AS column_index
    FROM (SELECT *, list_concat(data_columns, partition_columns) AS entries FROM catalog_relations)
)
"""

_MATCHED_COLUMNS = f"""(
    WITH actual AS (
        SELECT relation_id, lower(column_name) AS name, true AS is_actual,
               replace(lower(column_type), ' ', '') AS actual_type, column_comment
        FROM ({DATA_DICTIONARY}) SEMI JOIN declared_columns USING (relation_id)
        WHERE name IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY relation_id, name ORDER BY column_index) = 1
    ),
    declared AS (
        SELECT relation_id, lower(column_name) AS name, true AS is_declared,
               replace(lower(data_type), ' ', '') AS declared_type, description
        FROM declared_columns
        QUALIFY row_number() OVER (PARTITION BY relation_id, name ORDER BY declaration_id DESC) = 1
    )
    SELECT * FROM actual FULL JOIN declared USING (relation_id, name)
    JOIN (SELECT relation_id, is_view FROM catalog_relations) USING (relation_id)
)"""

CONTRACT_DRIFT = f"""
SELECT relation_id, name AS column_name,
       CASE
           WHEN is_actual IS NULL THEN 'missing'
           WHEN is_declared IS NULL THEN 'extra'
           WHEN declared_type != actual_type THEN 'mistyped'
       END AS problem,
       declared_type, actual_type
FROM {_MATCHED_COLUMNS} WHERE problem IS NOT NULL
"""

SCHEMA_EVOLUTION_PLAN = rf"""
WITH pairs AS (
    SELECT *, actual_type || ' ' || declared_type AS pair,
           list_transform(regexp_extract_all(pair, '[0-9]+'), lambda n: try_cast(n AS BIGINT)) AS sizes,
           greatest(sizes[2], sizes[4]) AS scale,
           greatest(sizes[1] - sizes[2], sizes[3] - sizes[4]) + scale AS digits
    FROM {_MATCHED_COLUMNS} WHERE NOT is_view AND declared_type IS NOT NULL
),
planned AS (
    SELECT *, CASE
        WHEN is_actual IS NULL OR actual_type = declared_type THEN declared_type
        WHEN pair ~ '(tiny|small|big)?int (tiny|small|big)?int' THEN list_filter(
            ['bigint', 'int', 'smallint'], lambda kind: kind IN (actual_type, declared_type)
        )[1]
        WHEN pair ~ 'string varchar\(\d+\)|varchar\(\d+\) string' THEN 'string'
        WHEN pair ~ 'varchar\(\d+\) varchar\(\d+\)' THEN 'varchar(' || list_max(sizes) || ')'
        WHEN pair ~ 'decimal\(\d+,\d+\) decimal\(\d+,\d+\)' AND digits <= 38
            THEN 'decimal(' || digits || ',' || scale || ')'
    END AS new_type
    FROM pairs
)
SELECT relation_id, name AS column_name,
       CASE WHEN is_actual IS NULL THEN 'add' WHEN new_type IS NULL THEN 'conflict' ELSE 'widen' END
           AS action,
       new_type
FROM planned WHERE coalesce(new_type != actual_type, true)
"""

COMMENTS_TO_WRITE = f"""
SELECT relation_id, name AS column_name, column_comment AS old_comment, description AS new_comment
FROM {_MATCHED_COLUMNS}
WHERE is_actual AND description != '' AND description IS DISTINCT FROM column_comment
"""

EXPIRED_TABLES = """
SELECT relation_id, table_database, table_name, table_owner, effective_days,
       (idle // 86400000000 - (idle % 86400000000 < 0)::INTEGER)::BIGINT AS idle_days
FROM (
    SELECT *, coalesce(lifecycle_days, if(is_temporary, 1, NULL)) AS effective_days,
           epoch_us(TIMESTAMP '2024-03-05') - epoch_us(last_written_at) AS idle
    FROM catalog_relations WHERE NOT is_view
)
WHERE idle > effective_days::HUGEINT * 86400000000
"""


def _shortest_paths_sql(seed_edges: str, edges: str) -> str:
    """Build SQL for the minimum hops from each relation to the upstream ids in ``seed_edges``, traversing ``edges``."""
    return f"""(
        WITH RECURSIVE paths(reader, origin, hops) USING KEY (reader, origin) AS (
            SELECT DISTINCT relation_id, upstream_id, 1 FROM {seed_edges}
            UNION ALL
            SELECT DISTINCT relation_id, origin, hops + 1
            FROM paths JOIN {edges} ON upstream_id = reader
            WHERE NOT EXISTS (
                SELECT 1 FROM recurring.paths AS known
                WHERE known.reader = relation_id AND known.origin = paths.origin
            )
        )
        SELECT * FROM paths
    )"""


_REFS_TO_EXPIRED = f"""(
    SELECT * FROM model_refs WHERE upstream_id IN (SELECT relation_id FROM ({EXPIRED_TABLES}))
)"""

MODELS_AFFECTED_BY_EXPIRY = f"""
SELECT reader AS relation_id, count(*) AS n_overdue, min(hops) AS min_hops
FROM {_shortest_paths_sql(_REFS_TO_EXPIRED, "model_refs")} GROUP BY reader
"""

_VIEWS = "(SELECT relation_id FROM catalog_relations WHERE is_view)"
_VIEW_REFS = f"(SELECT * FROM model_refs WHERE relation_id IN {_VIEWS})"
_BASE_REFS = f"(SELECT * FROM {_VIEW_REFS} WHERE upstream_id NOT IN {_VIEWS})"

VIEW_BASE_TABLES = f"""
SELECT reader AS view_id, origin AS base_id, hops,
       origin NOT IN (SELECT relation_id FROM catalog_relations) AS is_missing
FROM {_shortest_paths_sql(_BASE_REFS, _VIEW_REFS)}
"""

BUILD_LEVELS = """
WITH RECURSIVE refs AS (
    SELECT DISTINCT * FROM model_refs
    WHERE relation_id != upstream_id
      AND relation_id IN (SELECT relation_id FROM catalog_relations)
      AND upstream_id IN (SELECT relation_id FROM catalog_relations)
),
reaches(reader, origin) AS (
    SELECT * FROM refs
    UNION
    SELECT relation_id, origin FROM reaches JOIN refs ON upstream_id = reader
),
stuck AS (SELECT reader FROM reaches WHERE origin IN (SELECT reader FROM reaches WHERE reader = origin)),
depths(node, depth) AS (
    SELECT relation_id, 0 FROM catalog_relations WHERE relation_id NOT IN (FROM stuck)
    UNION
    SELECT relation_id, depth + 1 FROM depths JOIN refs ON upstream_id = node
    WHERE relation_id NOT IN (FROM stuck)
)
SELECT relation_id, max(depth) AS build_level, build_level IS NULL AS blocked
FROM catalog_relations LEFT JOIN depths ON node = relation_id
GROUP BY relation_id
"""
