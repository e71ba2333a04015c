-- One row per input, issue, table key and item, with the count of the defect.
WITH t AS (SELECT *, lower(concat_ws('.', table_catalog, table_schema, table_name)) AS k FROM catalog_tables),
c AS (SELECT *, lower(concat_ws('.', table_catalog, table_schema, table_name)) AS k FROM catalog_columns),
issues AS (
    SELECT 'catalog_tables' AS input, 'repeated_row' AS issue, k AS table_key, '-' AS item, count(*) AS n
    FROM t GROUP BY table_catalog, table_schema, table_name, table_type, comment, table_owner,
                    data_source_format, created, last_altered, k HAVING count(*) > 1
    UNION ALL
    SELECT 'catalog_columns', 'repeated_row', k, column_name, count(*)
    FROM c GROUP BY table_catalog, table_schema, table_name, column_name, ordinal_position, data_type,
                    full_data_type, is_nullable, comment, k HAVING count(*) > 1
    UNION ALL
    SELECT 'catalog_tables', 'null_name_part', k, '-', 1 FROM t
    WHERE table_catalog IS NULL OR table_schema IS NULL OR table_name IS NULL
    UNION ALL
    SELECT 'catalog_columns', 'null_name_part', k, '-', 1 FROM c
    WHERE table_catalog IS NULL OR table_schema IS NULL OR table_name IS NULL
    UNION ALL
    SELECT 'catalog_tables', 'key_collision', k, '-', count(*) FROM (SELECT DISTINCT k, table_catalog, table_schema, table_name FROM t)
    GROUP BY k HAVING count(*) > 1
    UNION ALL
    SELECT 'catalog_columns', 'key_collision', k, '-', count(*) FROM (SELECT DISTINCT k, table_catalog, table_schema, table_name FROM c)
    GROUP BY k HAVING count(*) > 1
    UNION ALL
    SELECT 'catalog_tables', 'dotted_name', k, '-', 1 FROM t
    WHERE contains(table_catalog, '.') OR contains(table_schema, '.') OR contains(table_name, '.')
    UNION ALL
    SELECT 'catalog_columns', 'dotted_name', k, '-', 1 FROM c
    WHERE contains(table_catalog, '.') OR contains(table_schema, '.') OR contains(table_name, '.')
    UNION ALL
    SELECT 'catalog_columns', 'duplicate_column', k, lower(column_name), count(*) FROM (SELECT DISTINCT * FROM c)
    GROUP BY k, lower(column_name) HAVING count(*) > 1
)
SELECT input, issue, table_key, item, CAST(sum(n) AS BIGINT) AS count FROM issues GROUP BY ALL
