-- Tables with missing comments, the most read ones first.
WITH h AS (
    SELECT table_catalog, table_schema, table_name,
           count_if(documentation_status IN ('critical', 'column_pending')) + max((documentation_status IN ('critical', 'table_pending'))::INT) AS comments_to_write
    FROM (@documentation_health@) WHERE documentation_status != 'documented' GROUP BY ALL
), o AS (
    SELECT table_catalog, table_schema, table_name, min(table_owner) AS table_owner FROM catalog_tables GROUP BY ALL
), r AS (
    SELECT lower(concat_ws('.', source_table_catalog, source_table_schema, source_table_name)) AS table_key,
           count(DISTINCT created_by) AS readers, count(DISTINCT record_id) AS reads
    FROM table_lineage WHERE source_table_name IS NOT NULL GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY coalesce(readers, 0) DESC, comments_to_write DESC, table_catalog, table_schema, table_name) AS rank,
       table_catalog, table_schema, table_name, table_owner, comments_to_write::BIGINT AS comments_to_write,
       coalesce(readers, 0) AS readers, coalesce(reads, 0) AS reads
FROM h JOIN o USING (table_catalog, table_schema, table_name)
LEFT JOIN r ON table_key = lower(concat_ws('.', table_catalog, table_schema, table_name))
