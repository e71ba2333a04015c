-- For each column without a comment, the comment that most feeding tables give a column of the same name.
WITH h AS (
    SELECT DISTINCT table_catalog, table_schema, table_name, column_name,
           lower(concat_ws('.', table_catalog, table_schema, table_name)) AS consumer_key, lower(column_name) AS name
    FROM (@documentation_health@) WHERE documentation_status IN ('critical', 'column_pending')
), feeds AS (
    SELECT DISTINCT lower(concat_ws('.', source_table_catalog, source_table_schema, source_table_name)) AS source_key,
           lower(concat_ws('.', target_table_catalog, target_table_schema, target_table_name)) AS consumer_key
    FROM table_lineage WHERE source_table_name IS NOT NULL AND target_table_name IS NOT NULL
), texts AS (
    SELECT DISTINCT lower(concat_ws('.', table_catalog, table_schema, table_name)) AS source_key, lower(column_name) AS name, comment
    FROM catalog_columns WHERE regexp_matches(comment, '[^\s\x{0B}\x{85}\p{Z}]')
), n AS (
    SELECT table_catalog, table_schema, table_name, column_name, comment, count(DISTINCT source_key) AS tables
    FROM h JOIN feeds USING (consumer_key) JOIN texts USING (source_key, name)
    WHERE source_key != consumer_key GROUP BY ALL
)
SELECT table_catalog, table_schema, table_name, column_name, first(comment ORDER BY tables DESC, comment) AS suggested_comment,
       max(tables) AS feeding_tables, count(*) - 1 AS other_texts
FROM n GROUP BY ALL
