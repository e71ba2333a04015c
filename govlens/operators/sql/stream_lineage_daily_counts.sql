-- Per event date and workspace: distinct events, table and path events, and distinct table edges.
WITH e AS (SELECT DISTINCT * FROM table_lineage),
k AS (
    SELECT *, source_table_name IS NOT NULL AND target_table_name IS NOT NULL AS is_table,
           lower(concat_ws('.', source_table_catalog, source_table_schema, source_table_name)) AS sk,
           lower(concat_ws('.', target_table_catalog, target_table_schema, target_table_name)) AS tk
    FROM e
)
SELECT event_date, workspace_id, count(*) AS events,
       count(*) FILTER (WHERE is_table) AS table_events,
       count(*) FILTER (WHERE source_path IS NOT NULL OR target_path IS NOT NULL) AS path_events,
       count(DISTINCT CASE WHEN is_table THEN (sk, tk) END) AS edges
FROM k GROUP BY event_date, workspace_id
