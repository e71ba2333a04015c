-- Per table: whether every health row is documented, and the comments still to write.
WITH health AS (@documentation_health@)
SELECT table_catalog, table_schema, table_name, count(*) AS columns,
       bool_and(documentation_status = 'documented') AS is_ready,
       CAST(count(*) FILTER (WHERE documentation_status IN ('critical', 'column_pending'))
            + max(CASE WHEN documentation_status IN ('critical', 'table_pending') THEN 1 ELSE 0 END) AS BIGINT)
           AS comments_to_write
FROM health GROUP BY table_catalog, table_schema, table_name
