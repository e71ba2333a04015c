-- Status counts and score in basis points per table, schema, catalog and overall.
WITH health AS (@documentation_health@),
g AS (
    SELECT table_catalog, table_schema, table_name,
           GROUPING(table_catalog, table_schema, table_name) AS gid,
           count(*) AS columns,
           count(*) FILTER (WHERE documentation_status = 'critical') AS critical,
           count(*) FILTER (WHERE documentation_status = 'column_pending') AS column_pending,
           count(*) FILTER (WHERE documentation_status = 'table_pending') AS table_pending,
           count(*) FILTER (WHERE documentation_status = 'documented') AS documented
    FROM health
    GROUP BY ROLLUP (table_catalog, table_schema, table_name)
)
SELECT CASE gid WHEN 0 THEN 'table' WHEN 1 THEN 'schema' WHEN 3 THEN 'catalog' ELSE 'all' END AS level,
       table_catalog, table_schema, table_name, columns, critical, column_pending, table_pending, documented,
       CAST((10000 * documented + 5000 * (column_pending + table_pending)) // columns AS BIGINT) AS score_bp
FROM g
