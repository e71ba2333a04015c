-- Per owning team: tables, status counts and score of the health rows of its tables.
WITH health AS (@documentation_health@),
owners AS (SELECT DISTINCT table_catalog, table_schema, table_name, table_owner FROM catalog_tables),
h AS (
    SELECT o.table_owner, h.* FROM health h
    JOIN owners o USING (table_catalog, table_schema, table_name)
), g AS (
    SELECT table_owner,
           count(DISTINCT (table_catalog, table_schema, table_name)) AS tables,
           count(*) AS columns,
           count(*) FILTER (WHERE documentation_status = 'critical') AS critical,
           count(*) FILTER (WHERE documentation_status = 'column_pending') AS column_pending,
           count(*) FILTER (WHERE documentation_status = 'table_pending') AS table_pending,
           count(*) FILTER (WHERE documentation_status = 'documented') AS documented
    FROM h GROUP BY table_owner
)
SELECT table_owner, tables, columns, critical, column_pending, table_pending, documented,
       CAST((10000 * documented + 5000 * (column_pending + table_pending)) // columns AS BIGINT) AS score_bp
FROM g
