-- Columns added, removed or retyped since the previous export of the same catalog, for tables that both exports list.
WITH dates AS (
    SELECT table_catalog, snapshot_date, lag(snapshot_date) OVER (PARTITION BY table_catalog ORDER BY snapshot_date) AS before
    FROM (SELECT DISTINCT table_catalog, snapshot_date FROM catalog_snapshots)
), t AS (
    SELECT DISTINCT snapshot_date, table_catalog, table_schema, table_name FROM catalog_snapshots
), pairs AS (
    SELECT n.*, d.before FROM t n JOIN dates d USING (table_catalog, snapshot_date)
    JOIN t o ON o.snapshot_date = d.before AND o.table_catalog = n.table_catalog AND o.table_schema = n.table_schema AND o.table_name = n.table_name
), c AS (
    SELECT snapshot_date, table_catalog, table_schema, table_name, u.column_name,
           min(CASE WHEN u.data_type = 'LONG' THEN 'BIGINT' ELSE u.data_type END) AS data_type
    FROM (SELECT snapshot_date, table_catalog, table_schema, table_name, unnest(columns) AS u FROM catalog_snapshots)
    WHERE u.column_name IS NOT NULL GROUP BY ALL
), old AS (
    SELECT p.snapshot_date, p.table_catalog, p.table_schema, p.table_name, c.column_name, c.data_type FROM pairs p
    JOIN c ON c.snapshot_date = p.before AND c.table_catalog = p.table_catalog AND c.table_schema = p.table_schema AND c.table_name = p.table_name
), new AS (
    SELECT c.* FROM pairs p JOIN c USING (snapshot_date, table_catalog, table_schema, table_name)
)
SELECT snapshot_date, table_catalog, table_schema, table_name, column_name,
       CASE WHEN old.snapshot_date IS NULL THEN 'added' WHEN new.snapshot_date IS NULL THEN 'removed' ELSE 'retyped' END AS change,
       old.data_type AS old_type, new.data_type AS new_type,
       coalesce(lower(column_name) IN (SELECT term FROM policy_terms WHERE rule_kind = 'column_name' AND pii_class = 'cpf')
           AND lower(old.data_type) IN ('string', 'varchar', 'char')
           AND lower(new.data_type) IN ('int', 'long', 'bigint', 'short', 'double', 'float', 'decimal', 'numeric'), false) AS loses_zeros
FROM old FULL JOIN new USING (snapshot_date, table_catalog, table_schema, table_name, column_name)
WHERE old.snapshot_date IS NULL OR new.snapshot_date IS NULL OR old.data_type IS DISTINCT FROM new.data_type
