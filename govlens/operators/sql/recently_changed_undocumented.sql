-- Business tables without a comment altered within thirty days of the newest change.
WITH excluded AS (
    SELECT DISTINCT term FROM policy_terms WHERE rule_kind = 'excluded_schema'
), ref AS (SELECT max(last_altered) AS ref FROM catalog_tables),
t AS (
    SELECT DISTINCT table_catalog, table_schema, table_name, table_owner, comment, last_altered
    FROM catalog_tables
    WHERE table_schema IS NOT NULL AND table_schema NOT IN (SELECT term FROM excluded)
)
SELECT lower(concat_ws('.', table_catalog, table_schema, table_name)) AS table_key,
       table_catalog, table_schema, table_name, table_owner, last_altered,
       CAST((epoch_us(ref) - epoch_us(last_altered)) // 86400000000 AS INTEGER) AS days_ago
FROM t, ref
WHERE comment IS NULL AND epoch_us(ref) - epoch_us(last_altered) <= 30 * 86400000000
