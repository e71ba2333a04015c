-- Documentation health: one row per distinct table row and distinct column row sharing a table key,
-- outside excluded schemas, with placeholders for absent comments and the status of the pair.
WITH excluded AS (
    SELECT DISTINCT term FROM policy_terms WHERE rule_kind = 'excluded_schema'
), t AS (
    SELECT DISTINCT table_catalog, table_schema, table_name, comment,
           lower(concat_ws('.', table_catalog, table_schema, table_name)) AS table_key
    FROM catalog_tables
    WHERE table_schema IS NOT NULL AND table_schema NOT IN (SELECT term FROM excluded)
), c AS (
    SELECT DISTINCT column_name, data_type, comment,
           lower(concat_ws('.', table_catalog, table_schema, table_name)) AS table_key
    FROM catalog_columns
    WHERE table_schema IS NOT NULL AND table_schema NOT IN (SELECT term FROM excluded)
)
SELECT t.table_catalog, t.table_schema, t.table_name,
       coalesce(t.comment, '(missing)') AS table_comment,
       c.column_name, c.data_type,
       coalesce(c.comment, '(missing)') AS column_comment,
       CASE WHEN t.comment IS NULL AND c.comment IS NULL THEN 'critical'
            WHEN c.comment IS NULL THEN 'column_pending'
            WHEN t.comment IS NULL THEN 'table_pending'
            ELSE 'documented' END AS documentation_status
FROM t JOIN c ON t.table_key = c.table_key
