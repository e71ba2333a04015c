-- Business tables: distinct table rows outside excluded schemas, keyed, with whether a comment is set.
WITH excluded AS (
    SELECT DISTINCT term FROM policy_terms WHERE rule_kind = 'excluded_schema'
)
SELECT DISTINCT lower(concat_ws('.', table_catalog, table_schema, table_name)) AS table_key,
       table_catalog, table_schema, table_name, table_type, comment,
       comment IS NOT NULL AS has_comment
FROM catalog_tables
WHERE table_schema IS NOT NULL AND table_schema NOT IN (SELECT term FROM excluded)
