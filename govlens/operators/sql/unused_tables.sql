-- Business table keys never named at either end of a logged event.
WITH excluded AS (SELECT DISTINCT term FROM policy_terms WHERE rule_kind = 'excluded_schema'),
used AS (
    SELECT lower(concat_ws('.', source_table_catalog, source_table_schema, source_table_name)) AS k
    FROM table_lineage WHERE source_table_name IS NOT NULL
    UNION
    SELECT lower(concat_ws('.', target_table_catalog, target_table_schema, target_table_name))
    FROM table_lineage WHERE target_table_name IS NOT NULL
), t AS (
    SELECT lower(concat_ws('.', table_catalog, table_schema, table_name)) AS table_key, *
    FROM catalog_tables
    WHERE table_schema IS NOT NULL AND table_schema NOT IN (SELECT term FROM excluded)
)
SELECT table_key, min(table_type) AS table_type, min(table_owner) AS table_owner,
       max(last_altered) AS last_altered, bool_or(comment IS NOT NULL) AS has_comment
FROM t WHERE table_key NOT IN (SELECT k FROM used)
GROUP BY table_key
