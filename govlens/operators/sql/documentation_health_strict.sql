-- Documentation health where a comment counts only when it holds a character other than Unicode white space.
WITH excluded AS (
    SELECT DISTINCT term FROM policy_terms WHERE rule_kind = 'excluded_schema'
), t AS (
    SELECT DISTINCT table_catalog, table_schema, table_name, comment,
           coalesce(regexp_matches(comment, '[^\s\v\x{85}\p{Z}]'), false) AS present,
           lower(concat_ws('.', table_catalog, table_schema, table_name)) AS table_key
    FROM catalog_tables
    WHERE table_schema IS NOT NULL AND table_schema NOT IN (SELECT term FROM excluded)
), c AS (
    SELECT DISTINCT column_name, data_type, comment,
           coalesce(regexp_matches(comment, '[^\s\v\x{85}\p{Z}]'), false) AS present,
           lower(concat_ws('.', table_catalog, table_schema, table_name)) AS table_key
    FROM catalog_columns
    WHERE table_schema IS NOT NULL AND table_schema NOT IN (SELECT term FROM excluded)
)
SELECT t.table_catalog, t.table_schema, t.table_name,
       CASE WHEN t.present THEN t.comment ELSE '(missing)' END AS table_comment,
       c.column_name, c.data_type,
       CASE WHEN c.present THEN c.comment ELSE '(missing)' END AS column_comment,
       CASE WHEN NOT t.present AND NOT c.present THEN 'critical'
            WHEN NOT c.present THEN 'column_pending'
            WHEN NOT t.present THEN 'table_pending'
            ELSE 'documented' END AS documentation_status
FROM t JOIN c ON t.table_key = c.table_key
