-- Per table key: the greatest matching column comment and the number of matching columns.
WITH terms AS (
    SELECT DISTINCT lower(term) AS term FROM policy_terms WHERE rule_kind = 'comment' AND pii_class = 'cpf'
)
SELECT lower(concat_ws('.', table_catalog, table_schema, table_name)) AS table_key,
       max(comment) AS matched_comment, count(DISTINCT column_name) AS hits
FROM catalog_columns c
WHERE EXISTS (SELECT 1 FROM terms WHERE contains(lower(c.comment), terms.term))
GROUP BY 1
