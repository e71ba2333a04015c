-- Per table key with evidence: name-matched columns (first 50 characters) and their normalised types in
-- position order, and the greatest column comment mentioning a term.
WITH nterms AS (
    SELECT DISTINCT lower(term) AS term FROM policy_terms WHERE rule_kind = 'column_name' AND pii_class = 'cpf'
), cterms AS (
    SELECT DISTINCT lower(term) AS term FROM policy_terms WHERE rule_kind = 'comment' AND pii_class = 'cpf'
), c AS (
    SELECT lower(concat_ws('.', table_catalog, table_schema, table_name)) AS table_key, column_name,
           ordinal_position AS pos, CASE WHEN data_type = 'LONG' THEN 'BIGINT' ELSE data_type END AS dt, comment
    FROM catalog_columns
), nh AS (
    SELECT table_key, column_name, pos, dt FROM (
        SELECT *, row_number() OVER (PARTITION BY table_key, column_name ORDER BY pos, dt) AS rn
        FROM c WHERE substr(lower(column_name), 1, 50) IN (SELECT term FROM nterms)
    ) WHERE rn = 1
), np AS (
    SELECT table_key,
           string_agg(column_name, ', ' ORDER BY pos, column_name) AS source_columns,
           string_agg(dt, ', ' ORDER BY pos, column_name) AS source_types
    FROM nh GROUP BY table_key
), ch AS (
    SELECT table_key, max(comment) AS matched_comment FROM c
    WHERE EXISTS (SELECT 1 FROM cterms WHERE contains(lower(c.comment), cterms.term))
    GROUP BY table_key
)
SELECT table_key, np.source_columns, np.source_types, ch.matched_comment
FROM np FULL JOIN ch USING (table_key)
