-- Per table key and personal-data class with evidence: name-matched columns and types, comment hits,
-- the reason and whether the key exists in the catalog.
WITH nterms AS (
    SELECT DISTINCT lower(term) AS term, pii_class FROM policy_terms WHERE rule_kind = 'column_name' AND pii_class IS NOT NULL
), cterms AS (
    SELECT DISTINCT lower(term) AS term, pii_class FROM policy_terms WHERE rule_kind = 'comment' AND pii_class IS NOT NULL
), c AS (
    SELECT lower(concat_ws('.', table_catalog, table_schema, table_name)) AS table_key, column_name,
           ordinal_position AS pos, CASE WHEN data_type = 'LONG' THEN 'BIGINT' ELSE data_type END AS dt, comment
    FROM catalog_columns
), nh AS (
    SELECT table_key, pii_class, column_name, pos, dt FROM (
        SELECT c.*, n.pii_class,
               row_number() OVER (PARTITION BY c.table_key, n.pii_class, c.column_name ORDER BY c.pos, c.dt) AS rn
        FROM c JOIN nterms n ON substr(lower(c.column_name), 1, 50) = n.term
    ) WHERE rn = 1
), np AS (
    SELECT table_key, pii_class,
           string_agg(column_name, ', ' ORDER BY pos, column_name) AS columns,
           string_agg(dt, ', ' ORDER BY pos, column_name) AS types
    FROM nh GROUP BY 1, 2
), ch AS (
    SELECT c.table_key, t.pii_class, count(DISTINCT c.column_name) AS comment_hits
    FROM c JOIN cterms t ON contains(lower(c.comment), t.term) GROUP BY 1, 2
), live AS (
    SELECT DISTINCT lower(concat_ws('.', table_catalog, table_schema, table_name)) AS k FROM catalog_tables
)
SELECT table_key, pii_class, np.columns, np.types, coalesce(ch.comment_hits, 0) AS comment_hits,
       CASE WHEN np.columns IS NOT NULL THEN 'column_name' ELSE 'comment' END AS reason,
       table_key IN (SELECT k FROM live) AS is_live
FROM np FULL JOIN ch USING (table_key, pii_class)
