-- Per edge and consumer identifier column: its type against the matching source column's type.
WITH ev AS (@lineage_events@),
terms AS (SELECT DISTINCT lower(term) AS term FROM policy_terms WHERE rule_kind = 'column_name' AND pii_class = 'cpf'),
c AS (
    SELECT lower(concat_ws('.', table_catalog, table_schema, table_name)) AS table_key, column_name,
           ordinal_position AS pos, data_type FROM catalog_columns
), src AS (
    SELECT table_key, column_name, pos, CASE WHEN data_type = 'LONG' THEN 'BIGINT' ELSE data_type END AS dt FROM (
        SELECT *, row_number() OVER (PARTITION BY table_key, column_name ORDER BY pos, data_type) AS rn
        FROM c WHERE substr(lower(column_name), 1, 50) IN (SELECT term FROM terms)) WHERE rn = 1
), cons AS (
    SELECT table_key, column_name, CASE WHEN data_type = 'LONG' THEN 'BIGINT' ELSE data_type END AS dt FROM (
        SELECT *, row_number() OVER (PARTITION BY table_key, column_name ORDER BY pos, data_type) AS rn
        FROM c WHERE lower(column_name) IN (SELECT term FROM terms)) WHERE rn = 1
), edges AS (SELECT DISTINCT source_key, consumer_key FROM ev),
pairs AS (
    SELECT e.source_key, e.consumer_key, k.column_name AS consumer_column, k.dt AS consumer_type
    FROM edges e JOIN cons k ON k.table_key = e.consumer_key
), picked AS (
    SELECT p.*, s.column_name AS source_column, s.dt AS source_type,
           row_number() OVER (PARTITION BY p.source_key, p.consumer_key, p.consumer_column
                              ORDER BY lower(s.column_name) = lower(p.consumer_column) DESC, s.pos, s.column_name, s.dt) AS rn
    FROM pairs p JOIN src s ON s.table_key = p.source_key
), fam AS (
    SELECT *,
           CASE WHEN lower(source_type) IN ('int', 'long', 'bigint', 'short', 'double', 'float', 'decimal', 'numeric') THEN 'numeric'
                WHEN lower(source_type) IN ('string', 'varchar', 'char') THEN 'text' ELSE 'other' END AS sf,
           CASE WHEN lower(consumer_type) IN ('int', 'long', 'bigint', 'short', 'double', 'float', 'decimal', 'numeric') THEN 'numeric'
                WHEN lower(consumer_type) IN ('string', 'varchar', 'char') THEN 'text' ELSE 'other' END AS cf
    FROM picked WHERE rn = 1
)
SELECT source_key, consumer_key, consumer_column, consumer_type, source_column, source_type,
       CASE WHEN source_type IS NOT DISTINCT FROM consumer_type THEN 'unchanged'
            WHEN sf = 'numeric' THEN 'lost_upstream'
            WHEN sf = 'text' AND cf = 'numeric' THEN 'lost'
            WHEN sf = 'text' AND cf = 'text' THEN 'kept'
            ELSE 'review' END AS status
FROM fam
