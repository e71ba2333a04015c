-- Per table key: columns whose whole lower-cased name is a cpf term, with normalised types, in position order.
WITH nterms AS (
    SELECT DISTINCT lower(term) AS term FROM policy_terms WHERE rule_kind = 'column_name' AND pii_class = 'cpf'
), nh AS (
    SELECT table_key, column_name, pos, dt FROM (
        SELECT lower(concat_ws('.', table_catalog, table_schema, table_name)) AS table_key, column_name,
               ordinal_position AS pos, CASE WHEN data_type = 'LONG' THEN 'BIGINT' ELSE data_type END AS dt,
               row_number() OVER (PARTITION BY lower(concat_ws('.', table_catalog, table_schema, table_name)), column_name
                                  ORDER BY ordinal_position, CASE WHEN data_type = 'LONG' THEN 'BIGINT' ELSE data_type END) AS rn
        FROM catalog_columns WHERE lower(column_name) IN (SELECT term FROM nterms)
    ) WHERE rn = 1
)
SELECT table_key,
       string_agg(column_name, ', ' ORDER BY pos, column_name) AS consumer_columns,
       string_agg(dt, ', ' ORDER BY pos, column_name) AS consumer_types
FROM nh GROUP BY table_key
