-- Columns whose whole lower-cased name equals a cpf column-name term, one row per table key and column.
WITH terms AS (
    SELECT DISTINCT lower(term) AS term FROM policy_terms WHERE rule_kind = 'column_name' AND pii_class = 'cpf'
), hits AS (
    SELECT lower(concat_ws('.', table_catalog, table_schema, table_name)) AS table_key,
           column_name, ordinal_position, data_type,
           row_number() OVER (PARTITION BY lower(concat_ws('.', table_catalog, table_schema, table_name)), column_name
                              ORDER BY ordinal_position, data_type) AS rn
    FROM catalog_columns WHERE lower(column_name) IN (SELECT term FROM terms)
)
SELECT table_key, column_name, ordinal_position, data_type FROM hits WHERE rn = 1
