-- Per table key and column: normalised type (LONG written BIGINT) and its type family by substring.
WITH c AS (
    SELECT lower(concat_ws('.', table_catalog, table_schema, table_name)) AS table_key, column_name,
           min(CASE WHEN data_type = 'LONG' THEN 'BIGINT' ELSE data_type END) AS data_type
    FROM catalog_columns GROUP BY 1, 2
)
SELECT table_key, column_name, data_type,
       CASE WHEN data_type IS NULL THEN 'other'
            WHEN regexp_matches(lower(data_type), 'int|long|bigint|short|double|float|decimal|numeric') THEN 'numeric'
            WHEN regexp_matches(lower(data_type), 'string|varchar|char') THEN 'text'
            ELSE 'other' END AS type_family
FROM c
