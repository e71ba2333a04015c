-- Per lower-cased catalog and normalised type: distinct columns and tables, and the type family.
WITH c AS (
    SELECT DISTINCT lower(table_catalog) AS catalog,
           CASE WHEN data_type = 'LONG' THEN 'BIGINT' ELSE data_type END AS data_type,
           lower(concat_ws('.', table_catalog, table_schema, table_name)) AS table_key, column_name
    FROM catalog_columns
)
SELECT catalog, data_type,
       CASE WHEN data_type IS NULL THEN 'other'
            WHEN regexp_matches(lower(data_type), 'int|long|bigint|short|double|float|decimal|numeric') THEN 'numeric'
            WHEN regexp_matches(lower(data_type), 'string|varchar|char') THEN 'text'
            ELSE 'other' END AS type_family,
       count(*) AS columns, count(DISTINCT table_key) AS tables
FROM c GROUP BY catalog, data_type
