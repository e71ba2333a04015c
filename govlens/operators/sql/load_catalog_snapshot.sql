-- One row per distinct table row with its key and the number of spellings of that key.
WITH t AS (SELECT DISTINCT * FROM catalog_tables)
SELECT lower(concat_ws('.', table_catalog, table_schema, table_name)) AS table_key,
       table_catalog, table_schema, table_name, table_type, comment, table_owner, data_source_format,
       created, last_altered,
       count(*) OVER (PARTITION BY lower(concat_ws('.', table_catalog, table_schema, table_name))) AS key_spellings
FROM t
