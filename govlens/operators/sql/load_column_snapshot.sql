-- One row per distinct column row with its table key and whether no table row has that key.
WITH c AS (SELECT DISTINCT * FROM catalog_columns),
keys AS (SELECT DISTINCT lower(concat_ws('.', table_catalog, table_schema, table_name)) AS k FROM catalog_tables)
SELECT lower(concat_ws('.', table_catalog, table_schema, table_name)) AS table_key,
       table_catalog, table_schema, table_name, column_name, ordinal_position, data_type, full_data_type,
       is_nullable, comment,
       lower(concat_ws('.', table_catalog, table_schema, table_name)) NOT IN (SELECT k FROM keys) AS is_orphan
FROM c
