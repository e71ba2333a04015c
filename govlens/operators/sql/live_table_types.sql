-- Per existing table key: its least table type.
SELECT lower(concat_ws('.', table_catalog, table_schema, table_name)) AS table_key, min(table_type) AS table_type
FROM catalog_tables GROUP BY 1
