-- Live consumers storing a text-sourced identifier in a numeric type, with sources, columns and owner.
WITH p AS (@pii_type_parity@),
owners AS (SELECT lower(concat_ws('.', table_catalog, table_schema, table_name)) AS consumer_key,
                  min(table_owner) AS table_owner FROM catalog_tables GROUP BY 1)
SELECT p.consumer_key, count(DISTINCT p.source_key) AS sources,
       string_agg(DISTINCT p.consumer_column, ', ' ORDER BY p.consumer_column) AS lost_columns, o.table_owner
FROM p JOIN owners o ON o.consumer_key = p.consumer_key
WHERE p.status = 'lost'
GROUP BY p.consumer_key, o.table_owner
