-- Edges per pair of lower-cased source and consumer catalogs, and those leaving identifier holders.
WITH sp AS (@source_pii_profile@),
e AS (
    SELECT DISTINCT lower(concat_ws('.', source_table_catalog, source_table_schema, source_table_name)) AS source_key,
           lower(concat_ws('.', target_table_catalog, target_table_schema, target_table_name)) AS consumer_key,
           lower(source_table_catalog) AS source_catalog, lower(target_table_catalog) AS consumer_catalog
    FROM table_lineage WHERE source_table_name IS NOT NULL AND target_table_name IS NOT NULL
)
SELECT source_catalog, consumer_catalog, count(*) AS edges,
       count(*) FILTER (WHERE source_key IN (SELECT table_key FROM sp)) AS pii_edges,
       count(DISTINCT consumer_key) AS consumers
FROM e GROUP BY source_catalog, consumer_catalog
