-- Per flow between two tables, how the delivered identifiers compare with the source's, each row counted once.
WITH d AS (
    SELECT lower(source_table) AS source_key, lower(consumer_table) AS consumer_key, row_key, d.cpf AS got, r.cpf AS sent
    FROM identifier_deliveries d JOIN identifier_rows r USING (row_key)
), s AS (
    SELECT source_key, consumer_key, row_key,
           CASE WHEN count(got) = 0 THEN 'missing'
                WHEN count_if(got = sent) > 0 THEN 'intact'
                WHEN count_if(sent LIKE '0%' AND got = ltrim(sent, '0')) > 0 THEN 'zeros_lost'
                ELSE 'changed' END AS status
    FROM d GROUP BY ALL
), known AS (
    SELECT DISTINCT lower(concat_ws('.', source_table_catalog, source_table_schema, source_table_name)) AS source_key,
           lower(concat_ws('.', target_table_catalog, target_table_schema, target_table_name)) AS consumer_key
    FROM table_lineage WHERE source_table_name IS NOT NULL AND target_table_name IS NOT NULL
)
SELECT source_key, consumer_key, count(*) AS rows, count_if(status = 'intact') AS intact, count_if(status = 'zeros_lost') AS zeros_lost,
       count_if(status = 'changed') AS changed, count_if(status = 'missing') AS missing,
       (source_key, consumer_key) IN (SELECT (source_key, consumer_key) FROM known) AS in_lineage
FROM s GROUP BY source_key, consumer_key
