-- Every edge out of an identifier-holding key with the consumer's leading-zero status.
WITH ev AS (@lineage_events@), lt AS (@live_table_types@),
sp AS (@source_pii_profile@), cp AS (@consumer_pii_profile@),
e AS (SELECT source_key, consumer_key, min(consumer_table) AS consumer_table FROM ev GROUP BY 1, 2),
j AS (
    SELECT e.*, coalesce(sp.source_types, '-') AS source_types, cp.consumer_types AS cp_types,
           coalesce(cp.consumer_types, sp.source_types, '-') AS consumer_types,
           lt.table_key IS NOT NULL AS live
    FROM e JOIN sp ON sp.table_key = e.source_key
    LEFT JOIN cp ON cp.table_key = e.consumer_key
    LEFT JOIN lt ON lt.table_key = e.consumer_key
)
SELECT source_key, consumer_key, consumer_table, source_types, consumer_types,
       cp_types IS NULL AND source_types <> '-' AS profile_inherited,
       CASE WHEN NOT live THEN 'consumer_dropped'
            WHEN consumer_types = source_types THEN 'unchanged'
            WHEN consumer_types = 'STRING, STRING' THEN 'kept, kept'
            WHEN consumer_types = 'STRING, BIGINT' THEN 'kept, lost'
            WHEN consumer_types = 'BIGINT, STRING' THEN 'lost, kept'
            WHEN consumer_types = 'STRING' THEN 'kept'
            WHEN consumer_types = 'BIGINT' THEN 'lost'
            WHEN regexp_matches(lower(consumer_types), 'int|long|bigint|short|double|float|decimal|numeric') THEN 'lost'
            WHEN regexp_matches(lower(consumer_types), 'string|varchar|char') THEN 'kept'
            ELSE 'review' END AS status
FROM j
