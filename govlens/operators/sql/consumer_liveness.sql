-- Every edge with whether its consumer exists and the consumer's least table type.
WITH ev AS (@lineage_events@), lt AS (@live_table_types@),
e AS (SELECT source_key, consumer_key, min(consumer_table) AS consumer_table FROM ev GROUP BY 1, 2)
SELECT e.source_key, e.consumer_key, e.consumer_table, lt.table_key IS NOT NULL AS is_live,
       lt.table_type AS consumer_table_type
FROM e LEFT JOIN lt ON lt.table_key = e.consumer_key
