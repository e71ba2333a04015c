-- Each distinct target string fanned out to the edges leaving its key; one null row when none.
WITH ev AS (@lineage_events@),
e AS (SELECT source_key, consumer_key, min(consumer_table) AS consumer_table FROM ev GROUP BY 1, 2),
t AS (SELECT target_table, min(target_order) AS target_order FROM audit_targets GROUP BY target_table)
SELECT t.target_table, t.target_order, e.consumer_key, e.consumer_table
FROM t LEFT JOIN e ON e.source_key = lower(t.target_table)
