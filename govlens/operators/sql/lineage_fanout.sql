-- Per source key: distinct other consumers, live and dropped ones, self-loop and distinct events.
WITH ev AS (@lineage_events@), lt AS (@live_table_types@),
e AS (SELECT DISTINCT source_key, consumer_key FROM ev),
g AS (
    SELECT e.source_key,
           count(*) FILTER (WHERE e.consumer_key <> e.source_key) AS consumers,
           count(*) FILTER (WHERE e.consumer_key <> e.source_key AND lt.table_key IS NOT NULL) AS live_consumers,
           count(*) FILTER (WHERE e.consumer_key <> e.source_key AND lt.table_key IS NULL) AS dropped_consumers,
           bool_or(e.consumer_key = e.source_key) AS self_loop
    FROM e LEFT JOIN lt ON lt.table_key = e.consumer_key GROUP BY e.source_key
), n AS (SELECT source_key, count(DISTINCT record_id) AS events FROM ev GROUP BY source_key)
SELECT g.source_key, consumers, live_consumers, dropped_consumers, self_loop, events FROM g JOIN n USING (source_key)
