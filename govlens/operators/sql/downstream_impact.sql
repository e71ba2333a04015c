-- Every key reachable from each lower-cased target within three edges, with least hops, liveness and
-- whether it has no edge to another key.
WITH RECURSIVE ev AS (@lineage_events@), lt AS (@live_table_types@),
edges AS (SELECT DISTINCT source_key, consumer_key FROM ev),
roots AS (SELECT DISTINCT lower(target_table) AS root_key FROM audit_targets),
r(root_key, table_key, hops) AS (
    SELECT root_key, root_key, 0 FROM roots
    UNION
    SELECT r.root_key, e.consumer_key, r.hops + 1 FROM r JOIN edges e ON e.source_key = r.table_key WHERE r.hops < 3
), best AS (
    SELECT root_key, table_key, min(hops) AS hops FROM r WHERE table_key <> root_key GROUP BY 1, 2
), onward AS (SELECT DISTINCT source_key FROM edges WHERE source_key <> consumer_key)
SELECT b.root_key, b.table_key, CAST(b.hops AS INTEGER) AS hops,
       b.table_key IN (SELECT table_key FROM lt) AS is_live,
       b.table_key NOT IN (SELECT source_key FROM onward) AS is_terminal
FROM best b
