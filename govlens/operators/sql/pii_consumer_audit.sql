-- The audit: per distinct target string and direct consumer key, evidence, liveness, types,
-- leading-zero status and export flag; one row with consumer '-' when the target has no consumer.
WITH ev AS (@lineage_events@), lt AS (@live_table_types@),
sp AS (@source_pii_profile@), cp AS (@consumer_pii_profile@), ex AS (@export_flags@),
e AS (SELECT source_key, consumer_key, min(consumer_table) AS consumer_table FROM ev GROUP BY 1, 2),
t AS (SELECT target_table, min(target_order) AS target_order FROM audit_targets GROUP BY target_table),
j AS (
    SELECT t.target_table, t.target_order, e.consumer_key, e.consumer_table,
           sp.source_columns, sp.source_types, sp.matched_comment,
           cp.consumer_columns AS cp_columns, cp.consumer_types AS cp_types, lt.table_type AS ctype,
           ex.is_exported, ex.export_channel
    FROM t LEFT JOIN e ON e.source_key = lower(t.target_table)
    LEFT JOIN sp ON sp.table_key = lower(t.target_table)
    LEFT JOIN cp ON cp.table_key = e.consumer_key
    LEFT JOIN lt ON lt.table_key = e.consumer_key
    LEFT JOIN ex ON ex.target_table = t.target_table
), k AS (
    SELECT *, coalesce(source_types, '-') AS src_types,
           coalesce(cp_types, source_types, '-') AS cons_types
    FROM j
)
SELECT target_table,
       source_columns IS NOT NULL OR matched_comment IS NOT NULL AS pii_found,
       CASE WHEN source_columns IS NOT NULL THEN 'column_name'
            WHEN matched_comment IS NOT NULL THEN 'comment: ''' || matched_comment || ''''
            ELSE '-' END AS match_reason,
       coalesce(source_columns, '-') AS source_columns,
       src_types AS source_types,
       coalesce(consumer_table, '-') AS consumer_table,
       coalesce(ctype, '-') AS consumer_table_type,
       cons_types AS consumer_types,
       coalesce(cp_columns, source_columns, '-') AS consumer_columns,
       CASE WHEN consumer_key IS NULL THEN '-'
            WHEN ctype IS NULL THEN 'consumer_dropped'
            WHEN cons_types = src_types THEN 'unchanged'
            WHEN cons_types = 'STRING, STRING' THEN 'kept, kept'
            WHEN cons_types = 'STRING, BIGINT' THEN 'kept, lost'
            WHEN cons_types = 'BIGINT, STRING' THEN 'lost, kept'
            WHEN cons_types = 'STRING' THEN 'kept'
            WHEN cons_types = 'BIGINT' THEN 'lost'
            WHEN regexp_matches(lower(cons_types), 'int|long|bigint|short|double|float|decimal|numeric') THEN 'lost'
            WHEN regexp_matches(lower(cons_types), 'string|varchar|char') THEN 'kept'
            ELSE 'review' END AS leading_zero_status,
       is_exported, export_channel,
       cp_types IS NULL AND source_types IS NOT NULL AS profile_inherited
FROM k
