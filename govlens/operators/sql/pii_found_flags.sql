-- Per distinct target string: identifier evidence on its key and the reason.
WITH sp AS (@source_pii_profile@),
t AS (SELECT DISTINCT target_table FROM audit_targets)
SELECT t.target_table,
       coalesce(sp.source_columns IS NOT NULL OR sp.matched_comment IS NOT NULL, false) AS pii_found,
       CASE WHEN sp.source_columns IS NOT NULL THEN 'column_name'
            WHEN sp.matched_comment IS NOT NULL THEN 'comment: ''' || sp.matched_comment || ''''
            ELSE '-' END AS match_reason
FROM t LEFT JOIN sp ON sp.table_key = lower(t.target_table)
