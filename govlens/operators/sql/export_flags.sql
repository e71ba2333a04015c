-- Per distinct target string: whether its lower-cased name contains an export fragment.
WITH frags AS (SELECT DISTINCT lower(term) AS term FROM policy_terms WHERE rule_kind = 'export_fragment'),
t AS (SELECT DISTINCT target_table FROM audit_targets),
f AS (
    SELECT target_table, EXISTS (SELECT 1 FROM frags WHERE contains(lower(t.target_table), frags.term)) AS is_exported
    FROM t
)
SELECT target_table, is_exported, CASE WHEN is_exported THEN 'csv_or_api' ELSE '-' END AS export_channel FROM f
