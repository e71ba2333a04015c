-- Impact rows from identifier-holding roots to live tables whose key contains an export fragment.
WITH di AS (@downstream_impact@), sp AS (@source_pii_profile@),
frags AS (SELECT DISTINCT lower(term) AS term FROM policy_terms WHERE rule_kind = 'export_fragment')
SELECT di.root_key, di.table_key, min(di.hops) AS hops, min(f.term) AS fragment
FROM di JOIN frags f ON contains(di.table_key, f.term)
WHERE di.is_live AND di.root_key IN (SELECT table_key FROM sp)
GROUP BY di.root_key, di.table_key
