-- The health rows of catalogs gold and silver with status critical or table_pending.
SELECT * FROM (@documentation_health@) h
WHERE table_catalog IN ('gold', 'silver') AND documentation_status IN ('critical', 'table_pending')
