-- Per catalog of the reached export table: exposures, distinct roots and tables, nearest hops.
WITH x AS (@export_exposure@)
SELECT split_part(table_key, '.', 1) AS catalog, count(*) AS exposures, count(DISTINCT root_key) AS roots,
       count(DISTINCT table_key) AS tables, CAST(min(hops) AS INTEGER) AS nearest
FROM x GROUP BY 1
