-- Per target: consumers and how many keep, lose, drop or leave unchanged their identifier types.
WITH a AS (@pii_consumer_audit@)
SELECT target_table, bool_or(pii_found) AS pii_found, bool_or(is_exported) AS is_exported,
       count(*) FILTER (WHERE consumer_table <> '-') AS consumers,
       count(*) FILTER (WHERE consumer_table <> '-' AND leading_zero_status = 'unchanged') AS unchanged,
       count(*) FILTER (WHERE consumer_table <> '-' AND leading_zero_status = 'consumer_dropped') AS dropped,
       count(*) FILTER (WHERE consumer_table <> '-' AND leading_zero_status = 'review') AS review,
       count(*) FILTER (WHERE consumer_table <> '-' AND contains(leading_zero_status, 'lost')) AS lost,
       count(*) FILTER (WHERE consumer_table <> '-' AND contains(leading_zero_status, 'kept')
                        AND NOT contains(leading_zero_status, 'lost')) AS kept
FROM a GROUP BY target_table
