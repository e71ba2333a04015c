-- Source rows per leading-zero status; all four statuses present.
WITH v AS (@leading_zero_verdicts@),
labels(status) AS (VALUES ('missing'), ('intact'), ('zeros_lost'), ('changed'))
SELECT l.status, count(v.status) AS rows FROM labels l LEFT JOIN v USING (status) GROUP BY l.status
