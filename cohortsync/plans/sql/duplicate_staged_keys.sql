-- Registry ids staged more than once, with their distinct-row counts.
SELECT adrc_long_id, sum(n)::BIGINT AS n_rows, count(*)::BIGINT AS n_distinct
FROM (SELECT *, count(*) AS n FROM staged_subjects GROUP BY ALL)
GROUP BY adrc_long_id HAVING sum(n) > 1
