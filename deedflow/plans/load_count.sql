-- Rows fetched per load run, from the first run with landed rows onwards.
WITH c AS (SELECT run_id, count(*) AS rows_fetched FROM deal_rows GROUP BY run_id)
SELECT r.run_id, r.target_day, r.run_trigger, CAST(coalesce(c.rows_fetched, 0) AS BIGINT) AS rows_fetched
FROM load_runs r LEFT JOIN c USING (run_id)
WHERE r.started_at >= (SELECT min(started_at) FROM load_runs JOIN c USING (run_id))
