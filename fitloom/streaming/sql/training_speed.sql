SELECT coalesce(project, 'unknown') AS project, date_trunc('hour', logged_at) AS hour_start,
    count(DISTINCT run_id) AS n_runs, count(DISTINCT (run_id, epoch_no)) AS n_epochs, count(*) AS n_batches,
    sum(n_samples) / 3600 AS samples_per_second
FROM (SELECT DISTINCT * FROM batch_log) LEFT JOIN training_runs USING (run_id)
WHERE phase = 'train'
GROUP BY ALL
