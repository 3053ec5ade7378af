SELECT run_id, project, optimizer, learning_rate, batch_size, count(*) AS n_records,
    count(*) FILTER (loss IS NULL OR NOT isfinite(loss)) AS n_bad_loss,
    max(epoch_no) AS last_epoch, max(logged_at) AS last_logged_at
FROM (SELECT DISTINCT * FROM batch_log) LEFT JOIN training_runs USING (run_id)
GROUP BY run_id, project, optimizer, learning_rate, batch_size
