WITH phases AS (
    SELECT run_id, epoch_no, phase, max(logged_at) AS logged_at,
        CASE WHEN bool_and(isfinite(loss)) THEN avg(loss) END AS mean_loss,
        100 * sum(n_correct) / nullif(sum(n_samples) FILTER (n_correct IS NOT NULL), 0) AS accuracy
    FROM (SELECT DISTINCT * FROM batch_log)
    WHERE phase IN ('train', 'validation')
    GROUP BY run_id, epoch_no, phase
)
SELECT run_id, epoch_no,
    max(mean_loss) FILTER (phase = 'train') AS train_loss,
    max(accuracy) FILTER (phase = 'train') AS train_accuracy,
    max(mean_loss) FILTER (phase = 'validation') AS validation_loss,
    max(accuracy) FILTER (phase = 'validation') AS validation_accuracy,
    CASE WHEN max(logged_at) > started_at THEN epoch_no * 1e6 / date_diff('microsecond', started_at, max(logged_at)) END
        AS epochs_per_second
FROM phases JOIN training_runs USING (run_id)
WHERE epoch_no = 1 OR epoch_no % CASE WHEN validation_interval >= 1 THEN validation_interval ELSE 10 END = 0
GROUP BY run_id, epoch_no, started_at
