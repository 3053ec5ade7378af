WITH checks AS (
    SELECT run_id, epoch_no, avg(loss) AS mean_loss,
        100 * sum(n_correct) / nullif(sum(n_samples) FILTER (n_correct IS NOT NULL), 0) AS accuracy
    FROM (SELECT DISTINCT * FROM batch_log)
    WHERE phase = 'validation'
    GROUP BY run_id, epoch_no
    HAVING bool_and(isfinite(loss))
),
settings AS (
    SELECT run_id, project, unnest(['optimizer', 'normalization', 'dropout', 'weight_decay']) AS technique,
        unnest([optimizer, normalization, CASE dropout WHEN true THEN 'Dropout' WHEN false THEN 'No-Dropout' END,
            CASE WHEN isfinite(weight_decay) THEN printf('%.3f', weight_decay) END]) AS setting
    FROM training_runs
)
SELECT project, technique, setting, count(DISTINCT run_id) OVER tried AS n_runs, run_id AS best_run_id,
    epoch_no AS best_epoch, mean_loss AS best_loss, accuracy AS best_accuracy
FROM checks JOIN settings USING (run_id)
WHERE setting IS NOT NULL
WINDOW tried AS (PARTITION BY project, technique, setting)
QUALIFY row_number() OVER (tried ORDER BY mean_loss, run_id, epoch_no) = 1
