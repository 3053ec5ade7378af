WITH RECURSIVE checks AS (
    SELECT run_id, epoch_no, CASE WHEN bool_and(isfinite(loss)) THEN avg(loss) END AS mean_loss,
        row_number() OVER (PARTITION BY run_id ORDER BY epoch_no) AS check_no,
        CASE WHEN patience >= 1 THEN patience ELSE 10 END AS allowed_misses
    FROM (SELECT DISTINCT * FROM batch_log) LEFT JOIN training_runs USING (run_id)
    WHERE phase = 'validation'
    GROUP BY run_id, epoch_no, patience
),
walk AS (
    SELECT run_id, check_no, epoch_no, allowed_misses, epoch_no AS best_epoch, mean_loss AS best_loss, 0 AS misses
    FROM checks
    WHERE check_no = 1
    UNION ALL
    SELECT checks.run_id, checks.check_no, checks.epoch_no, checks.allowed_misses,
        CASE WHEN mean_loss < best_loss - 0.0001 THEN checks.epoch_no ELSE best_epoch END,
        CASE WHEN mean_loss < best_loss - 0.0001 THEN mean_loss ELSE best_loss END,
        CASE WHEN mean_loss < best_loss - 0.0001 THEN 0 ELSE misses + 1 END
    FROM walk JOIN checks ON checks.run_id = walk.run_id AND checks.check_no = walk.check_no + 1
    WHERE misses < walk.allowed_misses
)
SELECT run_id, best_epoch, best_loss, CASE WHEN misses = allowed_misses THEN epoch_no END AS stop_epoch,
    check_no::INTEGER AS n_checks
FROM walk
QUALIFY check_no = max(check_no) OVER (PARTITION BY run_id)
