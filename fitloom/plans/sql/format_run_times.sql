WITH timed AS (
    SELECT *, abs(date_diff('microsecond', started_at, ended_at)) // 1000000 AS seconds FROM training_runs
)
SELECT run_id, concat_ws('_', optimizer, strftime(started_at, '%Y-%m-%d_%H-%M-%S')) AS run_label,
    printf('%s%d %02d:%02d:%02d', CASE WHEN ended_at < started_at THEN '-' ELSE '+' END,
        seconds // 86400, seconds % 86400 // 3600, seconds % 3600 // 60, seconds % 60) AS elapsed
FROM timed
