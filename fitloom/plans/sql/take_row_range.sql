SELECT row_number() OVER (ORDER BY logged_at, run_id, epoch_no, phase, batch_no) - 1 AS row_no,
    run_id, epoch_no, phase, batch_no, loss, logged_at
FROM (SELECT DISTINCT * FROM batch_log)
QUALIFY row_no - count(*) OVER () // 2 BETWEEN 0 AND 2047
