SELECT run_id, epoch_no, phase, count(*) AS n_batches, sum(n_samples)::BIGINT AS n_samples,
    CASE WHEN bool_and(isfinite(loss)) THEN avg(loss) END AS loss,
    CASE WHEN bool_and(isfinite(loss))
        THEN sum(loss::DOUBLE * n_samples) / nullif(sum(n_samples) FILTER (loss IS NOT NULL), 0) END AS sample_loss,
    100 * sum(n_correct) / nullif(sum(n_samples) FILTER (n_correct IS NOT NULL), 0) AS accuracy
FROM (SELECT DISTINCT * FROM batch_log)
GROUP BY run_id, epoch_no, phase
