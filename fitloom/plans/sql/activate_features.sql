WITH sound AS (
    SELECT DISTINCT run_id, image_id, batch_no, main_scores::DOUBLE[] AS z
    FROM head_scores
    WHERE len(main_scores) = 10 AND len(list_filter(main_scores, lambda x: isfinite(x))) = 10
)
SELECT run_id, image_id,
    list_transform(z, lambda x: tanh(x)) AS tanh_values,
    list_transform(z, lambda x: (1 + tanh(x / 2)) / 2) AS sigmoid,
    list_transform(z, lambda x: CASE WHEN x > 40 THEN x ELSE ln(1 + exp(x)) END) AS softplus,
    list_transform(z, lambda x: greatest(x, 0)) AS relu,
    list_transform(z, lambda x: least(greatest(x, 0), 6)) AS relu6,
    list_transform(z, lambda x: CASE WHEN x > 0 THEN x ELSE exp(x) - 1 END) AS elu,
    list_transform(z, lambda x: CASE WHEN x > 0 THEN x ELSE 0.1 * x END) AS leaky_relu,
    list_transform(z, lambda x: CASE WHEN x > 0 THEN x ELSE x * 11 / 48 END) AS rrelu
FROM sound
