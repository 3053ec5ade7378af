WITH checkpoints AS (
    SELECT *, flatten(list_transform(layers, lambda layer: list_concat(layer.weight, layer.bias))) AS parameters
    FROM saved_models
)
SELECT project, run_name, checkpoint_id, epoch_no, saved_at,
    row_number() OVER (PARTITION BY project ORDER BY saved_at DESC, checkpoint_id DESC) = 1 AS is_latest,
    list_count(parameters) AS n_params,
    coalesce(list_sum(list_transform(parameters, lambda x: abs(x::DOUBLE))), 0) AS abs_sum
FROM checkpoints
QUALIFY row_number() OVER (PARTITION BY project, run_name ORDER BY saved_at DESC, checkpoint_id DESC) = 1
