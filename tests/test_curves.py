import pytest

from fitloom.operators.curves import replay_early_stopping, aggregate_batch_metrics


@pytest.mark.parametrize("spacing", [1, 40_000])
def test_early_stopping_ignores_small_improvements_across_epoch_ranges(spark, spacing):
    losses = [1.0, 0.94, 0.88, 0.87, 0.86, 0.1]
    long_run_rows = [
        (1, spacing * check_no, loss) for check_no, loss in enumerate(losses, 1)
    ]
    losses_df = spark.createDataFrame(
        [*long_run_rows, (2, 1, None), (2, 2, 0.5)],
        "run_id bigint, epoch_no int, loss double",
    )
    decisions_df = replay_early_stopping(
        losses_df, spark.sql("SELECT 1L AS run_id, 2 AS patience"), min_improvement=0.1
    )
    assert sorted(decisions_df.collect()) == [
        (1, 3 * spacing, 0.88, 5 * spacing, 5),
        (2, 1, None, None, 2),
    ]


def test_partial_batch_has_more_weight_in_batch_mean_than_sample_mean(spark):
    batches_df = spark.createDataFrame(
        [(3, 1.0, 3), (1, 5.0, None)], "n_samples int, loss float, n_correct int"
    )
    assert aggregate_batch_metrics(batches_df, []).select(
        "loss", "sample_loss", "accuracy"
    ).first() == (3, 2, 100)
