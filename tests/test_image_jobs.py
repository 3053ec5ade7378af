import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from fitloom.catalog import get_all_jobs
from fitloom.learning.model import CheckpointError
from fitloom.learning.scoring import OwnModel
from fitloom.plans import corpora, evaluation, own_models
from fitloom.sources.store import Workspace
from fitloom.sources.tables import read_table
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    physical_plan,
    capture_jobs_and_plans,
    read_output_table,
    read_table_rows,
)

EVALUATIONS = {
    "evaluate_dense_classifiers": (brute_force.dense, ["digits", "objects"]),
    "evaluate_cnn_classifiers": (brute_force.cnn, ["digits", "objects"]),
    "evaluate_alexnet": (brute_force.alexnet, ["objects"]),
    "evaluate_vgg": (brute_force.vgg, ["objects"]),
    "evaluate_nin": (brute_force.nin, ["objects"]),
    "evaluate_resnet": (brute_force.resnet, ["objects"]),
    "evaluate_googlenet": (brute_force.googlenet, ["objects"]),
}


def load_valid_images(data_dir, *splits):
    images = brute_force.read_complete_images(data_dir)
    return [
        row
        for row in images
        if row["split_name"] in splits and row["class_no"] in range(10)
    ]


def test_corpora_are_normalized_split_and_batched(spark, data_dir, out_dir):
    images = load_valid_images(data_dir, "train", "test")
    result_df = corpora.prepare_image_corpora(spark, data_dir, out_dir, batch_size=16)
    expected = [
        {
            "image_id": row["image_id"],
            "features": brute_force.compute_image_features(row).ravel(),
        }
        for row in images
    ]
    assert_same_rows(result_df.select("image_id", "features"), expected)

    source_split_sizes = Counter((row["corpus"], row["split_name"]) for row in images)
    batch_sizes = Counter()
    for corpus, validation_divisor in {"digits": 12, "objects": 10}.items():
        n = source_split_sizes[corpus, "train"]
        batch_sizes[corpus, "test", 0] = source_split_sizes[corpus, "test"]
        batch_sizes.update(
            (corpus, "validation", index // 16)
            for index in range(n // validation_divisor)
        )
        batch_sizes.update(
            (corpus, "train", index // 16)
            for index in range(n - n // validation_divisor)
        )
    assert (
        Counter(
            map(tuple, result_df.select("corpus", "set_name", "batch_no").collect())
        )
        == batch_sizes
    )
    assert read_output_table(spark, out_dir, "unusable_images").count() == len(
        read_table_rows(data_dir, "corpus_images")
    ) - len(images)

    training_input_df = corpora.with_set_names(
        read_table(spark, data_dir, "corpus_images"), "objects", seed=0
    )
    prepared_df = result_df.where("corpus = 'objects'")
    assert_same_rows(
        training_input_df.select("image_id", "set_name"),
        prepared_df.select("image_id", "set_name"),
    )


def test_prepare_image_corpora_scans_pixels_twice_without_shuffling_them(
    spark, small, settings
):
    # Disable AQE, which would list each scan in both the initial and final plans.
    settings({"spark.sql.adaptive.enabled": "false"})
    _, plans = capture_jobs_and_plans(
        spark, lambda: corpora.prepare_image_corpora(spark, small)
    )
    scans = re.findall(
        r"Location: .*corpus_images.*\n(?:PushedFilters.*\n)?ReadSchema: (.*)",
        "\n".join(plans),
    )
    assert sum("pixels" in columns for columns in scans) == 2
    assert not any(
        re.search(r"\) Exchange\nInput .*pixels#", plan)
        for plan in plans
        if "corpus_images" in plan
    )


def test_each_epoch_is_an_independent_permutation(spark, small):
    result_pdf = corpora.shuffle_epochs(spark, small, batch_size=100).toPandas()
    assert (result_pdf.batch_no == result_pdf.sample_no // 100).all()
    train_sizes = Counter(
        row["corpus"]
        for row in read_table_rows(small, "corpus_images")
        if row["split_name"] == "train"
    )
    for corpus, n in train_sizes.items():
        permutations_pdf = result_pdf[result_pdf.corpus == corpus].pivot(
            index="image_id", columns="epoch_no", values="sample_no"
        )
        assert list(permutations_pdf) == [1, 2, 3] and all(
            sorted(permutations_pdf[epoch]) == list(range(n))
            for epoch in permutations_pdf
        )
        correlations = permutations_pdf.assign(
            by_id=range(n)
        ).corr().to_numpy() - np.eye(4)
        assert np.abs(correlations).max() < 5 / np.sqrt(n)


def test_rerun_overwrites_splits_and_load_prunes_partitions(
    spark, tiny, awkward, out_dir
):
    corpora.store_corpus_splits(spark, tiny, out_dir)
    loaded_df = corpora.store_corpus_splits(spark, awkward, out_dir)
    assert read_output_table(spark, out_dir, "splits").count() == len(
        read_table_rows(awkward, "corpus_images")
    )
    (partition_filters,) = [
        line
        for line in physical_plan(loaded_df).splitlines()
        if line.startswith("PartitionFilters")
    ]
    assert "= objects" in partition_filters and "= test" in partition_filters
    assert corpora.load_split(
        Workspace(spark, out_dir).table("splits"), "objects", "absent"
    ).isEmpty()


@pytest.mark.parametrize("job", EVALUATIONS)
def test_evaluation_matches_reference_forward_pass(spark, data_dir, out_dir, job):
    forward, corpus_names = EVALUATIONS[job]
    expected, accuracies = [], {}
    for corpus in corpus_names:
        layers, corpus_rows = (
            brute_force.load_latest_layers(data_dir, f"{corpus}_{forward.__name__}"),
            [],
        )
        for row in (
            row
            for row in load_valid_images(data_dir, "test")
            if row["corpus"] == corpus
        ):
            scores = forward(layers, brute_force.compute_image_features(row))
            prediction = {
                "predicted": scores.argmax(),
                "probabilities": brute_force.softmax(scores),
            }
            corpus_rows.append(
                {"image_id": row["image_id"], "class_no": row["class_no"], **prediction}
            )
        accuracies[corpus] = 100 * np.mean(
            [row["predicted"] == row["class_no"] for row in corpus_rows]
        )
        expected += corpus_rows
    assert_same_rows(
        get_all_jobs()[job](spark, data_dir, out_dir).drop("corpus"), expected, 1e-12
    )
    assert dict(
        read_output_table(spark, out_dir, "accuracy")
        .select("corpus", "accuracy")
        .collect()
    ) == pytest.approx(accuracies)

    single_prediction_df = evaluation.classify_image(
        spark, data_dir, image_id=expected[0]["image_id"], family=forward.__name__
    )
    assert single_prediction_df.first().predicted == expected[0]["predicted"]


def test_projection_applies_the_first_layer(spark, data_dir):
    projection_layers = brute_force.load_latest_layers(data_dir, "digits_dense")[:1]
    expected = [
        {
            "image_id": row["image_id"],
            "projected": brute_force.dense(
                projection_layers, brute_force.compute_image_features(row)
            ),
        }
        for row in brute_force.read_complete_images(data_dir)
        if row["corpus"] == "digits"
    ]
    assert_same_rows(evaluation.project_features(spark, data_dir), expected, 1e-12)


def test_missing_checkpoint_error_includes_project_name(spark, tiny):
    with pytest.raises(CheckpointError, match="'digits_vgg' has no checkpoint"):
        evaluation.load_classifier(
            read_table(spark, tiny, "saved_models"), "digits", "vgg"
        )


def test_custom_model_scores_test_sets(spark, data_dir, out_dir):
    def compute_flat_features(row):
        return brute_force.compute_image_features(row).ravel()

    features_by_class = defaultdict(list)
    expected = []
    for row in load_valid_images(data_dir, "train"):
        features_by_class[row["corpus"], row["class_no"]].append(
            compute_flat_features(row)
        )
    templates = {
        key: np.mean(class_features, axis=0)
        for key, class_features in features_by_class.items()
    }
    for row in load_valid_images(data_dir, "test"):
        scores = [
            -np.mean(
                (compute_flat_features(row) - templates.get((row["corpus"], k), 0)) ** 2
            )
            for k in range(10)
        ]
        metadata = {name: row[name] for name in ("image_id", "corpus", "class_no")}
        expected.append(metadata | {"scores": scores, "predicted": np.argmax(scores)})
    assert_same_rows(
        own_models.score_with_own_model(spark, data_dir, out_dir), expected, 1e-7
    )
    assert read_output_table(spark, out_dir, "accuracy").count() == 2

    model = own_models.fit_template_model(
        read_table(spark, data_dir, "corpus_images"), row["corpus"]
    )
    assert own_models.score_image_with_custom_model(
        model, "scores", row["corpus"], row["pixels"]
    ) == pytest.approx(scores)


@pytest.mark.parametrize(
    ("shape", "output", "message"),
    [
        ((1, 28, 28), "logits", "no output"),
        ((1, 28, 28), "map", "has shape"),
        ((3, 32, 32), "map", "do not fit"),
    ],
)
def test_incompatible_model_raises_descriptive_error(shape, output, message):
    with pytest.raises(ValueError, match=message):
        own_models.score_image_with_custom_model(
            OwnModel(lambda: lambda x: {"map": x}, shape), output, "digits", bytes(784)
        )
