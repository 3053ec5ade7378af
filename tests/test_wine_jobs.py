import math
import re
from collections import Counter

import numpy as np
import pytest

from fitloom.plans import wine
from tests.helpers import (
    assert_same_rows,
    collect_column,
    collect_rows,
    read_output_table,
    read_table_rows,
)


def parse_wine_line(line):
    try:
        values = [float(field) for field in line.split(";")]
    except ValueError:
        return None
    return (
        values
        if len(values) == 12 and np.isfinite(values).all() and -1 < values[11] < 10
        else None
    )


def expected_samples(data_dir):
    """Return standardized samples for valid lines and the (file_id, line_no) keys of rejected lines."""
    parsed_lines = {
        (file["file_id"], line_no): parse_wine_line(line)
        for file in read_table_rows(data_dir, "data_files")
        if re.fullmatch(r"wine/[^/]*\.csv", file["file_path"])
        for line_no, line in enumerate(file["file_bytes"].decode().splitlines()[1:], 2)
    }
    valid_lines = {key: values for key, values in parsed_lines.items() if values}
    features = np.array(list(valid_lines.values()))[:, :11]
    feature_stats = list(
        zip(
            features.mean(axis=0),
            features.std(axis=0, ddof=1),
            np.ptp(features, axis=0),
        )
    )
    samples = [
        {
            "file_id": file_id,
            "line_no": line_no,
            "features": [
                (x - mean) / std if value_range else None
                for x, (mean, std, value_range) in zip(values, feature_stats)
            ],
            "quality": int(values[11]),
            "one_hot": [int(label == int(values[11])) for label in range(10)],
        }
        for (file_id, line_no), values in valid_lines.items()
    ]
    return samples, parsed_lines.keys() - valid_lines.keys()


def test_holdout_matches_reference_implementation(spark, data_dir, out_dir):
    samples, invalid_keys = expected_samples(data_dir)
    result = wine.prepare_wine_holdout(spark, data_dir, out_dir)
    assert_same_rows(result.drop("split_name"), samples)
    assert Counter(collect_column(result, "split_name"))["validation"] == math.ceil(
        len(samples) / 5
    )
    rejected = collect_rows(read_output_table(spark, out_dir, "rejected_lines"))
    assert {(row["file_id"], row["line_no"]) for row in rejected} == invalid_keys
    assert all(
        row["file_path"] and row["reason"] and row["line"] is not None
        for row in rejected
    )


def test_batches_are_full_aligned_and_contain_only_training_samples(
    spark, small, out_dir
):
    samples = {
        (row["file_id"], row["line_no"]): row for row in expected_samples(small)[0]
    }
    batches = collect_rows(wine.batch_wine_dataset(spark, small, out_dir), "batch_no")
    splits = {
        (row["file_id"], row["line_no"]): row["split_name"]
        for row in collect_rows(read_output_table(spark, out_dir, "sets"))
    }
    split_sizes = Counter(splits.values())
    assert splits.keys() == samples.keys() and split_sizes["test"] == len(samples) // 10
    assert [batch["batch_no"] for batch in batches] == list(
        range(split_sizes["train"] // 32)
    )
    for batch in batches:
        assert batch["n_samples"] == len(batch["inputs"]) == 32
        for key, inputs, target in zip(
            zip(batch["file_ids"], batch["line_nos"]), batch["inputs"], batch["targets"]
        ):
            sample = samples.pop(key)
            assert (splits[key], inputs, target) == (
                "train",
                pytest.approx(sample["features"]),
                sample["one_hot"],
            )
    assert "x0_fixed_acidity" in collect_column(
        read_output_table(spark, out_dir, "moments"), "column_name"
    )


def test_classifier_predicts_quality_on_validation_split(spark, small):
    rows = collect_rows(wine.train_wine_classifier(spark, small))
    assert len(rows) == len(expected_samples(small)[0])
    assert all(sum(row["probabilities"]) == pytest.approx(1) for row in rows)
    assert (
        np.mean(
            [
                row["predicted"] == row["quality"]
                for row in rows
                if row["split_name"] == "validation"
            ]
        )
        >= 0.5
    )


def test_classifier_probabilities_are_finite_with_constant_features(spark, awkward):
    assert np.isfinite(
        collect_column(wine.train_wine_classifier(spark, awkward), "probabilities")
    ).all()
