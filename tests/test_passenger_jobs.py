import csv
import io
import math
import re
import statistics
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest

from fitloom.plans import passengers
from fitloom.plans.passengers import CSV_COLUMNS, FEATURES
from fitloom.sources.store import Workspace
from fitloom.sources.tables import read_table
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    collect_rows,
    capture_jobs_and_plans,
    read_output_table,
    read_table_rows,
)


def finite_or_none(value):
    return value if value is not None and math.isfinite(value) else None


def load_passengers_with_titles(data_dir):
    rows = read_table_rows(data_dir, "passengers")
    for row in rows:
        name_parts = re.split("[,.]", row["full_name"] or "")
        row.update(
            title=name_parts[1].strip() if name_parts[1:] else None,
            age=finite_or_none(row["age"]),
            fare=finite_or_none(row["fare"]),
        )
    return rows


def group_values_by(rows, key, column):
    groups = defaultdict(list)
    for row in rows:
        if row[key] is not None and row[column] is not None:
            groups[row[key]].append(row[column])
    return groups


def expected_features(data_dir, fit_filter=lambda row: True):
    rows = load_passengers_with_titles(data_dir)
    fit_rows = list(filter(fit_filter, rows))
    mean_fares = {
        key: statistics.fmean(values)
        for key, values in group_values_by(fit_rows, "pclass", "fare").items()
    }
    median_ages = {
        key: float(round(statistics.median(values)))
        for key, values in group_values_by(fit_rows, "title", "age").items()
    }
    for row in rows:
        row["fare_mean"] = mean_fares.get(row["pclass"])
        row["fare"] = row["fare_mean"] if row["fare"] is None else row["fare"]
        row["age"] = median_ages.get(row["title"]) if row["age"] is None else row["age"]
        row["family_num"] = (
            None
            if None in (row["sibsp"], row["parch"])
            else row["sibsp"] + row["parch"]
        )
        row["alone"] = int(row["family_num"] == 0)
        row["honorific"] = (
            row["title"] if row["title"] in ("Mr", "Miss", "Mrs", "Master") else "other"
        )
        row["embarked"] = "missing" if row["embarked"] is None else row["embarked"]
    for name in ("sex", "embarked", "honorific"):
        codes = {
            value: code
            for code, value in enumerate(
                sorted({row[name] for row in fit_rows} - {None})
            )
        }
        for row in rows:
            row[name] = codes.get(row[name])
    return [
        {name: row[name] for name in ["passenger_id", "survived", *FEATURES]}
        for row in rows
    ]


def read_submission_lines(out_dir):
    parts = [
        path.read_text().splitlines()
        for path in Path(out_dir, "submission").glob("**/*.csv")
    ]
    assert {lines[0] for lines in parts} == {"PassengerId,Survived"}
    return sorted(line for lines in parts for line in lines[1:])


def test_prepared_passengers_match_reference_implementation(spark, data_dir, out_dir):
    prepared = passengers.prepare_passengers(spark, data_dir, out_dir)
    expected = expected_features(data_dir)
    assert_same_rows(prepared.drop("split_name"), expected)

    split_rows = collect_rows(read_output_table(spark, out_dir, "sets"))
    n_labeled = sum(row["survived"] is not None for row in expected)
    sizes = {
        "train": n_labeled - n_labeled // 5,
        "validation": n_labeled // 5,
        "test": len(expected) - n_labeled,
    }
    assert Counter(row["split_name"] for row in split_rows) == sizes
    assert all(
        (row["split_name"] == "test") == (row["survived"] is None) for row in split_rows
    )
    assert all(
        row["features"] == [row[name] for name in FEATURES] for row in split_rows
    )
    test_set = passengers.load_passenger_set(spark, out_dir, "test")
    assert (test_set.columns, test_set.count()) == (
        ["passenger_id", "features"],
        sizes["test"],
    )


def test_export_scores_unlabeled_rows_and_overwrites_previous_output(
    spark, tiny, data_dir, out_dir
):
    layers = brute_force.load_latest_layers(data_dir, "passenger_dense")
    expected = []
    for row in expected_features(data_dir):
        inputs = [row[name] for name in FEATURES]
        if row["survived"] is None:
            predicted = (
                None
                if None in inputs
                else int(brute_force.dense(layers, np.array(inputs)).argmax())
            )
            expected.append(
                {"passenger_id": row["passenger_id"], "survived": predicted}
            )
    passengers.export_passenger_predictions(spark, tiny, out_dir)
    assert_same_rows(
        passengers.export_passenger_predictions(spark, data_dir, out_dir), expected
    )
    submission = spark.read.csv(f"{out_dir}/submission", header=True)
    assert submission.columns == [
        "PassengerId",
        "Survived",
    ] and submission.count() == len(read_submission_lines(out_dir)) == len(expected)


def test_preprocessing_stays_within_spark_job_limit(spark, small):
    n_jobs, _ = capture_jobs_and_plans(
        spark, lambda: passengers.prepare_passengers(spark, small)
    )
    assert 0 < n_jobs <= 16


def test_features_match_when_preprocessing_state_is_too_large_to_broadcast(
    spark, awkward
):
    passengers_df = read_table(spark, awkward, "passengers")
    oversized_state = passengers.fit_passenger_preparation(passengers_df)._replace(
        n_bytes=2**40
    )
    assert_same_rows(
        passengers.build_passenger_features(passengers_df, oversized_state),
        expected_features(awkward),
    )


def test_new_passengers_are_scored_using_only_persisted_state(spark, data_dir, out_dir):
    layers = brute_force.load_latest_layers(data_dir, "passenger_dense")
    expected = []
    is_new = {
        row["passenger_id"]: row["source_file"] != "train"
        for row in read_table_rows(data_dir, "passengers")
    }
    for row in expected_features(data_dir, lambda row: row["source_file"] == "train"):
        inputs = [row[name] for name in FEATURES]
        outputs = (
            None
            if None in inputs
            else brute_force.softmax(brute_force.dense(layers, np.array(inputs)))
        )
        prediction_fields = zip(
            ["probability", "predicted"],
            [None, None] if outputs is None else [outputs[1], outputs.argmax()],
        )
        if is_new[row["passenger_id"]]:
            expected.append(
                {
                    "passenger_id": row["passenger_id"],
                    "features": inputs,
                    **dict(prediction_fields),
                }
            )
    single_row_df = read_table(spark, data_dir, "passengers").where(
        f"passenger_id = {expected[-1]['passenger_id']}"
    )
    state = Workspace(spark, out_dir).table("preparation"), read_table(
        spark, data_dir, "saved_models"
    )
    with pytest.raises(FileNotFoundError, match="preparation"):
        passengers.score_passengers(single_row_df, *state)
    assert_same_rows(
        passengers.score_new_passengers(spark, data_dir, out_dir), expected
    )
    assert_same_rows(
        passengers.score_passengers(single_row_df.drop("survived"), *state),
        expected[-1:],
    )


def parse_passenger_record(fields):
    record = {}
    for header, name, data_type, _ in CSV_COLUMNS:
        text = fields.get(header, "")
        if text == "" or (data_type, text) == ("double", "nan"):
            record[name] = None
        elif data_type == "string":
            record[name] = text
        else:
            record[name] = float(text) if data_type == "double" else int(text)
            if not abs(record[name]) < (2**31 if data_type == "int" else math.inf):
                raise ValueError(text)
    return {**record, "passenger_id": int(fields.get("PassengerId", ""))}


def test_csv_parsing_matches_stdlib_csv(spark, data_dir, out_dir):
    expected, rejected = [], Counter()
    for file in read_table_rows(data_dir, "data_files"):
        if re.fullmatch(r"passengers/[^/]*\.csv", file["file_path"]):
            header, *records = filter(
                None, csv.reader(io.StringIO(file["file_bytes"].decode(), newline=""))
            )
            for record in records:
                try:
                    parsed = parse_passenger_record(
                        dict(zip(header, record, strict=True))
                    )
                    expected.append({"file_id": file["file_id"], **parsed})
                except ValueError:
                    rejected[file["file_path"]] += 1
    assert_same_rows(passengers.read_passenger_csv(spark, data_dir, out_dir), expected)
    assert (
        Counter(
            row["file_path"]
            for row in collect_rows(
                read_output_table(spark, out_dir, "rejected_records")
            )
        )
        == rejected
    )


def test_approximate_median_ages_are_within_rank_tolerance(spark, data_dir):
    passengers_by_id = {
        row["passenger_id"]: row for row in load_passengers_with_titles(data_dir)
    }
    ages_by_title = group_values_by(passengers_by_id.values(), "title", "age")
    rows = collect_rows(passengers.impute_age_approximately(spark, data_dir))
    assert sorted(row["passenger_id"] for row in rows) == sorted(passengers_by_id)
    medians = {row["title"]: row["median_age"] for row in rows}
    assert {
        title for title, median in medians.items() if median is not None
    } == ages_by_title.keys()
    for title, ages in ages_by_title.items():
        assert (
            min(
                np.mean(np.array(ages) <= medians[title]),
                np.mean(np.array(ages) >= medians[title]),
            )
            >= 0.49
        )
    for row in rows:
        passenger, median = passengers_by_id[row["passenger_id"]], medians[row["title"]]
        age = (
            passenger["age"]
            if passenger["age"] is not None
            else median and round(median)
        )
        assert list(row.values())[1:] == [
            passenger["title"],
            passenger["age"] is None,
            median,
            age,
        ]


def test_regressor_learns_and_logs_every_epoch_and_batch(spark, small, out_dir):
    result = passengers.train_passenger_regressor(spark, small, out_dir).toPandas()
    complete_rows = [
        row for row in expected_features(small) if None not in row.values()
    ]
    validation = result[result.split_name == "validation"]
    assert (len(result), len(validation)) == (
        len(complete_rows),
        len(complete_rows) // 5,
    )
    assert np.mean((validation.prediction - validation.survived) ** 2) <= 0.8 * np.var(
        validation.survived
    )

    epochs = collect_rows(read_output_table(spark, out_dir, "epochs"), "epoch_no")
    assert [row["epoch_no"] for row in epochs] == list(range(1, len(epochs) + 1))
    assert dict(epochs[0]["settings"])["worker_batch_size"] == "16"
    batch_losses = (
        read_output_table(spark, out_dir, "batches").toPandas().groupby("epoch_no").loss
    )
    assert all(batch_losses.size() >= (len(result) - len(validation)) / 16)
    assert batch_losses.mean().tolist() == pytest.approx(
        [row["train_loss"] for row in epochs], rel=0.02
    )


def test_end_to_end_job_produces_submission_from_raw_rows(spark, small, out_dir):
    rows = collect_rows(passengers.train_and_submit_passengers(spark, small, out_dir))
    incomplete_ids = {
        row["passenger_id"]
        for row in expected_features(small)
        if None in map(row.get, FEATURES)
    }
    assert {
        row["passenger_id"] for row in rows if row["probability"] is None
    } == incomplete_ids
    validation = [
        row
        for row in rows
        if row["split_name"] == "validation" and row["predicted"] is not None
    ]
    assert np.mean([row["predicted"] == row["survived"] for row in validation]) >= 0.76
    lines = (
        f"{row['passenger_id']},{row['predicted']}"
        for row in rows
        if row["split_name"] == "test"
    )
    assert read_submission_lines(out_dir) == sorted(
        line.removesuffix("None") for line in lines
    )
