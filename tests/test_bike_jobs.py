import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from fitloom import plans
from fitloom.catalog import load_reference_sql
from fitloom.plans import bikes
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    collect_rows,
    run_sql,
    read_output_table,
    read_table_rows,
    write_tables,
)


def read_distinct_hours(data_dir):
    hours = {
        (row["station_id"], row["instant"]): row
        for row in read_table_rows(data_dir, "bike_hours")
    }
    return dict(sorted(hours.items()))


def read_finite_columns(data_dir, *columns):
    table = np.array(
        [
            [row[name] for name in columns]
            for row in read_distinct_hours(data_dir).values()
        ],
        float,
    )
    return table[np.isfinite(table).all(axis=1)].T


def test_hidden_states_match_sequential_reference(spark, data_dir):
    input_layer, recurrent_layer = brute_force.load_latest_layers(data_dir, "bikes_rnn")
    states = defaultdict(lambda: np.zeros(4))
    expected = []
    for (station, instant), row in read_distinct_hours(data_dir).items():
        x = np.nan_to_num(
            np.array([row["temperature"], row["hum"], row["windspeed"]], float),
            posinf=0,
            neginf=0,
        )
        states[station] = np.tanh(
            brute_force.dense([input_layer], x)
            + brute_force.dense([recurrent_layer], states[station])
        )
        expected.append(
            {"station_id": station, "instant": instant, "hidden": states[station]}
        )
    assert_same_rows(bikes.encode_bike_sequences(spark, data_dir), expected, 1e-12)


def reference_gradient_descent(data_dir):
    temperature, windspeed, apparent_temp = read_finite_columns(
        data_dir, "temperature", "windspeed", "atemp"
    )
    inputs = np.array([temperature, windspeed, np.ones(len(apparent_temp))])
    parameters = np.array([1.0, 1.0, 0.0])
    expected = []
    for epoch in range(20_000):
        output = 1 / (1 + np.exp(-parameters @ inputs))
        if epoch % 100 == 0:
            named_parameters = dict(zip(["w0", "w1", "b"], parameters))
            expected.append(
                {
                    "epoch_no": epoch,
                    "loss": np.mean((output - apparent_temp) ** 2),
                    **named_parameters,
                }
            )
        parameters -= (
            0.01
            * (inputs @ (2 * (output - apparent_temp) * output * (1 - output)))
            / len(apparent_temp)
        )
    return expected


def test_sigmoid_unit_matches_full_batch_gradient_descent(spark, data_dir):
    assert_same_rows(
        bikes.fit_sigmoid_unit(spark, data_dir),
        reference_gradient_descent(data_dir),
        1e-11,
    )


def test_cubic_fit_matches_numpy(spark, data_dir):
    x, y = read_finite_columns(data_dir, "temperature", "cnt")
    coefficients, (residuals, *_) = np.polynomial.polynomial.polyfit(x, y, 3, full=True)
    expected = {
        "n_rows": len(x),
        **dict(zip("abcd", coefficients)),
        "sse": residuals[0],
    }
    assert_same_rows(bikes.fit_cubic_curve(spark, data_dir), [expected])


def test_underdetermined_cubic_fit_returns_nulls(spark, tmp_path):
    hours = [
        {"station_id": 1, "instant": n, "temperature": n % 3 / 4, "cnt": n}
        for n in range(9)
    ]
    result_df = bikes.fit_cubic_curve(spark, write_tables(tmp_path, bike_hours=hours))
    assert collect_rows(result_df) == [{"n_rows": 9, **dict.fromkeys([*"abcd", "sse"])}]


def test_split_by_count_holds_out_fixed_number_of_rows(spark, data_dir):
    hour_keys = list(read_distinct_hours(data_dir))
    rows = collect_rows(
        bikes.split_by_count(spark, data_dir, validation_size=1000),
        "station_id",
        "instant",
    )
    assert [(row["station_id"], row["instant"]) for row in rows] == hour_keys
    assert Counter(row["split_name"] for row in rows)["validation"] == min(
        1000, len(hour_keys) // 2
    )


def test_approximate_split_preserves_fractions_per_station(spark, small):
    rows = collect_rows(bikes.split_by_fraction_approximately(spark, small))
    counts = Counter((row["station_id"], row["split_name"]) for row in rows)
    assert len(rows) == len(read_distinct_hours(small))
    for station, n in Counter(row["station_id"] for row in rows).items():
        for split_name, fraction in {
            "train": 0.7,
            "validation": 0.2,
            "test": 0.1,
        }.items():
            assert (
                abs(counts[station, split_name] - n * fraction)
                <= 5 * math.sqrt(n * fraction * (1 - fraction)) + 5
            )


def test_incomplete_sequences_are_written_to_remainder_tables(spark, awkward, out_dir):
    bikes.prepare_bike_sequences(spark, awkward, out_dir)
    row_counts = Counter(station for station, _ in read_distinct_hours(awkward))
    remainders = {
        station: count % 24 for station, count in row_counts.items() if count % 24
    }
    assert (
        dict(read_output_table(spark, out_dir, "remainder_stations").collect())
        == remainders
    )
    assert read_output_table(spark, out_dir, "remainder_rows").count() == sum(
        remainders.values()
    )


def test_rejected_lines_include_source_location_and_reason(spark, awkward, out_dir):
    bikes.read_bike_csv(spark, awkward, out_dir)
    rejected = collect_rows(
        read_output_table(spark, out_dir, "rejected_lines"), "line_no"
    )
    assert {row["reason"] for row in rejected} == {
        "blank line",
        "wrong number of fields",
        "invalid field",
    }
    assert (rejected[0]["file_path"], rejected[0]["line_no"]) == ("bikes/a.csv", 3)
    assert rejected[0]["line"].startswith("1,2023-02-29,")


def test_sequences_can_be_batched_and_transposed(spark, data_dir):
    sequences = run_sql(data_dir, load_reference_sql(plans, "prepare_bike_sequences"))
    batched_df = bikes.batch_bike_sequences(spark, data_dir, batch_size=4)
    assert_same_rows(batched_df.drop("split_name", "batch_no"), sequences)
    rows = collect_rows(batched_df.select("split_name", "batch_no"))
    split_sizes = Counter(row["split_name"] for row in rows)
    assert split_sizes["test"] == len(sequences) // 10
    batch_sizes = Counter(
        tuple(row.values()) for row in rows if row["batch_no"] is not None
    )
    assert batch_sizes == {
        ("train", batch_no): 4 for batch_no in range(split_sizes["train"] // 4)
    }

    transposed = [
        {**row, "features": list(zip(*row["features"]))}
        for row in sequences.to_pylist()
    ]
    assert_same_rows(bikes.transpose_bike_sequences(spark, data_dir), transposed)
