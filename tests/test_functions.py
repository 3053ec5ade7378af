import math

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit

from fitloom.functions import tensors, vectors
from fitloom.functions.activations import apply_activation
from fitloom.functions.numeric import safe_cast, parse_number
from fitloom.functions.scores import cross_entropy, predicted_class
from fitloom.functions.text import collapse_categories, split_and_strip, strip
from fitloom.functions.validation import first_failure_reason
from tests.helpers import INF, NAN

SAMPLE_TENSOR = np.arange(24.0).reshape(2, 3, 4)


@pytest.fixture
def evaluate(spark):
    return lambda *columns: list(spark.range(1).select(*columns).first())


def flattened_array_literal(values):
    return lit(np.ravel(values).tolist())


def test_safe_cast_truncates_and_returns_null_on_overflow(evaluate):
    values = [2.9, -128.9, 128.0, NAN, -INF]
    assert evaluate(*(safe_cast(lit(value), "tinyint") for value in values)) == [
        2,
        -128,
        None,
        None,
        None,
    ]


def test_numbers_are_parsed_strictly(evaluate):
    accepted = {" 1.5 ": 1.5, "-.5e1": -5.0, "+7.": 7.0}
    rejected = ["", "1,5", "1d", "1f", "0x1p3", "NaN", "Infinity", "1e400", "1\n", "١"]
    assert evaluate(*(parse_number(lit(text)) for text in accepted)) == list(
        accepted.values()
    )
    assert evaluate(*(parse_number(lit(text)) for text in rejected)) == [None] * len(
        rejected
    )


def test_text_is_split_and_stripped(evaluate):
    assert evaluate(*split_and_strip(lit("Doe, Mrs. Ann B. Lee"), ",.", 3)) == [
        "Doe",
        "Mrs",
        "Ann B. Lee",
    ]
    whitespace = "".join(
        char
        for char in map(chr, range(0x3001))
        if char.isspace() and char not in "\x1c\x1d\x1e\x1f"
    )
    assert evaluate(
        strip(lit(f"{whitespace}a  b{whitespace}")), strip(lit(whitespace))
    ) == ["a  b", ""]


def test_rare_and_null_categories_map_to_other(evaluate):
    assert evaluate(
        *(collapse_categories(lit(x), ["Mr"]) for x in ("Mr", "Dr", None))
    ) == ["Mr", "other", "other"]


def test_null_validation_result_counts_as_failure(evaluate):
    checks = {
        "met": lit(True),
        "unknown": lit(None).cast("boolean"),
        "failed": lit(False),
    }
    assert evaluate(
        first_failure_reason(checks), first_failure_reason({"met": lit(True)})
    ) == ["unknown", None]


def test_one_hot_has_a_fixed_width(evaluate):
    assert evaluate(*(vectors.one_hot(lit(value), 4, base=1) for value in (3, 0))) == [
        [0, 0, 1, 0],
        [None] * 4,
    ]


def test_ties_resolve_to_first_class_and_cross_entropy_does_not_overflow(evaluate):
    results = evaluate(
        predicted_class(flattened_array_literal([1.0, 3, 3])),
        cross_entropy(flattened_array_literal([1000.0, 1000]), lit(0)),
    )
    assert results == [1, pytest.approx(math.log(2))]


def test_tensor_operations_match_numpy(evaluate):
    tensor = flattened_array_literal(SAMPLE_TENSOR)
    negated = flattened_array_literal(-SAMPLE_TENSOR)
    shape = SAMPLE_TENSOR.shape
    cases = [
        (
            tensors.permute_axes(tensor, shape, (2, 0, 1)),
            SAMPLE_TENSOR.transpose(2, 0, 1),
        )
    ]
    for axis in (0, 1, -1):
        cases.append(
            (
                tensors.concatenate([tensor, negated], [shape, shape], axis),
                np.concatenate([SAMPLE_TENSOR, -SAMPLE_TENSOR], axis),
            )
        )
        cases.append(
            (
                tensors.stack([tensor, negated], shape, axis),
                np.stack([SAMPLE_TENSOR, -SAMPLE_TENSOR], axis),
            )
        )
    assert evaluate(*(column for column, _ in cases)) == [
        np.ravel(expected).tolist() for _, expected in cases
    ]


def test_tensor_operations_propagate_null(evaluate):
    null_tensor = lit(None).cast("array<double>")
    assert evaluate(
        tensors.permute_axes(null_tensor, (2, 2), (1, 0)),
        tensors.as_matrix(null_tensor, 2, 2),
    ) == [None, None]


def test_shape_mismatch_and_unknown_activation_raise(evaluate):
    with pytest.raises(SparkRuntimeException, match="different lengths"):
        evaluate(vectors.elementwise(flattened_array_literal([1.0, 2]), "add", [1.0]))
    with pytest.raises(SparkRuntimeException, match="does not have the shape"):
        evaluate(
            tensors.permute_axes(flattened_array_literal(SAMPLE_TENSOR), (5, 5), (1, 0))
        )
    with pytest.raises(ValueError, match="unknown activation"):
        apply_activation("x", "swish")
