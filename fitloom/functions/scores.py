"""Convert classifier logits to probabilities, predictions and losses."""

from pyspark.sql import Column
from pyspark.sql.functions import array_max, array_position, exp, get, log, transform

from fitloom.functions import ColumnOrName, as_column
from fitloom.functions.vectors import let, total


def _shifted_exponentials(logits: ColumnOrName) -> Column:
    """Exponentiate each logit after subtracting the maximum to avoid overflow."""
    return let(
        array_max(logits),
        lambda max_logit: transform(logits, lambda x: exp(x - max_logit)),
    )


def softmax(logits: ColumnOrName) -> Column:
    """Convert logits to class probabilities that sum to 1."""

    def normalize(exps: Column) -> Column:
        return let(total(exps), lambda exp_sum: transform(exps, lambda x: x / exp_sum))

    return let(_shifted_exponentials(logits), normalize)


def predicted_class(logits: ColumnOrName) -> Column:
    """Return the zero-based argmax of the logits. Ties resolve to the lowest index."""
    return (array_position(logits, array_max(logits)) - 1).cast("int")


def cross_entropy(logits: ColumnOrName, label: ColumnOrName) -> Column:
    """Return the negative log probability of class ``label``."""
    logit_diff = array_max(logits) - get(logits, as_column(label))
    return logit_diff + log(total(_shifted_exponentials(logits)))
