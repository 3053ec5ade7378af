"""Format conversation pairs for preference training, using only built-in Spark functions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    greatest,
    isnull,
    length,
    lit,
    replace,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
    zip_with,
)

from fitloom.functions.numeric import integer_divide
from fitloom.llm.documents import sanitized_text
from fitloom.llm.spans import prefix_scan
from fitloom.operators.joins import hint_build_side
from fitloom.operators.ranking import POSITION, rank_in_blocks
from fitloom.session import materialize, materialize_with_count

TURNS_PER_PART = 1024


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as opening + role + after_role + text + closing + between_turns. Defaults to ChatML.

    The loss mask covers the text and closing marker of each ``trained_role`` turn.
    """

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    between_turns: str = "\n"
    trained_role: str = "assistant"
    missing_role: str = "unknown"

    def defused(self, content: Column) -> Column:
        """Escape opening and closing markers in the content by inserting a space, to prevent turn injection."""
        for marker in filter(
            lambda marker: len(marker) > 1, (self.opening, self.closing)
        ):
            content = replace(content, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
        return content

    def render(self, turns: Column) -> Column:
        return array_join(transform(turns, self._written), "")

    def loss_mask(self, turns: Column) -> Column:
        """Return the ``start`` and ``end`` of each loss span, as code point offsets into the rendered turns."""

        def get_loss_span(turn: Column, turn_end: Column) -> Column:
            end = turn_end - len(self.between_turns)
            start = end - len(self.closing) - length(turn.text)
            return when(
                turn.role == self.trained_role,
                struct(start.alias("start"), end.alias("end")),
            )

        turn_ends = prefix_scan(
            transform(turns, lambda turn: length(self._written(turn)))
        )
        return array_compact(zip_with(turns, turn_ends, get_loss_span))

    def _written(self, turn: Column) -> Column:
        suffix = lit(self.closing + self.between_turns)
        return concat(
            lit(self.opening), turn.role, lit(self.after_role), turn.text, suffix
        )


def format_preferences(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render each conversation pair as a shared prompt plus chosen and rejected completions with loss masks.

    ``turns`` has one row per turn of either side: ``pair_id``, ``is_chosen``, ``turn``, ``role`` and ``text``.
    The prompt is the longest common prefix of whole turns, compared by role and text. Returns ``pair_id``,
    ``part``, ``n_prompt_turns``, ``prompt``, ``chosen``, ``rejected``, ``chosen_mask``, ``rejected_mask`` and
    ``trainable``, which is true when both masks are non-empty.

    Each row has at most ``turns_per_part`` turns per side, to bound task memory. Most pairs fit in a single row with
    part 0; concatenate the parts of a longer pair to get its full strings. Mask offsets are relative to each row.

    Duplicate rows are removed. Turns are ordered by turn number, nulls first, with ties broken by role and text. Null
    roles default to ``missing_role`` and null texts to the empty string. Long texts are not truncated. Rows with a null
    ``pair_id`` or ``is_chosen`` are dropped. Identical sides produce empty completions and a missing side produces an
    empty prompt; neither case is trainable. Extra columns are ignored, and empty input produces empty output.
    """
    turns = turns.select("pair_id", "is_chosen", "turn", "role", "text").dropna(
        subset=["pair_id", "is_chosen"]
    )
    role = template.defused(coalesce("role", lit(template.missing_role)))
    turns = turns.withColumns(
        {"role": role, "text": template.defused(sanitized_text())}
    )
    long_pairs, n_long = materialize_with_count(
        turns.groupBy("pair_id").count().where(col("count") > turns_per_part)
    )
    long_pairs = hint_build_side(long_pairs, n_long)
    parts = _align_turns(
        turns.join(long_pairs, "pair_id", "anti").withColumn(
            "part", lit(0).cast("long")
        )
    )
    if n_long:
        parts = parts.unionByName(
            _align_long_pairs(turns.join(long_pairs, "pair_id", "semi"), turns_per_part)
        )

    n_common = col("n_common")
    chosen, rejected = (
        F.slice(side, n_common + 1, size(side)) for side in ("chosen", "rejected")
    )
    pairs = parts.select(
        "pair_id",
        "part",
        n_common.alias("n_prompt_turns"),
        template.render(F.slice("chosen", 1, n_common)).alias("prompt"),
        template.render(chosen).alias("chosen"),
        template.render(rejected).alias("rejected"),
        template.loss_mask(chosen).alias("chosen_mask"),
        template.loss_mask(rejected).alias("rejected_mask"),
    )
    return pairs.withColumn(
        "trainable", (size("chosen_mask") > 0) & (size("rejected_mask") > 0)
    )


def _align_long_pairs(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Split long pairs into parts using a distributed ranking of their turns, then apply ``_align_turns``.

    ``n_common`` is set to 0 for all parts after the one in which the two sides first diverge.
    """
    keys = ["pair_id", "is_chosen"]
    order = ["turn", "role", "text"]
    blocks = materialize(
        turns.distinct()
        .repartitionByRange(*keys, *order)
        .withColumn("block", spark_partition_id())
    )
    ranked = rank_in_blocks(blocks, keys, col("block"), order)
    parts = materialize(
        _align_turns(
            ranked.withColumn("part", integer_divide(col(POSITION), turns_per_part))
        )
    )
    differing_parts = parts.where(
        col("n_common") < greatest(size("chosen"), size("rejected"))
    )
    first_diffs = differing_parts.groupBy("pair_id").agg(F.min("part").alias("fork"))
    later_parts = (
        parts.select("pair_id", "part")
        .join(first_diffs, "pair_id")
        .where(col("part") > col("fork"))
    )
    flagged = parts.join(later_parts, ["pair_id", "part"], "left")
    return flagged.withColumn(
        "n_common", when(isnull("fork"), col("n_common")).otherwise(0)
    ).drop("fork")


def _align_turns(turns: DataFrame) -> DataFrame:
    """Collect the sorted chosen and rejected turns for each part of a pair, and compute their common prefix length."""

    def collect_turns(condition: Column) -> Column:
        return sort_array(collect_set(when(condition, struct("turn", "role", "text"))))

    def turns_equal(left: Column, right: Column) -> Column:
        return left.role.eqNullSafe(right.role) & left.text.eqNullSafe(right.text)

    aggs = [
        collect_turns(col("is_chosen")).alias("chosen"),
        collect_turns(~col("is_chosen")).alias("rejected"),
    ]
    first_difference = array_position(
        array_append(zip_with("chosen", "rejected", turns_equal), False), False
    )
    return (
        turns.groupBy("pair_id", "part")
        .agg(*aggs)
        .withColumn("n_common", first_difference.cast("int") - 1)
    )
