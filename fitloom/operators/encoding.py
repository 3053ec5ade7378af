"""Label encoding for string columns of low to very high cardinality."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, lit, row_number

from fitloom.operators.joins import join_lookup, estimate_broadcast_bytes
from fitloom.operators.ranking import MAX_SINGLE_TASK_ROWS, POSITION, add_row_index
from fitloom.session import materialize, materialize_with_count


def fit_dictionary(
    df: DataFrame, columns: Sequence[str], max_task_rows: int = MAX_SINGLE_TASK_ROWS
) -> DataFrame:
    """Return one row per ``column_name`` and non-null ``value``, with its ``count`` and ``code``.

    The code is the value's zero-based rank in code point order. All columns are fitted in a single scan.
    Dictionaries with more than ``max_task_rows`` entries use distributed ranking.
    """
    unpivoted = df.unpivot([], list(columns), "column_name", "value").dropna()
    entries, n_entries = materialize_with_count(
        unpivoted.groupBy("column_name", "value").count()
    )
    return materialize(assign_codes(entries, n_entries, max_task_rows))


def assign_codes(
    entries: DataFrame, n_entries: int, max_task_rows: int = MAX_SINGLE_TASK_ROWS
) -> DataFrame:
    """Add ``code``, each distinct ``value``'s rank per ``column_name``. ``n_entries`` is an upper bound on rows."""
    if n_entries <= max_task_rows:
        rank = row_number().over(Window.partitionBy("column_name").orderBy("value"))
        return entries.withColumn("code", rank.cast("bigint") - 1)

    ranked = add_row_index(entries, ["column_name", "value"])
    offsets = ranked.groupBy("column_name").agg(F.min(POSITION)).collect()
    offset_map = create_map(*(lit(item) for pair in offsets for item in pair)).cast(
        "map<string, bigint>"
    )
    return ranked.withColumn(
        "code", col(POSITION) - offset_map[col("column_name")]
    ).drop(POSITION)


def label_encode(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    dictionary: DataFrame | None = None,
) -> DataFrame:
    """Replace string columns (all by default) with their integer codes. Null and unseen values become null."""
    columns = (
        [name for name, dtype in df.dtypes if dtype == "string"]
        if columns is None
        else columns
    )
    if not columns:
        return df
    dictionary = fit_dictionary(df, columns) if dictionary is None else dictionary
    sizes = dict(
        dictionary.groupBy("column_name")
        .agg(estimate_broadcast_bytes("value"))
        .collect()
    )
    for name in columns:
        entries = dictionary.where(col("column_name") == name)
        join_key = col("value").alias(name)
        codes = entries.select(join_key, col("code").alias("_code"))
        counts = entries.select(join_key, "count")
        df = (
            join_lookup(df, codes, [name], counts, sizes.get(name, 0))
            .withColumn(name, col("_code"))
            .drop("_code")
        )
    return df
