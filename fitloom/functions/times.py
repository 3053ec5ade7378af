"""Date and wall-clock timestamp helpers. Results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    dayofmonth,
    expr,
    floor,
    format_string,
    hour,
    lit,
    make_dt_interval,
    substring_index,
    translate,
    when,
)

from fitloom.functions import ColumnOrName, as_column
from fitloom.functions.numeric import integer_divide

_ISO_DATE = r"\A\d{4}-\d{2}-\d{2}\z"


def day_of_month(text: ColumnOrName) -> Column:
    """Extract the day of month from a strict yyyy-MM-dd date string, returning null if it is invalid."""
    text = as_column(text)
    return when(text.rlike(_ISO_DATE), dayofmonth(text.try_cast("date")))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end - start`` in fractional seconds."""
    return (as_column(end) - as_column(start)).cast("decimal(18, 6)").cast("double")


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Return whole seconds since 1970-01-01, without time zone conversion."""
    return (as_column(timestamp) - expr("TIMESTAMP_NTZ '1970-01-01'")).cast("bigint")


def truncate_to_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour. ``date_trunc`` would shift hours in the session time zone's DST gaps."""
    midnight = as_column(timestamp).cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(lit(0), hour(timestamp))


def format_timestamp_label(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd_HH-mm-ss`` for use in run and file names."""
    return translate(
        substring_index(as_column(timestamp).cast("string"), ".", 1), " :", "_-"
    )


def format_duration(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Format ``end - start`` as a sign, days and HH:mm:ss, such as ``+1 02:03:04``."""
    signed_seconds = seconds_between(start, end)
    seconds = floor(F.abs(signed_seconds))
    text = format_string(
        "%s%d %02d:%02d:%02d",
        when(signed_seconds < 0, "-").otherwise("+"),
        integer_divide(seconds, 86400),
        integer_divide(seconds, 3600) % 24,
        integer_divide(seconds, 60) % 60,
        seconds % 60,
    )
    return when(signed_seconds.isNotNull(), text)
