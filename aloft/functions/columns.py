"""Small column expressions: id and number validation, times and windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

# A JSON integer, or text holding only an integer with optional surrounding white space.
INTEGER_TEXT = r"^\s*-?[0-9]+\s*$"

STRICT_JSON = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}

# Device times from the start of year 1 to before that of year 10000 can become timestamps.
MIN_EPOCH_S = -62135596800.0
END_EPOCH_S = 253402300800.0


def integer_id(text: Column) -> Column:
    """The id as BIGINT when ``text`` holds only an integer within 64-bit range, else null."""
    return F.when(text.rlike(INTEGER_TEXT), F.trim(text).try_cast("bigint"))


def is_finite(x: Column) -> Column:
    """True for a non-null, non-NaN, non-infinite double."""
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))


def finite_or_null(x: Column) -> Column:
    return F.when(is_finite(x), x)


def with_json_object(messages: DataFrame, fields: StructType, name: str) -> DataFrame:
    """Add ``name``: the ``fields`` of ``value`` if that is one whole JSON object, else null.

    The value is read as the first element of an array that ends in an element with the value's
    own hash. Only if nothing but white space stands around the object does that element come back as
    the second one, so a single pass both checks the text and reads it. Single quotes are not
    JSON; numbers may be NaN or infinite. A field of the wrong type is null.
    """
    element = ArrayType(StructType([*fields.fields, StructField("_hash", StringType())]))
    text = F.concat(F.lit("["), "value", F.lit(',{"_hash":"'), "_own", F.lit('"}]'))

    def checked(read: Column) -> Column:
        return F.when((F.size(read) == 2) & (F.get(read, F.lit(1))["_hash"] == F.col("_own")), F.get(read, F.lit(0)))

    # Behind a generator the object stands ready: neither a filter nor a field reads or checks the text again.
    # The text is put together before it, since a generator works out a repeated expression each time.
    prepared = messages.withColumn("_own", F.xxhash64("value").cast("string")).withColumn("_text", text)
    read = F.from_json("_text", element, STRICT_JSON)
    return prepared.withColumn(name, F.explode(F.transform(F.array(read), checked))).drop("_own", "_text")


def epoch_to_timestamp(epoch_s: Column) -> Column:
    """Unix seconds as a UTC timestamp, truncated to microseconds; null outside years 1 to 9999.

    The double is taken at its shortest decimal form (what the device sent), so
    1780301976.779544 becomes .779544 and not the binary neighbour one microsecond below.
    """
    inside = F.when((epoch_s >= F.lit(MIN_EPOCH_S)) & (epoch_s < F.lit(END_EPOCH_S)), epoch_s)
    return F.timestamp_micros(F.floor(inside.cast("decimal(38,9)") * F.lit(1000000)).cast("long"))


def unix_seconds_double(ts: Column) -> Column:
    """A timestamp as fractional Unix seconds."""
    return F.unix_micros(ts) / F.lit(1e6)


def window_start(epoch_s: Column, width_s: int) -> Column:
    """Start of the tumbling window of ``width_s`` seconds, aligned to the Unix epoch, as BIGINT.

    Times beyond what a BIGINT holds fall in the first or the last window.
    """
    last = (2 ** 63 - 1) // width_s
    return (F.greatest(F.lit(-last), F.least(F.lit(last), F.floor(epoch_s / F.lit(float(width_s))))) * F.lit(width_s)).cast("long")


def ts_window_start(ts: Column, width_s: int) -> Column:
    """Start of the tumbling window of a timestamp, in Unix seconds."""
    micros = F.unix_micros(ts)
    width = width_s * 1000000
    return (F.floor(micros / F.lit(width)) * F.lit(width_s)).cast("long")
