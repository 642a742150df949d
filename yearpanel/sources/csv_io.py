"""CSV interchange that round-trips text exactly.

Spark's CSV writer cannot quote a field for its surrounding spaces alone, so
lines are built with column functions and written as text.  Null is an empty
unquoted field and empty text is ``""``.  Fields with a comma, a quote, a line
break or white space at an end are quoted, with a doubled quote as escape.
Malformed lines fail the read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Null is written as an empty unquoted field; while reading, only that bare
# empty field (never a quoted "") may come back as null.
_NEVER_IN_TEXT = "\u0000"

_NEEDS_QUOTES = r'^$|[",\r\n]|^\s|\s$'


def _field(value: Column) -> Column:
    """A value as a CSV field."""
    text = value.cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.isNull(), "").when(text.rlike(_NEEDS_QUOTES), quoted).otherwise(text)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a folder of CSV files, each with a header row; df has two columns or more."""
    header = F.concat_ws(",", *[_field(F.lit(c)) for c in df.columns])
    line = F.concat_ws(",", *[_field(F.col(f"`{c}`")) for c in df.columns])
    # The low 33 bits of these ids number the rows of a partition, which becomes one file.
    first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
    lines = df.select(F.when(first, F.concat(header, F.lit("\n"), line)).otherwise(line).alias("value"))
    lines.write.mode(mode).option("maxRecordsPerFile", 0).text(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder with a declared schema, failing on malformed lines."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("lineSep", "\n")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", _NEVER_IN_TEXT)
        .option("emptyValue", "")
        .csv(path)
    )
