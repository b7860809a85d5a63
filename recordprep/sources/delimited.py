"""Reading ';'-delimited sign-up files straight from storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordprep.sources.lines import RECORD_FIELDS


def read_delimited(spark: SparkSession, path: str, fields: list[str] = RECORD_FIELDS,
                   sep: str = ";", partition_columns: list[str] | None = None) -> DataFrame:
    """Read delimited files with one header line each into string fields.

    Quotes are ordinary characters and nothing is trimmed or inferred.
    Missing trailing fields become '' and surplus fields are ignored, as
    Spark's permissive mode does.  A byte-order mark and CRLF endings are
    handled by the reader; blank lines are skipped.  ``partition_columns``
    keeps columns discovered from ``name=value`` folders (such as a file id).
    """
    schema = T.StructType([T.StructField(f, T.StringType()) for f in fields])
    df = (spark.read.schema(schema)
          .option("sep", sep).option("header", True).option("quote", "")
          .option("escape", "").option("mode", "PERMISSIVE")
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
          .option("nullValue", None).option("emptyValue", "")
          .csv(path))
    return df.select(*(partition_columns or []), *[F.coalesce(F.col(f), F.lit("")).alias(f) for f in fields])


def write_delimited(df: DataFrame, path: str, sep: str = ";", mode: str = "overwrite") -> None:
    """Write string fields so that ``read_delimited`` reads them back exactly."""
    (df.write.mode(mode)
     .option("sep", sep).option("header", True).option("quote", "")
     .option("escape", "").option("emptyValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))
