"""Lossless CSV I/O: RFC 4180 quoting, with an unquoted empty field for null and ``""`` for an empty string."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # Defaults to NUL, which makes the reader drop NUL characters inside quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new folder, one file per partition."""
    df.write.options(**_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read files written by ``write_csv``, failing on any header or value that does not match ``schema``."""
    # The reader replaces unquoted empty fields with this sentinel, then converts the sentinel to null.
    # With the default nullValue (an empty string), quoted empty strings would also become null.
    null_sentinel = uuid.uuid4().hex
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    return reader.csv(
        path,
        nullValue=null_sentinel,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
    )
