"""CSV dialects of the lake: comma files with quoted cells and semicolon files with JSON cells.

The writer quotes a field with ``"`` when it holds the separator, a quote, CR
or LF, or is empty; it doubles inner quotes and writes null as an empty
unquoted field. Blanks are kept on both sides, so text round-trips exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: Records in a file at most. A file whose cells may span lines is read by one task.
FILE_RECORDS = 50_000


def _dialect(sep: str, line_sep: str | None, writing: bool) -> dict[str, str]:
    options = {
        "sep": sep,
        "quote": '"',
        "escape": '"',
        "header": "true",
        "nullValue": "",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "encoding": "UTF-8",
    }
    if writing:
        # The empty string is written as a quoted empty field, null as nothing.
        options["emptyValue"] = '""'
    else:
        # An unquoted empty field already reads as null; a marker that no text
        # holds keeps a quoted empty field as the empty string.
        options["nullValue"] = "\u0000"
        options["emptyValue"] = ""
    if line_sep is not None:
        options["lineSep"] = line_sep
    return options


def write_csv(
    df: DataFrame,
    path: str,
    sep: str = ",",
    line_sep: str = "\r\n",
    mode: str = "overwrite",
) -> None:
    """Write ``df`` as a CSV dataset (a folder of part files), replacing earlier output.

    A file holds ``FILE_RECORDS`` records at most, so larger tables give more files, not larger ones.
    """
    df.write.mode(mode).option("maxRecordsPerFile", FILE_RECORDS).options(**_dialect(sep, line_sep, writing=True)).csv(path)


def text_schema(columns: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    sep: str = ",",
    columns: Sequence[str] | None = None,
    multiline: bool = False,
    null_values: Sequence[str] = (),
) -> DataFrame:
    """Read a CSV dataset with a header line.

    With ``schema`` the header is checked against the declared names, so a
    file whose columns moved is rejected instead of silently misread. Without
    it every column is read as text under its header name. ``columns`` keeps
    only the named columns, chosen by header name, and the CSV parser skips
    the others. ``multiline`` allows quoted cells that span lines; it makes
    each file a single split, which ``write_csv`` keeps small. Values listed in ``null_values`` read as null.
    """
    reader = spark.read.options(**_dialect(sep, None, writing=False)).option(
        "multiLine", "true" if multiline else "false"
    )
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "false")
    else:
        reader = reader.option("inferSchema", "false")
    df = reader.csv(path)
    if null_values:
        from pyspark.sql import functions as F

        df = df.select(
            *[
                F.when(F.col(c).isin(list(null_values)), None).otherwise(F.col(c)).alias(c)
                if isinstance(df.schema[c].dataType, T.StringType)
                else F.col(c)
                for c in df.columns
            ]
        )
    if columns is not None:
        missing = [c for c in columns if c not in df.columns]
        if missing:
            raise ValueError(f"columns not in the file header: {missing}")
        df = df.select(*columns)
    return df
