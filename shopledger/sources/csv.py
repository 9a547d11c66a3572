"""CSV import and export that keep text intact.

Spark's CSV defaults mangle two things common in exported listings: doubled
quotes inside quoted values and line breaks inside values.  Reading with
``multiLine`` and ``escape='"'`` and writing with the same escape keeps both.
Writers also must not trim whitespace, which Spark does by default.

Missing values: a CSV written by spreadsheet tools spells "missing" in many
ways.  Reading first as text, mapping every missing token to null, and only
then inferring column types with one ``try_cast`` pass means a column whose
values are all missing stays text instead of becoming an unusable type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.functions.missing import MISSING_TOKENS, missing_text_to_null

_READ_OPTIONS = {"header": "true", "multiLine": "true", "escape": '"', "quote": '"',
                 "mode": "FAILFAST"}
_WRITE_OPTIONS = {"header": "true", "escape": '"', "quote": '"',
                  "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                  "nullValue": "", "emptyValue": '""'}

# Types tried, narrowest first, when inferring a text column's type, each with
# the shape a value must have before a cast is even attempted (casting long
# free text just to see it fail is slow).
_INFER_ORDER = (
    ("bigint", r"^\s*[+-]?\d{1,19}\s*$"),
    ("double", r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"),
    ("boolean", r"^\s*(?i:true|false)\s*$"),
)


def read_csv(spark: SparkSession, path: str, schema: str | None = None,
             null_tokens=MISSING_TOKENS, multiline: bool = True) -> DataFrame:
    """Read a headed CSV file or folder.

    With ``schema`` (a DDL string) values are cast to it after missing
    tokens are nulled; a value that does not fit its type becomes null.
    Without it, each column gets the narrowest type in (bigint, double,
    boolean, string) that every non-missing value fits; the types are found
    in a single aggregate pass over the data.
    ``multiline=False`` lets Spark split large files across tasks when no
    value contains a line break.
    """
    opts = dict(_READ_OPTIONS, multiLine=str(bool(multiline)).lower())
    raw = spark.read.options(**opts).option("inferSchema", "false").csv(path)
    texts = raw.select(*[missing_text_to_null(F.col(f"`{c}`"), null_tokens).alias(c)
                         for c in raw.columns])
    if schema is not None:
        # A value that does not fit its declared type becomes null instead of
        # failing the whole read (casts are strict under ANSI mode).
        typed = spark.createDataFrame([], schema)
        return texts.select(*[F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name)
                              for f in typed.schema.fields])
    if not texts.columns:
        return texts
    checks = [F.count(F.col(f"`{c}`")).alias(f"{c}\u0001present") for c in texts.columns]
    for c in texts.columns:
        col = F.col(f"`{c}`")
        for t, shape in _INFER_ORDER:
            # Count values that are present but do not fit type t.
            fits = col.rlike(shape) & col.try_cast(t).isNotNull()
            checks.append(F.count_if(col.isNotNull() & ~fits).alias(f"{c}\u0001{t}"))
    misfits = texts.agg(*checks).first().asDict()
    out = []
    for c in texts.columns:
        # A column with no values at all stays text, so it can still be filled.
        chosen = "string"
        if misfits[f"{c}\u0001present"]:
            chosen = next((t for t, _ in _INFER_ORDER if misfits[f"{c}\u0001{t}"] == 0),
                          "string")
        out.append(F.col(f"`{c}`").cast(chosen).alias(c) if chosen != "string"
                   else F.col(f"`{c}`"))
    return texts.select(*out)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a headed CSV folder (one file per partition, no index column).

    Quotes, commas and line breaks inside values survive a round trip
    through ``read_csv``; leading and trailing spaces are kept.
    """
    df.write.mode(mode).options(**_WRITE_OPTIONS).csv(path)
