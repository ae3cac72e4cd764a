"""Labelled card CSV: parsing raw lines, quarantine and CSV round trips.

Raw lines arrive as rows ``(line_no, line)``. Parsing is a pure column
expression (split on commas outside double quotes, strip the quotes,
validate and cast), so it runs in the scan's codegen stage; the header line
is found with one ``min_by`` aggregate and broadcast as a one-row table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txscore.operators.features import CARD_FEATURES, CARD_LABEL

# Decimal or exponent form, optional sign.
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

CARD_CSV_SCHEMA = T.StructType(
    [T.StructField(c, T.DoubleType()) for c in CARD_FEATURES]
    + [T.StructField(CARD_LABEL, T.IntegerType())]
)


def _clean(line: Column) -> Column:
    return F.regexp_replace(line, r"\r$", "")


def _fields(text: Column) -> Column:
    """The fields of a line, without the quotes around them.

    A comma separates fields if an even number of double quotes follows it, so
    in a line with an unbalanced quote the text before that quote counts as
    quoted. Commas inside quotes become semicolons, which are as invalid in a
    number. The time taken grows in proportion to the line.
    """
    # Counted from the end, every other part between double quotes is quoted.
    parts = F.transform(F.reverse(F.split(text, '"')), lambda x, i: F.when(i % 2 == 1, F.translate(x, ",", ";")).otherwise(x))
    marked = F.array_join(F.reverse(parts), '"')
    return F.transform(F.split(marked, ","), lambda x: F.regexp_replace(x, r'^"(.*)"$', "$1"))


def parse_card_lines(lines: DataFrame, key: str = "line_no", text: str = "line") -> DataFrame:
    """Every data line parsed, with ``reason`` null for valid lines.

    The header is the line with the smallest key; empty lines and repeats of
    the header are skipped. Output: key, the 31 typed columns, ``reason``
    (``field_count`` or ``bad_value``) and the raw ``line``.
    """
    header = lines.agg(F.min_by(_clean(F.col(text)), F.col(key)).alias("_header"))
    cleaned = lines.crossJoin(F.broadcast(header)).select(
        F.col(key), F.col(text).alias("line"), _clean(F.col(text)).alias("_s"), "_header"
    )
    return _typed_lines(cleaned.where((F.col("_s") != "") & (F.col("_s") != F.col("_header"))), key)


def parse_card_feed(lines: DataFrame, key: str = "line_no", text: str = "line") -> DataFrame:
    """As ``parse_card_lines`` for lines that arrive in any order, as in a
    stream: no line is taken as the header, and a header fails as a bad value."""
    return _typed_lines(lines.select(F.col(key), F.col(text).alias("line"), _clean(F.col(text)).alias("_s")).where(F.col("_s") != ""), key)


def _typed_lines(body: DataFrame, key: str) -> DataFrame:
    parts = body.withColumn("_f", _fields(F.col("_s")))
    number_ok = [
        (F.get(F.col("_f"), i) == "") | F.get(F.col("_f"), i).rlike(_NUMBER) for i in range(len(CARD_FEATURES))
    ]
    all_ok = F.lit(True)
    for ok in number_ok:
        all_ok = all_ok & ok
    class_ok = F.get(F.col("_f"), len(CARD_FEATURES)).isin("0", "1")
    reason = F.when(F.size("_f") != len(CARD_FEATURES) + 1, F.lit("field_count")).when(
        ~(all_ok & class_ok), F.lit("bad_value")
    )
    typed = [
        F.when(F.get(F.col("_f"), i) != "", F.get(F.col("_f"), i).try_cast("double")).alias(c)
        for i, c in enumerate(CARD_FEATURES)
    ]
    return parts.select(
        key,
        *typed,
        F.get(F.col("_f"), len(CARD_FEATURES)).try_cast("int").alias(CARD_LABEL),
        reason.alias("reason"),
        "line",
    )


def valid_card_rows(parsed: DataFrame, key: str = "line_no") -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(key, *CARD_FEATURES, CARD_LABEL)


def invalid_card_lines(parsed: DataFrame, key: str = "line_no") -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select(key, "reason", "line")


def write_csv(df: DataFrame, path: str) -> None:
    """Replace ``path`` with ``df`` as CSV with a header line, no index."""
    df.write.mode("overwrite").option("header", True).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read CSV with a header; a fixed ``schema`` avoids an inference pass."""
    reader = spark.read.option("header", True)
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)
