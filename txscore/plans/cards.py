"""Jobs over the labelled card tables (``card_tx`` and ``card_csv``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txscore.operators import features as feat
from txscore.operators import profiling
from txscore.operators.features import CARD_FEATURES, CARD_KEY, CARD_LABEL
from txscore.session import run_folder
from txscore.sources import card_csv
from txscore.sources.tables import read_table


def card_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_tx")


def card_table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts, and each column's type and non-missing count."""
    return profiling.table_overview(card_table(spark, data_dir))


def describe_card_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, min, exact quartiles and max per column."""
    df = card_table(spark, data_dir)
    return profiling.describe_numeric(df, [c for c in df.columns if c != CARD_KEY])


def approx_card_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles within 1% rank error from mergeable sketches."""
    df = card_table(spark, data_dir)
    return profiling.approx_quartiles(df, [c for c in df.columns if c != CARD_KEY], 0.01)


def card_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column, NaN counted as missing."""
    return profiling.null_counts(card_table(spark, data_dir))


def card_class_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each fraud label, most frequent first."""
    return profiling.class_distribution(card_table(spark, data_dir), CARD_LABEL)


def card_amount_time_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """100-bin histograms of Amount and Time."""
    return profiling.histogram(card_table(spark, data_dir), ["Amount", "Time"], 100)


def standardize_amount_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount and Time replaced by their standardized values."""
    return feat.standardize_columns(card_table(spark, data_dir), ["Amount", "Time"])


def standardized_card_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """100-bin histograms of Amount and Time after standardization."""
    return profiling.histogram(standardize_amount_time(spark, data_dir), ["Amount", "Time"], 100)


def card_feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """100-bin histograms of all thirty features."""
    return profiling.histogram(card_table(spark, data_dir), CARD_FEATURES, 100)


def preview_card_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five rows with the smallest row_id."""
    return profiling.preview(card_table(spark, data_dir), CARD_KEY, 5)


def assemble_card_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unscaled feature vectors in table order, with the label."""
    return feat.assemble_features(card_table(spark, data_dir), CARD_KEY, CARD_LABEL, CARD_FEATURES)


def fit_card_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a standard scaler on the thirty features, store it and read it back."""
    from txscore.sources.models import load_scaler, save_scaler

    params = feat.fit_scaler(card_table(spark, data_dir), CARD_FEATURES)
    path = run_folder(spark, "scaler")
    save_scaler(params, path)
    return load_scaler(spark, path)


def apply_card_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled feature vectors from the stored scaler."""
    params = read_table(spark, data_dir, "scaler_params")
    return feat.apply_scaler(card_table(spark, data_dir), params, CARD_KEY, CARD_LABEL)


def stratified_card_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 split with exact per-class quotas."""
    df = card_table(spark, data_dir).select(CARD_KEY, CARD_LABEL)
    return feat.stratified_split(df, CARD_KEY, CARD_LABEL, 0.2, 42).select(CARD_KEY, CARD_LABEL, "split")


def split_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per split and class."""
    return stratified_card_split(spark, data_dir).groupBy("split", CARD_LABEL).agg(F.count(F.lit(1)).alias("rows"))


def normal_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-0 rows of the training split, all columns unchanged."""
    df = card_table(spark, data_dir)
    split = feat.stratified_split(df, CARD_KEY, CARD_LABEL, 0.2, 42)
    return feat.normal_rows(split.where(F.col("split") == "train"), CARD_LABEL).select(*df.columns)


# --- raw CSV ---------------------------------------------------------------


def _parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return card_csv.parse_card_lines(read_table(spark, data_dir, "card_csv"))


def read_card_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid CSV lines as typed rows keyed by line_no."""
    return card_csv.valid_card_rows(_parsed_lines(spark, data_dir))


def card_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each feature of the new CSV lines has moved from the labelled history."""
    return profiling.feature_drift(card_table(spark, data_dir), read_card_csv(spark, data_dir), CARD_FEATURES)


def quarantine_bad_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid CSV lines with the reason, also written to a quarantine folder."""
    bad = card_csv.invalid_card_lines(_parsed_lines(spark, data_dir))
    path = run_folder(spark, "csv_quarantine")
    bad.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


CSV_ROW_SCHEMA = T.StructType([T.StructField("line_no", T.LongType())] + list(card_csv.CARD_CSV_SCHEMA.fields))


def card_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed rows written as CSV with a header and read back unchanged."""
    path = run_folder(spark, "card_csv")
    card_csv.write_csv(read_card_csv(spark, data_dir), path)
    return card_csv.read_csv(spark, path, CSV_ROW_SCHEMA)


def prepare_card_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, validate, profile, standardize and write the cleaned CSV.

    The parsed lines are written once to the run folder, which cuts the
    lineage; the quarantine, the profiles (overview, summary, missing
    counts, class shares, histograms before and after scaling) and the
    cleaned CSV are written beside it. Returns the cleaned rows.
    """
    root = run_folder(spark, "prepare_card_dataset")
    parsed = _parsed_lines(spark, data_dir)
    parsed.write.mode("overwrite").parquet(f"{root}/parsed")
    parsed = spark.read.parquet(f"{root}/parsed")
    card_csv.invalid_card_lines(parsed).write.mode("overwrite").parquet(f"{root}/quarantine")
    rows = card_csv.valid_card_rows(parsed)
    profiles = {
        "overview": profiling.table_overview(rows),
        "summary": profiling.describe_numeric(rows, [*CARD_FEATURES, CARD_LABEL]),
        "missing": profiling.null_counts(rows),
        "class_shares": profiling.class_distribution(rows, CARD_LABEL),
        "histograms_raw": profiling.histogram(rows, ["Amount", "Time"], 100),
    }
    cleaned = feat.standardize_columns(rows, ["Amount", "Time"])
    profiles["histograms_scaled"] = profiling.histogram(cleaned, ["Amount", "Time"], 100)
    for name, profile in profiles.items():
        profile.write.mode("overwrite").parquet(f"{root}/profile/{name}")
    card_csv.write_csv(cleaned, f"{root}/cleaned")
    return card_csv.read_csv(spark, f"{root}/cleaned", CSV_ROW_SCHEMA)


# Reference SQL (DuckDB dialect, tables registered as views under their
# names) for the card class shares, the preview and the Amount/Time
# histograms; the tests compare the Spark jobs with it. Jobs that filter NaN
# in the V columns are checked against NumPy instead.
CARD_CLASS_SHARES_SQL = """
WITH c AS (SELECT "Class", count(*) AS rows FROM card_tx WHERE "Class" IS NOT NULL GROUP BY "Class")
SELECT "Class", rows, rows / sum(rows) OVER () AS share,
       (row_number() OVER (ORDER BY rows DESC, "Class" ASC))::INTEGER AS rank
FROM c
"""

PREVIEW_CARD_ROWS_SQL = "SELECT * FROM card_tx ORDER BY row_id LIMIT 5"


def histogram_sql(table: str, columns: list[str], bins: int = 100) -> str:
    """Equal-width bins from min to max (constant ranges widened by 0.5),
    the max in the last bin, every bin listed."""
    values = "\nUNION ALL\n".join(
        f"SELECT '{c}' AS \"column\", \"{c}\"::DOUBLE AS x FROM {table} WHERE \"{c}\" IS NOT NULL AND NOT isnan(\"{c}\")"
        for c in columns
    )
    return f"""
WITH v AS ({values}),
r AS (SELECT "column",
             CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
      FROM v GROUP BY "column"),
w AS (SELECT "column", lo, (hi - lo) / {bins} AS w FROM r),
b AS (SELECT v."column", least({bins - 1}, floor((x - lo) / w))::INTEGER AS bin FROM v JOIN w USING ("column")),
c AS (SELECT "column", bin, count(*) AS count FROM b GROUP BY "column", bin)
SELECT w."column", g.bin::INTEGER AS bin, lo + g.bin * w AS lower, lo + (g.bin + 1) * w AS upper,
       coalesce(c.count, 0) AS count
FROM w CROSS JOIN range({bins}) g(bin)
LEFT JOIN c ON c."column" = w."column" AND c.bin = g.bin
"""


# Amount and Time histograms of card_tx, as card_amount_time_histograms.
CARD_AMOUNT_TIME_HISTOGRAMS_SQL = histogram_sql("card_tx", ["Amount", "Time"])
