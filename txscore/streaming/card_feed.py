"""A feed of raw card lines, scored by both detectors as they arrive.

The scored rows are appended to a table. The alert feed follows that table, so
that each line is scored once; it can start as soon as the table exists. Both
feeds keep no state but their checkpoints, and a restart neither repeats nor
loses rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txscore.operators.autoencoder import DenseNetwork, score_with_both
from txscore.operators.features import CARD_LABEL, scaled_vector
from txscore.operators.forest import PackedForest
from txscore.sources.card_csv import parse_card_feed, valid_card_rows

SCORED_SCHEMA = "line_no bigint, forest_score double, forest_flag int, ae_error double, ae_flag int, Class int"


def read_line_stream(spark: SparkSession, source: str) -> DataFrame:
    """Landed Parquet files of ``line_no, line`` as a stream."""
    return spark.readStream.schema("line_no bigint, line string").parquet(source)


def score_lines(
    lines: DataFrame,
    terms: list[tuple[str, float, float]],
    forest: PackedForest,
    network: DenseNetwork,
    forest_cut: float | None,
    ae_cut: float | None,
) -> DataFrame:
    """Valid lines with the score and flag of each detector.

    A score strictly above its cut is flagged. Lines with a missing feature have
    null scores and are not flagged, and neither is any line where a cut is null.
    """
    cards = valid_card_rows(parse_card_feed(lines))
    scaled = cards.select("line_no", scaled_vector(terms).alias("features"), F.col(CARD_LABEL).alias("label"))
    above = lambda score, cut: F.when(F.col(score) > F.lit(cut).cast("double"), 1).otherwise(0)
    return score_with_both(scaled, forest, network, key="line_no").select(
        "line_no",
        F.col("score").alias("forest_score"),
        above("score", forest_cut).alias("forest_flag"),
        F.col("error").alias("ae_error"),
        above("error", ae_cut).alias("ae_flag"),
        F.col("label").alias(CARD_LABEL),
    )


def suspected_fraud(spark: SparkSession, scored_table: str) -> DataFrame:
    """Stream of the rows of a scored table that either detector flags."""
    scored = spark.readStream.schema(SCORED_SCHEMA).parquet(scored_table)
    return scored.where((F.col("forest_flag") == 1) | (F.col("ae_flag") == 1))
