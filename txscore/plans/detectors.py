"""Jobs that apply stored detectors (scaler, isolation forest, autoencoder)
to the card table and report their quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txscore.operators import autoencoder as ae
from txscore.operators import features as feat
from txscore.operators import forest as iforest
from txscore.operators import metrics, profiling
from txscore.operators.features import CARD_FEATURES, CARD_KEY, CARD_LABEL
from txscore.operators.neighbours import nearest_rows
from txscore.session import cut_lineage
from txscore.sources.card_csv import parse_card_feed, valid_card_rows
from txscore.sources.tables import read_table
from txscore.streaming import card_feed

FOREST_CONTAMINATION_Q = 0.999
AUTOENCODER_Q = 0.95


def scaled_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """``row_id, features, label`` scaled with the stored scaler."""
    params = read_table(spark, data_dir, "scaler_params")
    return feat.apply_scaler(read_table(spark, data_dir, "card_tx"), params, CARD_KEY, CARD_LABEL)


def stored_forest(spark: SparkSession, data_dir: str) -> iforest.PackedForest:
    return iforest.collect_forest(read_table(spark, data_dir, "forest_trees"))


def stored_network(spark: SparkSession, data_dir: str) -> ae.DenseNetwork:
    return ae.collect_network(read_table(spark, data_dir, "ae_layers"))


def flag_above_cut(scored: DataFrame, score: str, label: str, q: float) -> DataFrame:
    """Add ``cut`` (exact q-percentile of the scores of label-0 rows) and
    ``prediction`` (1 when the score is strictly above it, else 0).

    The cut is a one-row aggregate broadcast back onto the rows.
    """
    cut = metrics.percentile_threshold(scored.where(F.col(label) == 0), score, q).select("cut")
    return scored.crossJoin(F.broadcast(cut)).withColumn(
        "prediction", F.when(F.col(score) > F.col("cut"), 1).otherwise(0)
    )


def isolation_scores_given_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean path length and anomaly score of every card row."""
    return iforest.isolation_scores(scaled_cards(spark, data_dir), stored_forest(spark, data_dir))


def _forest_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = cut_lineage(isolation_scores_given_forest(spark, data_dir))
    return flag_above_cut(scores, "score", "label", FOREST_CONTAMINATION_Q)


def forest_flags_given_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest flags at the 99.9th percentile of normal rows' scores."""
    return _forest_flags(spark, data_dir).select(CARD_KEY, "score", "cut", F.col("prediction").cast("int"), "label")


def forest_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support of the forest's flags."""
    flags = _forest_flags(spark, data_dir).where(F.col("score").isNotNull())
    return metrics.report(flags, "label", "prediction")


def forest_overall_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, macro and weighted averages of the forest's report."""
    flags = _forest_flags(spark, data_dir).where(F.col("score").isNotNull())
    return metrics.overall_metrics(metrics.class_metrics(flags, "label", "prediction"))


def reconstruct_card_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled input and autoencoder output of every card row."""
    return ae.reconstruct(scaled_cards(spark, data_dir), stored_network(spark, data_dir))


def card_reconstruction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean squared reconstruction error of every card row."""
    return ae.reconstruction_errors(scaled_cards(spark, data_dir), stored_network(spark, data_dir))


def autoencoder_error_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 95th percentile of normal rows' errors, with their count."""
    errors = card_reconstruction_errors(spark, data_dir).where(F.col("label") == 0)
    return metrics.percentile_threshold(errors, "error", AUTOENCODER_Q)


def approx_error_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """95th percentile cut of normal rows' errors within 0.1% rank error."""
    errors = card_reconstruction_errors(spark, data_dir).where(F.col("label") == 0)
    return metrics.approx_percentile_threshold(errors, "error", AUTOENCODER_Q, 0.001)


def _ae_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    errors = cut_lineage(card_reconstruction_errors(spark, data_dir))
    return flag_above_cut(errors, "error", "label", AUTOENCODER_Q)


def autoencoder_flags_given_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Autoencoder flags at the 95th percentile of normal rows' errors."""
    return _ae_flags(spark, data_dir).select(CARD_KEY, "error", "cut", F.col("prediction").cast("int"), "label")


def autoencoder_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support of the autoencoder's flags."""
    flags = _ae_flags(spark, data_dir).where(F.col("error").isNotNull())
    return metrics.report(flags, "label", "prediction")


def both_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """``row_id, score, error, label`` of every card row, saved for repeated use."""
    return cut_lineage(ae.score_with_both(scaled_cards(spark, data_dir), stored_forest(spark, data_dir), stored_network(spark, data_dir)))


def detector_cuts(both: DataFrame) -> DataFrame:
    """One row ``forest_cut, ae_cut``: the cuts of both detectors on normal rows."""
    normal = both.where(F.col("label") == 0)
    forest_cut = metrics.percentile_threshold(normal, "score", FOREST_CONTAMINATION_Q).select(F.col("cut").alias("forest_cut"))
    ae_cut = metrics.percentile_threshold(normal, "error", AUTOENCODER_Q).select(F.col("cut").alias("ae_cut"))
    return forest_cut.crossJoin(ae_cut)


def score_card_rows_with_detectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both stored detectors' scores and flags for every card row.

    One scan, one scaling and one Python pass per Arrow batch compute both
    scores; the scored rows are checkpointed once so the two cuts and the
    flags read the same data.
    """
    both = both_scores(spark, data_dir)
    flagged = both.crossJoin(F.broadcast(detector_cuts(both).select(F.col("forest_cut").alias("_fcut"), F.col("ae_cut").alias("_acut"))))
    forest_flag = F.when(F.col("score") > F.col("_fcut"), 1).otherwise(0)
    ae_flag = F.when(F.col("error") > F.col("_acut"), 1).otherwise(0)
    return flagged.select(
        CARD_KEY,
        F.col("score").alias("forest_score"),
        forest_flag.alias("forest_flag"),
        F.col("error").alias("ae_error"),
        ae_flag.alias("ae_flag"),
        F.when((forest_flag == 1) & (ae_flag == 1), 1).otherwise(0).alias("both_flag"),
    )


def detector_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area and average precision of both stored detectors, whatever their cuts."""
    both = both_scores(spark, data_dir)
    fraud = F.col("label") == 1
    forest = metrics.ranking_quality(both, "score", fraud).select(F.lit("isolation_forest").alias("model"), "*")
    return forest.unionByName(metrics.ranking_quality(both, "error", fraud).select(F.lit("autoencoder").alias("model"), "*"))


def forest_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of forest scores per class, with the share that a cut at each bin would flag."""
    scores = cut_lineage(isolation_scores_given_forest(spark, data_dir).select("score", F.col("label").alias(CARD_LABEL)))
    return profiling.class_histogram(scores, "score", CARD_LABEL, 100)


def explain_autoencoder_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three features that drive each row the autoencoder flags, with the values it expected.

    Only flagged rows are reconstructed in full.
    """
    flagged = _ae_flags(spark, data_dir).where(F.col("prediction") == 1).select(CARD_KEY)
    cards = read_table(spark, data_dir, "card_tx").join(flagged, CARD_KEY, "left_semi")
    terms = feat.scaler_terms(read_table(spark, data_dir, "scaler_params"))
    values = F.array(*[F.col(name).cast("double") for name, _, _ in terms])
    # The unscaled values travel with the key, so that no join has to fetch them.
    scaled = cards.select(F.struct(CARD_KEY, values.alias("values")).alias("card"), feat.scaled_vector(terms).alias("features"))
    return ae.explain_errors(ae.reconstruct(scaled, stored_network(spark, data_dir), key="card"), terms, 3).select(
        f"card.{CARD_KEY}", "rank", "feature", F.get("card.values", F.col("position")).alias("value"), "expected", "share"
    )


def scored_card_lines(spark: SparkSession, data_dir: str, lines: DataFrame) -> DataFrame:
    """New card lines, a table or a stream, scored by both stored detectors with
    cuts from the labelled history."""
    cuts = detector_cuts(both_scores(spark, data_dir)).first()
    terms = feat.scaler_terms(read_table(spark, data_dir, "scaler_params"))
    return card_feed.score_lines(lines, terms, stored_forest(spark, data_dir), stored_network(spark, data_dir), cuts.forest_cut, cuts.ae_cut)


def similar_past_frauds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three known frauds that most resemble each new card line that a detector flags.

    Likeness is the distance over all scaled features. Frauds with a missing
    feature are left out, and equal ones count once, under their smallest id.
    """
    lines = read_table(spark, data_dir, "card_csv")
    flagged = scored_card_lines(spark, data_dir, lines).where("forest_flag = 1 or ae_flag = 1").select("line_no")
    features = feat.scaled_vector(feat.scaler_terms(read_table(spark, data_dir, "scaler_params"))).alias("features")
    asked = valid_card_rows(parse_card_feed(lines)).join(flagged, "line_no", "left_semi").select(F.col("line_no").alias("asked_id"), features)
    frauds = read_table(spark, data_dir, "card_tx").where((F.col(CARD_LABEL) == 1) & feat.has_complete_features(CARD_FEATURES))
    known = frauds.groupBy(*CARD_FEATURES).agg(F.min(CARD_KEY).alias("known_id")).select("known_id", features)
    return nearest_rows(asked, known, 3, len(CARD_FEATURES)).select(
        F.col("asked_id").alias("line_no"), "rank", F.col("known_id").alias(CARD_KEY), "distance"
    )
