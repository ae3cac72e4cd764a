"""Training jobs: grow the isolation forest and the autoencoder on normal
training rows, compare both detectors on one stratified test set, and store
and reload the fitted models.

Shared preparation: rows with a missing (null or NaN) feature are left
out, the thirty features are standardized, and the rows are split 80/20 by
class with the seeded exact-quota split. The prepared table is
checkpointed once (to the session's checkpoint directory), because every
model pass reads it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txscore.operators import autoencoder as ae
from txscore.operators import features as feat
from txscore.operators import forest as iforest
from txscore.operators import logistic, metrics, one_class
from txscore.operators.ordered import flag_first_k, running_sums
from txscore.operators.features import CARD_FEATURES, CARD_KEY, CARD_LABEL
from txscore.plans.cards import read_card_csv
from txscore.session import cut_lineage, run_folder
from txscore.sources import models
from txscore.sources.tables import read_table

FOREST_Q = 0.999
AUTOENCODER_Q = 0.95
SEED = 42


def complete_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card rows whose thirty features are all present."""
    return read_table(spark, data_dir, "card_tx").where(feat.has_complete_features(CARD_FEATURES))


def prepare(df: DataFrame, train_only_scaling: bool = False) -> tuple[DataFrame, DataFrame]:
    """``(rows, scaler)``: rows are ``row_id, features, label, split``.

    By default the scaler is fitted on all rows before the split (the
    documented workflow); with ``train_only_scaling`` the split comes first
    and the scaler sees training rows only.
    """
    split = feat.stratified_split(df, CARD_KEY, CARD_LABEL, 0.2, SEED)
    fit_on = split.where(F.col("split") == "train") if train_only_scaling else split
    scaler = feat.fit_scaler(fit_on, CARD_FEATURES)
    terms = feat.scaler_terms(scaler)
    rows = cut_lineage(
        split.select(
            CARD_KEY,
            feat.scaled_vector(terms).alias("features"),
            F.col(CARD_LABEL).alias("label"),
            "split",
        )
    )
    return rows, scaler


def normal_training(rows: DataFrame) -> DataFrame:
    return rows.where((F.col("split") == "train") & (F.col("label") == 0))


def fit_isolation_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded 100-tree forest grown on normal training rows, stored as a
    tree table and read back."""
    rows, _ = prepare(complete_cards(spark, data_dir))
    forest = iforest.fit_isolation_forest(normal_training(rows), CARD_KEY, 100, 256, SEED)
    path = run_folder(spark, "forest")
    models.save_forest(forest, path)
    return models.load_forest(spark, path)


def tune_isolation_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area and average precision of forests grown on 64, 256 and 1,024 rows
    a tree, by five-fold cross-validation against the fraud labels."""
    cards = complete_cards(spark, data_dir)
    terms = feat.scaler_terms(feat.fit_scaler(cards, CARD_FEATURES))
    rows = cards.select(CARD_KEY, feat.scaled_vector(terms).alias("features"), F.col(CARD_LABEL).alias("label"))
    place = F.struct(F.xxhash64(F.lit(SEED).cast("bigint"), F.col(CARD_KEY)).alias("hash"), CARD_KEY)
    dealt = running_sums(rows.withColumns({"place": place, "one": F.lit(1).cast("bigint")}), "place", ["one"], by=["label"])
    dealt = cut_lineage(dealt.select(CARD_KEY, "features", "label", (F.col("one_upto") % 5).alias("fold")))
    found = []
    for size in (64, 256, 1024):
        for fold in range(5):
            own = dealt.where(F.col("fold") == fold)
            forest = iforest.fit_isolation_forest(dealt.where((F.col("fold") != fold) & (F.col("label") == 0)), CARD_KEY, 100, size, SEED)
            scores = cut_lineage(iforest.isolation_scores(own, iforest.collect_forest(forest)))
            quality = metrics.ranking_quality(scores, "score", F.col("label") == 1).first()
            found.append((size, quality.positives + quality.negatives, quality.roc_auc, quality.average_precision))
    folds = spark.createDataFrame(found, "sample_size int, n bigint, roc_auc double, average_precision double")
    both = lambda c: F.avg(F.when(F.col("roc_auc").isNotNull(), F.col(c))).alias(c)
    sizes = folds.groupBy("sample_size").agg(F.sum("n").alias("scored"), both("roc_auc"), both("average_precision"))
    best = F.row_number().over(Window.orderBy(F.desc_nulls_last("average_precision"), "sample_size")) == 1
    return sizes.withColumn("best", best.cast("int"))


def train_fraud_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability of fraud of every new card line, by a logistic
    regression on the labelled history. The model is stored and read back."""
    history = complete_cards(spark, data_dir)
    scaler = feat.fit_scaler(history, CARD_FEATURES)
    terms = feat.scaler_terms(scaler)
    rows = history.select(feat.scaled_vector(terms).alias("features"), (F.col(CARD_LABEL) == 1).alias("positive"))
    path = run_folder(spark, "fraud_classifier")
    scaler.write.parquet(f"{path}/scaler")
    logistic.fit_logistic(rows, len(CARD_FEATURES), penalty=0.005).write.parquet(f"{path}/weights")
    model, terms = spark.read.parquet(f"{path}/weights"), feat.scaler_terms(spark.read.parquet(f"{path}/scaler"))
    lines = read_card_csv(spark, data_dir)
    scaled = lines.select("line_no", feat.scaled_vector(terms).alias("features"), F.col(CARD_LABEL).cast("int").alias("label"))
    return logistic.with_probability(scaled, model).select("line_no", "probability", "label")


def network_table(spark: SparkSession, net: ae.DenseNetwork) -> DataFrame:
    """The network in the layout ``layer, unit, activation, bias, weights``."""
    return spark.createDataFrame(
        net.to_rows(), "layer int, unit int, activation string, bias double, weights array<double>"
    )


def fit_card_autoencoder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the autoencoder on normal training rows; losses per epoch.
    The trained weights are stored as a layer table."""
    rows, _ = prepare(complete_cards(spark, data_dir))
    net, history = ae.fit_autoencoder(normal_training(rows), CARD_KEY, seed=SEED)
    models.save_autoencoder(network_table(spark, net), run_folder(spark, "autoencoder"))
    return spark.createDataFrame(history, "epoch int, train_loss double, val_loss double")


def _compare(spark: SparkSession, data_dir: str, train_only: bool) -> DataFrame:
    rows, scaler = prepare(complete_cards(spark, data_dir), train_only_scaling=train_only)
    train_normal = normal_training(rows)
    test = rows.where(F.col("split") == "test")

    forest_table = cut_lineage(iforest.fit_isolation_forest(train_normal, CARD_KEY, 100, 256, SEED))
    forest = iforest.collect_forest(forest_table)
    train_scores = iforest.isolation_scores(train_normal, forest)
    forest_cut = metrics.percentile_threshold(train_scores, "score", FOREST_Q).select("cut")
    forest_flags = (
        iforest.isolation_scores(test, forest)
        .crossJoin(F.broadcast(forest_cut))
        .withColumn("prediction", F.when(F.col("score") > F.col("cut"), 1).otherwise(0))
    )

    net, _ = ae.fit_autoencoder(train_normal, CARD_KEY, seed=SEED)
    test_errors = cut_lineage(ae.reconstruction_errors(test, net))
    if train_only:
        calibration = ae.reconstruction_errors(train_normal, net)
    else:
        calibration = test_errors.where(F.col("label") == 0)
    ae_cut = metrics.percentile_threshold(calibration, "error", AUTOENCODER_Q).select("cut")
    ae_flags = test_errors.crossJoin(F.broadcast(ae_cut)).withColumn(
        "prediction", F.when(F.col("error") > F.col("cut"), 1).otherwise(0)
    )

    models.save_detectors(scaler, forest_table, network_table(spark, net), run_folder(spark, "detectors"))
    forest_report = metrics.report(forest_flags, "label", "prediction").withColumn("model", F.lit("isolation_forest"))
    ae_report = metrics.report(ae_flags, "label", "prediction").withColumn("model", F.lit("autoencoder"))
    return forest_report.unionByName(ae_report).select("model", "class", "precision", "recall", "f1", "support")


def compare_card_detectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest and autoencoder trained on normal training rows, reported per
    model and class on one stratified test set."""
    return _compare(spark, data_dir, train_only=False)


def compare_detectors_train_only_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``compare_card_detectors`` without test leakage: the scaler sees
    training rows only and the autoencoder cut comes from training errors."""
    return _compare(spark, data_dir, train_only=True)


def one_class_svm_test_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows flagged by a one-class SVM trained on normal training rows.

    The cut is the 99.9th percentile of the training rows' scores. The model is
    stored, and read back for scoring.
    """
    rows, _ = prepare(complete_cards(spark, data_dir))
    train = normal_training(rows)
    gamma = 1.0 / len(CARD_FEATURES)
    path = run_folder(spark, "one_class")
    models.save_one_class(one_class.fit_one_class(train, CARD_KEY, gamma, nu=0.5, seed=SEED), path)
    model = models.load_one_class(spark, path)
    cut = metrics.percentile_threshold(one_class.one_class_scores(train, model, gamma), "score", 0.999).select("cut")
    scores = one_class.one_class_scores(rows.where(F.col("split") == "test"), model, gamma)
    return scores.crossJoin(F.broadcast(cut)).select(
        CARD_KEY, "score", F.when(F.col("score") > F.col("cut"), 1).otherwise(0).alias("prediction"), "label"
    )


def planted_recall(scaled: DataFrame, planted: str = "planted") -> DataFrame:
    """Train a forest on unplanted normal rows of ``row_id, features,
    label, planted`` and measure the share of planted rows among the
    ``planted``-count highest scores (ties to the smaller row_id).

    The rows are ranked within ranges of the score, so their number may grow
    with the table.
    """
    forest_table = iforest.fit_isolation_forest(
        scaled.where(~F.col(planted) & (F.col("label") == 0)), CARD_KEY, 100, 256, SEED
    )
    forest = iforest.collect_forest(forest_table)
    scores = cut_lineage(iforest.isolation_scores(scaled, forest).join(scaled.select(CARD_KEY, planted), on=CARD_KEY))
    k = scaled.agg(F.count_if(F.col(planted)).alias("k"))
    top = flag_first_k(scores.where(F.col("score").isNotNull()), -F.col("score"), CARD_KEY, k)
    return top.agg(
        F.count_if(F.col(planted)).alias("planted"),
        (F.count_if(F.col("_first") & F.col(planted)) / F.greatest(F.count_if(F.col(planted)), F.lit(1))).cast("double").alias("recall"),
    )


def save_load_detectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the scaler, forest and autoencoder, store them, reload them and
    compare the scores of every card row before and after.

    One row per model: rows compared and the largest absolute score
    difference (0 when the round trip is exact).
    """
    rows, scaler = prepare(complete_cards(spark, data_dir))
    train_normal = normal_training(rows)
    forest_table = cut_lineage(iforest.fit_isolation_forest(train_normal, CARD_KEY, 100, 256, SEED))
    net, _ = ae.fit_autoencoder(train_normal, CARD_KEY, seed=SEED)
    paths = models.save_detectors(scaler, forest_table, network_table(spark, net), run_folder(spark, "detectors"))

    cards = complete_cards(spark, data_dir)
    before = ae.score_with_both(
        cards.select(CARD_KEY, feat.scaled_vector(feat.scaler_terms(scaler)).alias("features"), F.col(CARD_LABEL).alias("label")),
        iforest.collect_forest(forest_table),
        net,
    )
    loaded_scaler = models.load_scaler(spark, paths["scaler"])
    after = ae.score_with_both(
        cards.select(CARD_KEY, feat.scaled_vector(feat.scaler_terms(loaded_scaler)).alias("features"), F.col(CARD_LABEL).alias("label")),
        iforest.collect_forest(models.load_forest(spark, paths["forest"])),
        ae.collect_network(models.load_autoencoder(spark, paths["autoencoder"])),
    )
    both = before.alias("b").join(after.alias("a"), on=CARD_KEY)
    return both.select(
        F.explode(
            F.array(
                F.struct(F.lit("isolation_forest").alias("model"), F.abs(F.col("b.score") - F.col("a.score")).alias("diff")),
                F.struct(F.lit("autoencoder").alias("model"), F.abs(F.col("b.error") - F.col("a.error")).alias("diff")),
            )
        ).alias("d")
    ).groupBy(F.col("d.model").alias("model")).agg(
        F.count(F.lit(1)).alias("rows"), F.max("d.diff").alias("max_abs_diff")
    )
