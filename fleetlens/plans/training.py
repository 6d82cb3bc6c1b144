"""Training, tuning and scoring jobs.

The jobs pass tables to each other by key (``car_id``), never by row order.
Feature tables are written by the feature job and read back, which also cuts
the lineage before the many small model-fitting jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.columns import segment_of
from fleetlens.model.booster import Booster, BoostParams
from fleetlens.model.classifier import fit_classifier, fit_models, load_model, model_classes, over_all_cores, save_model, score
from fleetlens.model.tuning import (
    as_records, best_candidate, candidate_grid, cross_validate, losses_by_round, round_by_round,
)
from fleetlens.operators.evaluation import enforce_quality_gate, metrics_report, quality_report
from fleetlens.operators.joins import align_by_position, align_predictions
from fleetlens.operators.sampling import stratified_folds, stratified_split
from fleetlens.plans.features import build_features
from fleetlens.session import newest, remember, run_dir
from fleetlens.sources.sinks import read_record, write_parquet, write_predictions, write_record
from fleetlens.sources.tables import read_csv, read_table

# The settings used when no tuned parameters record is given: the grid's
# candidate with 300 iterations at depth 3.
DEFAULT_CANDIDATE = 5
METRIC_COLUMNS = ["accuracy", "f1_macro", "f1_weighted", "roc_auc", "recall"]


def default_params(spark: SparkSession, base_dir: str) -> BoostParams:
    grid = dict(candidate_grid(read_table(spark, base_dir, "param_grid")))
    return grid.get(DEFAULT_CANDIDATE) or BoostParams()


def labelled_train_features(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    feats = build_features(spark, base_dir, out_dir, outputs=("train",))
    return feats.filter(F.col("target_class").isNotNull()).drop("car_set")


def save_metrics_record(spark: SparkSession, metrics: DataFrame, path: str | None = None) -> DataFrame:
    """Store a metrics record as a table and return it as stored."""
    path = path or run_dir(spark, "metrics")
    write_record(metrics, path)
    return read_record(spark, path).select(*metrics.columns)


def read_params_record(spark: SparkSession, path: str) -> BoostParams:
    return BoostParams.from_row(read_record(spark, path).first())


def with_validation(df: DataFrame, seed: int = 42) -> DataFrame:
    """Labelled cars with a boolean ``valid``, true for a stratified fifth of them."""
    split = stratified_split(df, seed=seed, out="_split")
    return split.withColumn("valid", F.col("_split") == "holdout").drop("_split")


def tune_model(spark: SparkSession, base_dir: str, out_dir: str | None = None, feats: DataFrame | None = None) -> DataFrame:
    """Tune over the candidate grid, refit the winner, report holdout metrics, save everything.

    A stratified holdout of ceil(0.2 n) labelled cars is set aside; candidates
    are scored by mean macro recall over three stratified folds of the other
    cars. A stratified fifth of those (never the holdout) finds the number of
    rounds after which the winner no longer improves; it is then refit on all of
    them and scored on the holdout. Writes ``params``, ``metrics`` and ``model``
    under ``out_dir``, where later jobs of any process find them. ``feats`` are the
    features of the labelled cars, if they are built already.
    """
    out_dir = out_dir or run_dir(spark, "tuning")
    if feats is None:
        feats = labelled_train_features(spark, base_dir, f"{out_dir}/features")
    split = stratified_split(feats, seed=42)
    train = split.filter(F.col("split") == "train").drop("split")
    holdout = split.filter(F.col("split") == "holdout").drop("split")
    candidates = candidate_grid(read_table(spark, base_dir, "param_grid"))
    cv = cross_validate(train, candidates)
    cid, best = best_candidate(cv, candidates)
    parted = with_validation(train, seed=43)
    checked, model = fit_models(parted.withColumn("fold", F.col("valid").cast("int")).drop("valid"), [(best, 1), (best, None)], part="fold")
    curve = losses_by_round(round_by_round(parted, best, "valid", model=checked))
    model = model.cut_to(curve.orderBy("valid_loss", "iteration").first()["iteration"])
    save_model(model, f"{out_dir}/model")
    # Stored, since the metrics read it several times.
    scored = write_parquet(score(model, over_all_cores(holdout), drop=("target_reg",)), f"{out_dir}/holdout")
    write_record(metrics_report(spark.read.parquet(scored)), f"{out_dir}/metrics")
    write_record(as_records(spark, best, cid), f"{out_dir}/params")
    remember(spark, base_dir, "params", f"{out_dir}/params")
    remember(spark, base_dir, "model", f"{out_dir}/model")
    m = read_record(spark, f"{out_dir}/metrics").first()
    is_best = F.col("candidate_id") == F.lit(cid)
    return cv.select(
        "candidate_id", "iterations", "depth", "learning_rate", "l2_leaf_reg", "border_count", "mean_cv_recall",
        is_best.alias("best"),
        *[F.when(is_best, F.lit(float(m[c]) if m[c] is not None else None)).cast("double").alias(c) for c in METRIC_COLUMNS],
    )


def grid_search(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cross-validated macro recall of every candidate on all labelled cars; the winner is refit and saved."""
    out_dir = out_dir or run_dir(spark, "grid-search")
    feats = labelled_train_features(spark, base_dir, f"{out_dir}/features")
    candidates = candidate_grid(read_table(spark, base_dir, "param_grid"))
    results = cross_validate(feats, candidates)
    _, best = best_candidate(results, candidates)
    save_model(fit_classifier(feats, best), f"{out_dir}/model")
    return results


def refit_model(spark: SparkSession, base_dir: str, params_path: str | None = None) -> DataFrame:
    """Fit on all labelled training cars with the saved settings and save the model for scoring.

    The settings come from ``params_path``, else from the newest tuning run on
    the same tables, else the default candidate. Later scoring jobs use this
    model. Returns its in-sample prediction per training car.
    """
    params_path = params_path or newest(spark, base_dir, "params")
    params = read_params_record(spark, params_path) if params_path else default_params(spark, base_dir)
    feats = labelled_train_features(spark, base_dir)
    path = save_model(fit_classifier(feats, params), run_dir(spark, "model"))
    remember(spark, base_dir, "model", path)
    scored = score(load_model(path), feats, drop=("target_reg",))
    return scored.select("car_id", "target_class", "prediction")


def scoring_model(spark: SparkSession, base_dir: str, model_path: str | None = None) -> Booster:
    """The given model, else the one that any process saved last for these tables, else a new one."""
    path = model_path or newest(spark, base_dir, "model")
    if path is None:
        feats = labelled_train_features(spark, base_dir)
        path = save_model(fit_classifier(feats, default_params(spark, base_dir)), run_dir(spark, "model"))
        remember(spark, base_dir, "model", path)
    return load_model(path)


def batch_score(
    spark: SparkSession,
    base_dir: str,
    model_path: str | None = None,
    out_path: str | None = None,
    probabilities: bool = False,
    cars: str = "test",
) -> DataFrame:
    """Score a car table with the saved classifier and write one prediction per car, keyed by car_id.

    ``cars`` is ``test`` (car_test), ``train`` or ``model_test``.
    """
    model = scoring_model(spark, base_dir, model_path)
    feats = build_features(spark, base_dir, outputs=(cars,)).drop("car_set")
    scored = score(model, feats)
    cols = ["car_id", "prediction"] + ([f"p_{c}" for c in model_classes(model)] if probabilities else [])
    out_path = out_path or run_dir(spark, "predictions")
    write_predictions(scored.select(*cols), out_path)
    return spark.read.parquet(out_path).select(*cols)


def batch_score_probabilities(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    return batch_score(spark, base_dir, model_path, probabilities=True)


def model_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score the gate cars with a fitted model, save it, load it, score again and compare."""
    fitted = fit_classifier(labelled_train_features(spark, base_dir), default_params(spark, base_dir))
    feats = build_features(spark, base_dir, outputs=("model_test",)).drop("car_set")
    classes = model_classes(fitted)
    before = score(fitted, feats).select("car_id", "prediction", *[f"p_{c}" for c in classes])
    copy = save_model(fitted, run_dir(spark, "model-copy"))
    after = score(load_model(copy), feats).select("car_id", "prediction", *[f"p_{c}" for c in classes])
    b = before.select("car_id", F.col("prediction").alias("prediction_before"), *[F.col(f"p_{c}").alias(f"b_{c}") for c in classes])
    a = after.select("car_id", F.col("prediction").alias("prediction_after"), *[F.col(f"p_{c}").alias(f"a_{c}") for c in classes])
    diff = F.greatest(*[F.abs(F.col(f"b_{c}") - F.col(f"a_{c}")) for c in classes]) if len(classes) > 1 else F.abs(F.col(f"b_{classes[0]}") - F.col(f"a_{classes[0]}"))
    return b.join(a, "car_id", "full").select("car_id", "prediction_before", "prediction_after", diff.alias("max_prob_diff"))


SEGMENTS = ("elite", "common")


def segment_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """One classifier per segment, each scoring the gate cars of its own segment."""
    params, train = default_params(spark, base_dir), labelled_train_features(spark, base_dir)
    paths = {
        s: save_model(fit_classifier(train.filter(segment_of(F.col("car_type")) == s), params), run_dir(spark, f"model-{s}"))
        for s in SEGMENTS
    }
    feats = build_features(spark, base_dir, outputs=("model_test",)).drop("car_set")
    feats = feats.withColumn("segment", segment_of(F.col("car_type")))
    parts = []
    for s in SEGMENTS:
        mine = feats.filter(F.col("segment") == s)
        scored = score(load_model(paths[s]), mine, drop=("target_reg",))
        parts.append(scored.select("car_id", "segment", "target_class", "prediction"))
    return parts[0].unionByName(parts[1])


def end_to_end_model_run(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Features, tuning, refit, scoring of the gate cars and the acceptance gate, in one run.

    The gate is reported as rows, not raised; ``enforce_quality_gate`` raises.
    """
    out_dir = out_dir or run_dir(spark, "workflow")
    feats = build_features(spark, base_dir, f"{out_dir}/features")
    train = feats.filter((F.col("car_set") == "train") & F.col("target_class").isNotNull()).drop("car_set")
    tune_model(spark, base_dir, f"{out_dir}/tuning", train)
    params = read_params_record(spark, f"{out_dir}/tuning/params")
    model = fit_classifier(train, params)
    save_model(model, f"{out_dir}/model")
    remember(spark, base_dir, "model", f"{out_dir}/model")
    gate = feats.filter(F.col("car_set") == "model_test").drop("car_set")
    scored = score(load_model(f"{out_dir}/model"), gate)
    write_predictions(scored.select("car_id", "prediction"), f"{out_dir}/predictions")
    predictions = spark.read.parquet(f"{out_dir}/predictions")
    truth = gate.filter(F.col("target_class").isNotNull()).select("car_id", "target_class")
    aligned = align_predictions(truth, predictions.join(truth.select("car_id"), "car_id", "left_semi"))
    return quality_report(aligned)


def gate_predictions(
    spark: SparkSession, predictions_path: str, base_dir: str, truth_table: str = "model_test", enforce: bool = True
) -> DataFrame:
    """The acceptance gate on stored predictions: pair them with the labelled cars by key and check.

    Cars without a class are left out of the truth. Missing or repeated keys
    raise ``AlignmentError``; with ``enforce`` a missed threshold raises
    ``QualityGateError``, which fails the run.
    """
    truth = read_table(spark, base_dir, truth_table).filter(F.col("target_class").isNotNull())
    predictions = spark.read.parquet(predictions_path).join(truth.select("car_id"), "car_id", "left_semi")
    report = quality_report(align_predictions(truth.select("car_id", "target_class"), predictions))
    return enforce_quality_gate(report) if enforce else report


def pair_prediction_file(spark: SparkSession, truth_path: str, predictions_path: str, out_dir: str | None = None) -> DataFrame:
    """Pair a CSV file of predictions without keys with the labelled car file in the same order, and report on the gate.

    Returns one row per record. The report on accuracy and macro F1 over the cars with a
    class is stored under ``out_dir``, and :func:`gate_prediction_file` fails on it.
    """
    truth, predictions = (read_csv(spark, path, null_tokens=[""], position="position") for path in (truth_path, predictions_path))
    kept = truth.select("position", *[F.col(c).cast("string") for c in ("car_id", "target_class")])
    paired = align_by_position(kept, predictions.withColumn("prediction", F.col("prediction").cast("string")))
    out_dir = out_dir or run_dir(spark, "prediction-file")
    paired = spark.read.parquet(write_parquet(paired, f"{out_dir}/pairs"))
    write_record(quality_report(paired.where("target_class is not null")), f"{out_dir}/report")
    return paired.select("position", "car_id", "target_class", "prediction", "correct")


def gate_prediction_file(spark: SparkSession, truth_path: str, predictions_path: str) -> DataFrame:
    """The report on a prediction file; a missed threshold raises ``QualityGateError``."""
    out_dir = run_dir(spark, "prediction-file")
    pair_prediction_file(spark, truth_path, predictions_path, out_dir)
    return enforce_quality_gate(read_record(spark, f"{out_dir}/report").select("metric", "value", "threshold", "passed"))


def stratified_split_query(spark: SparkSession, base_dir: str) -> DataFrame:
    cars = read_table(spark, base_dir, "car_train")
    return stratified_split(cars, seed=42).select("car_id", "target_class", "split")


def stratified_folds_query(spark: SparkSession, base_dir: str) -> DataFrame:
    cars = read_table(spark, base_dir, "car_train")
    return stratified_folds(cars, seed=42).select("car_id", "target_class", "fold")


def validation_curve(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Training and validation loss per boosting iteration; the model is kept at the best one.

    A stratified 20% of the labelled cars is the validation set and the rest
    train the default candidate. The model as it stood after the iteration with
    the lowest validation loss is saved under ``out_dir``.
    """
    out_dir = out_dir or run_dir(spark, "validation-curve")
    params = default_params(spark, base_dir)
    split = with_validation(labelled_train_features(spark, base_dir, f"{out_dir}/features"))
    model = fit_classifier(split.where("not valid").drop("valid"), params)
    write_record(round_by_round(split, params, "valid", model=model), f"{out_dir}/rounds")
    curve = losses_by_round(read_record(spark, f"{out_dir}/rounds"))
    best = curve.orderBy("valid_loss", "iteration").first()["iteration"]
    save_model(model.cut_to(best), f"{out_dir}/model")
    return curve.select(
        F.col("iteration").cast("int").alias("iteration"), "train_loss", "valid_loss", (F.col("iteration") == best).alias("best")
    )


def class_recall_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recall of each class on a stratified fifth of the labelled cars after every boosting iteration."""
    split = with_validation(labelled_train_features(spark, base_dir))
    sides = round_by_round(split, default_params(spark, base_dir), "valid").groupBy("iteration", "class_label")
    held = lambda c: F.coalesce(F.sum(F.when(F.col("valid"), F.col(c))), F.lit(0))
    return sides.agg(held("cars").alias("valid_cars"), held("correct").alias("_correct")).select(
        "iteration", "class_label", "valid_cars", F.try_divide("_correct", "valid_cars").alias("recall")
    )


def scored_gate_cars(spark: SparkSession, base_dir: str) -> tuple[Booster, DataFrame]:
    """The saved classifier, and the labelled gate cars with its predictions, written and paired by key."""
    model = scoring_model(spark, base_dir)
    path = run_dir(spark, "gate-predictions")
    scored = batch_score(spark, base_dir, out_path=path, probabilities=True, cars="model_test")
    truth = read_table(spark, base_dir, "model_test").select("car_id", "target_class").where("target_class is not null")
    return model, truth.join(scored, "car_id")


def gate_saved_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per class and overall, how the saved classifier does on the labelled gate cars, and whether it may be deployed."""
    _, scored = scored_gate_cars(spark, base_dir)
    known = read_table(spark, base_dir, "car_train").select("target_class").where("target_class is not null")
    sides = (
        scored.select(F.col("target_class").alias("class_label"), F.lit(1).alias("is"), F.lit(0).alias("said"), (F.col("target_class") == F.col("prediction")).cast("int").alias("right"))
        .unionByName(scored.select(F.col("prediction").alias("class_label"), F.lit(0).alias("is"), F.lit(1).alias("said"), F.lit(0).alias("right")))
        .unionByName(known.distinct().select(F.col("target_class").alias("class_label"), *[F.lit(0).alias(c) for c in ("is", "said", "right")]))
    )
    classes = sides.groupBy("class_label").agg(F.sum("is").alias("cars"), F.sum("said").alias("predicted"), F.sum("right").alias("correct"))
    classes = classes.withColumn("recall", F.try_divide("correct", "cars")).withColumn("f1", F.try_divide(2 * F.col("correct"), F.col("cars") + F.col("predicted")))
    overall = classes.agg(F.try_divide(F.sum("correct"), F.sum("cars")).alias("accuracy"), F.avg("f1").alias("f1_macro"))
    return classes.crossJoin(overall).withColumn("passed", F.coalesce((F.col("accuracy") >= 0.9) & (F.col("f1_macro") >= 0.8), F.lit(False)))


def per_class_calibration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per class and tenth of probability, the mean probability against how often the gate cars are of that class."""
    model, scored = scored_gate_cars(spark, base_dir)
    each = scored.select("target_class", F.explode(F.array(*[
        F.struct(F.lit(c).alias("class_label"), F.col(f"p_{c}").alias("p")) for c in model_classes(model)
    ])).alias("own")).select("target_class", "own.*")
    edges = F.array(*[F.lit(b / 10) for b in range(1, 10)])
    each = each.withColumn("bin", F.size(F.filter(edges, lambda e: F.col("p") >= e)))
    found = each.groupBy("class_label", "bin").agg(
        F.count("*").alias("cars"), F.avg("p").alias("mean_probability"),
        F.avg((F.col("target_class") == F.col("class_label")).cast("int")).alias("observed_frequency"),
    )
    cells = spark.createDataFrame([(c, b) for c in model_classes(model) for b in range(10)], "class_label string, bin int")
    return cells.join(found, ["class_label", "bin"], "left").fillna(0, ["cars"])
