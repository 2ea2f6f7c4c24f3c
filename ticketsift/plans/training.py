"""Training, scoring and evaluation jobs for the ticket type and queue classifiers.

Type job: deduplicate whole rows, drop unlabelled tickets, strip labels, combine
subject and body, split 80/20 with exact class quotas, fit TF-IDF on the training
side, fit class-weighted logistic regression, and only if its rounded test accuracy
is below the gate also fit a squared-hinge linear SVM and multinomial naive Bayes;
the model with the best rounded macro F1 is stored with a report.

Queue job: validate, fill categories, split, fit TF-IDF on the body plus one-hot
priority and language, fit class-weighted logistic regression and store it with the
split fingerprint, so the evaluation job can prove it rebuilt the same holdout.

Feature rows are persisted while a model iterates and released afterwards. Only class
counts, metrics and model-sized arrays reach the driver.
"""

from __future__ import annotations

import hashlib
import os
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketsift.functions.text import combine_text_expr, ustrip
from ticketsift.operators import clean, features, metrics, models, split
from ticketsift.plans.ticket_profile import DATA_COLUMNS
from ticketsift.session import work_path
from ticketsift.sources.model_store import TextModel, coefficient_frame, has_model, load_model, model_folder, save_model
from ticketsift.sources.tables import read_table, table_version

KEY = "ticket_id"
DISPLAY_NAMES = {models.LOGISTIC: "Logistic Regression", models.LINEAR_SVM: "Linear SVM (LinearSVC)",
                 models.NAIVE_BAYES: "Multinomial Naive Bayes"}
FIT_ORDER = {models.LOGISTIC: 1, models.LINEAR_SVM: 2, models.NAIVE_BAYES: 3}
MAX_ITER = 2000
# The iterative fits stop at this largest gradient entry of the summed objective, whatever the
# number of rows. Its penalty bounds the distance to the optimum by the gradient's norm.
GRADIENT_TOL = 3e-4


def python_round(x: float, places: int = 4) -> float:
    """Round like Python's built-in round (half to even on the binary value)."""
    return round(float(x), places)


def load_config(spark: SparkSession, root: str, config_id: int) -> dict:
    rows = read_table(spark, root, "training_configs").where(F.col("config_id") == config_id).collect()
    if not rows:
        raise ValueError(f"training_configs has no config_id {config_id}")
    return rows[0].asDict()


def model_dir(spark: SparkSession, root: str, task: str) -> str:
    """Folder of the stored model of a task trained on the tables under ``root``."""
    tag = hashlib.sha1(os.path.abspath(root).encode()).hexdigest()[:12]
    return work_path(spark, "models", tag, task)


def report_dir(spark: SparkSession, root: str, name: str) -> str:
    tag = hashlib.sha1(os.path.abspath(root).encode()).hexdigest()[:12]
    return work_path(spark, "reports", tag, name)


def _run_key(spark: SparkSession, root: str) -> tuple:
    """Names a run's results: they hold for one session and one state of the tables."""
    return (spark.sparkContext.applicationId, os.path.abspath(root), table_version(spark, root, "tickets"),
            table_version(spark, root, "training_configs"))


def stored_model(spark: SparkSession, root: str, task: str) -> TextModel:
    """The stored model of ``type`` or ``queue``. It is trained only if none is stored yet."""
    path = model_dir(spark, root, task)
    if not has_model(spark, path):
        run_type_training(spark, root) if task == "type" else run_queue_training(spark, root)
    return load_model(spark, path)


# ---------------------------------------------------------------------------------------
# Shared steps


def type_rows(tickets: DataFrame, dedupe: bool) -> DataFrame:
    """(ticket_id, label, text): optional whole-row deduplication before any filling,
    labelled rows only, label stripped, text = combined subject and body."""
    df = clean.drop_duplicate_rows(tickets, KEY, DATA_COLUMNS) if dedupe else tickets
    return (df.where(F.col("type").isNotNull())
            .select(KEY, ustrip(F.col("type")).alias("label"), combine_text_expr("subject", "body").alias("text")))


@dataclass
class FeatureSet:
    vectors: DataFrame
    vocabulary: DataFrame
    vocab_size: int
    categories: DataFrame | None = None
    category_rows: int = 0
    category_columns: list[str] = field(default_factory=list)

    @property
    def num_features(self) -> int:
        return self.vocab_size + self.category_rows


def fit_features(rows: DataFrame, text: str, max_features: int, train_filter=None,
                 category_columns: list[str] | None = None, extra: list[str] | None = None) -> FeatureSet:
    """Fit vocabulary (and categories) on the training rows, then vectorize every row.

    ``rows`` holds the key, ``text``, the category columns and ``extra`` columns.
    """
    extra = extra or []
    cat_cols = category_columns or []
    bags = features.term_bags(rows, KEY, text, extra=[*cat_cols, *extra])
    train_bags = bags.where(train_filter) if train_filter is not None else bags
    vocab = features.fit_text_vocabulary(train_bags, max_features).persist()
    vocab_size = vocab.count()
    vectors = features.tfidf_vectors(bags, KEY, vocab, max_features, extra=[*cat_cols, *extra])
    cats, cat_rows = None, 0
    if cat_cols:
        train_rows = rows.where(train_filter) if train_filter is not None else rows
        cats = features.fit_categories(train_rows, cat_cols).persist()
        cat_rows = cats.count()
        vectors = features.assemble_vectors(vectors, KEY, cats, cat_cols, cat_rows, vocab_size)
    vectors = vectors.persist(StorageLevel.MEMORY_AND_DISK)
    vectors.count()
    return FeatureSet(vectors, vocab, vocab_size, cats, cat_rows, cat_cols)


def vectorize(df: DataFrame, tm: TextModel, text: str, extra: list[str] | None = None) -> DataFrame:
    """Sparse feature rows of new data under a stored model's frozen vocabulary and categories."""
    extra = extra or []
    cat_cols = tm.category_columns
    bags = features.term_bags(df, KEY, text, extra=[*cat_cols, *extra])
    vectors = features.tfidf_vectors(bags, KEY, tm.vocabulary, tm.vocab_size, extra=[*cat_cols, *extra])
    if cat_cols:
        vectors = features.assemble_vectors(vectors, KEY, tm.categories, cat_cols, tm.category_rows, tm.vocab_size)
    return vectors


def fit_model(kind: str, vectors: DataFrame, labels: list[str], num_features: int, c: float,
              alpha: float = 0.1, weighted: bool = True) -> models.LinearModel:
    """Fit one classifier kind on sparse rows (key, label, indices, values)."""
    weights = None
    if weighted:
        weights = {r["label"]: r["weight"] for r in features.balanced_class_weights(vectors, "label").collect()}
    rows = models.design_rows(vectors, "label", labels, weights)
    try:
        if kind in (models.LOGISTIC, models.LINEAR_SVM):
            fit = models.fit_logistic if kind == models.LOGISTIC else models.fit_linear_svm
            return fit(rows, labels, num_features, c, MAX_ITER, GRADIENT_TOL, 0.0)
        return models.fit_naive_bayes(rows, labels, num_features, alpha)
    finally:
        rows.unpersist()


def score(vectors: DataFrame, model: models.LinearModel, keep: list[str]) -> DataFrame:
    """(key, *keep, predicted, confidence)."""
    return models.predictions(models.margins(vectors, KEY, model, keep), KEY, model.labels, keep)


def training_labels(vectors: DataFrame) -> list[str]:
    return sorted(r[0] for r in vectors.select("label").distinct().collect())


# ---------------------------------------------------------------------------------------
# Type classifier


@dataclass
class TypeRun:
    leaderboard: DataFrame
    gate_open: bool
    winner: str
    model_path: str
    report_path: str
    winner_class_metrics: DataFrame


_TYPE_RUNS: dict[tuple, TypeRun] = {}


def run_type_training(spark: SparkSession, root: str) -> TypeRun:
    """Run the whole type job once per session and state of the tables; later calls reuse it."""
    memo = _run_key(spark, root)
    if memo in _TYPE_RUNS:
        return _TYPE_RUNS[memo]
    cfg = load_config(spark, root, 1)
    tickets = read_table(spark, root, "tickets")
    funnel = _collect_one(clean_funnel(tickets))
    rows = type_rows(tickets, bool(cfg["drop_duplicates"]))
    all_labels = sorted(r[0] for r in rows.select("label").distinct().collect())
    sided = split.stratified_split(rows, KEY, "label", cfg["test_fraction"], cfg["seed"])
    fs = fit_features(sided, "text", int(cfg["max_features"]), F.col("side") == "train", extra=["label", "side"])
    train = fs.vectors.where(F.col("side") == "train")
    test = fs.vectors.where(F.col("side") == "test")
    labels = training_labels(train)
    results = []

    def evaluate(kind: str, model: models.LinearModel):
        preds = score(test, model, ["label"])
        cells = metrics.cell_counts(preds.select(F.col("label").alias("actual"), "predicted"), [])
        summ = _collect_one(metrics.summary_metrics(cells.withColumn("_g", F.lit(1)), ["_g"]))
        results.append({"kind": kind, "model": model, "accuracy": python_round(summ["accuracy"]),
                        "macro_f1": python_round(summ["macro_f1"]),
                        "weighted_f1": python_round(summ["weighted_f1"]), "preds": preds})

    c = float(cfg["c"])
    evaluate(models.LOGISTIC, fit_model(models.LOGISTIC, train, labels, fs.num_features, c))
    gate_open = results[0]["accuracy"] < float(cfg["accuracy_gate"])
    if gate_open:
        evaluate(models.LINEAR_SVM, fit_model(models.LINEAR_SVM, train, labels, fs.num_features, c, weighted=False))
        evaluate(models.NAIVE_BAYES, fit_model(models.NAIVE_BAYES, train, labels, fs.num_features, c,
                                               alpha=float(cfg["nb_alpha"]), weighted=False))
    best = sorted(results, key=lambda r: (-r["macro_f1"], FIT_ORDER[r["kind"]]))[0]
    board = spark.createDataFrame(
        [(DISPLAY_NAMES[r["kind"]], FIT_ORDER[r["kind"]], r["accuracy"], r["macro_f1"], r["weighted_f1"],
          r is best) for r in results],
        "model string, fit_order int, accuracy double, macro_f1 double, weighted_f1 double, selected boolean")
    path = model_dir(spark, root, "type")
    tm = TextModel(best["model"], fs.vocabulary, fs.vocab_size,
                   meta={"task": "type", "seed": cfg["seed"], "test_fraction": cfg["test_fraction"]})
    save_model(spark, tm, path)
    # Per-class metrics of the winner on its test side, over every label of the cleaned table.
    wcells = metrics.cell_counts(best["preds"].select(F.col("label").alias("actual"), "predicted")
                                 .withColumn("_g", F.lit(1)), ["_g"])
    label_df = spark.createDataFrame([(1, lab) for lab in all_labels], "_g int, label string")
    per_class = (metrics.per_class_metrics(wcells, ["_g"], label_df)
                 .select("label", "precision", "recall", "f1", "support").persist())
    per_class.count()
    rpath = report_dir(spark, root, "type_training")
    class_counts = rows.groupBy("label").agg(F.count(F.lit(1)).cast("long").alias("n"))
    report = _training_report(spark, funnel, class_counts, cfg, board, per_class, gate_open,
                              DISPLAY_NAMES[best["kind"]])
    report.coalesce(1).write.mode("overwrite").json(rpath)
    fs.vectors.unpersist()
    run = TypeRun(board.persist(), gate_open, DISPLAY_NAMES[best["kind"]], path, rpath, per_class)
    _TYPE_RUNS[memo] = run
    return run


def clean_funnel(tickets: DataFrame) -> DataFrame:
    from ticketsift.operators.profile import row_funnel
    return row_funnel(tickets, KEY, "type")


def _collect_one(df: DataFrame) -> dict:
    return df.first().asDict()


def _per_class_list(per_class: DataFrame) -> DataFrame:
    """One row with the rounded metrics as a list by label; labels are values, so any label reads back."""
    return per_class.agg(F.sort_array(F.collect_list(F.struct(
        "label", F.bround("precision", 4).alias("precision"), F.bround("recall", 4).alias("recall"),
        F.bround("f1", 4).alias("f1"), "support"))).alias("per_class"))


def _training_report(spark, funnel: dict, class_counts: DataFrame, cfg: dict, board: DataFrame,
                     per_class: DataFrame, gate_open: bool, winner: str) -> DataFrame:
    """One-row report: row funnel, class counts, settings, leaderboard, winner's per-class metrics."""
    counts = class_counts.agg(F.sort_array(F.collect_list(F.struct("label", "n"))).alias("class_counts"))
    lb = board.agg(F.sort_array(F.collect_list(F.struct("fit_order", "model", "accuracy", "macro_f1",
                                                        "weighted_f1", "selected"))).alias("leaderboard"))
    pc = _per_class_list(per_class)
    base = spark.createDataFrame([(funnel["raw_rows"], funnel["dedup_rows"], funnel["duplicates_removed"],
                                   funnel["labelled_rows"], int(cfg["max_features"]), float(cfg["c"]),
                                   float(cfg["nb_alpha"]), float(cfg["accuracy_gate"]), float(cfg["test_fraction"]),
                                   int(cfg["seed"]), gate_open, winner)],
                                 "raw_rows long, dedup_rows long, duplicates_removed long, labelled_rows long, "
                                 "max_features int, c double, nb_alpha double, accuracy_gate double, "
                                 "test_fraction double, seed long, challengers_fitted boolean, winner string")
    return base.crossJoin(counts).crossJoin(lb).crossJoin(pc)


def train_type_classifier(spark: SparkSession, root: str) -> DataFrame:
    return run_type_training(spark, root).leaderboard


def compare_models(spark: SparkSession, root: str) -> DataFrame:
    run = run_type_training(spark, root)
    return run.leaderboard.select("model", "fit_order", "accuracy", "macro_f1",
                                  F.lit(run.gate_open).alias("gate_open"))


def select_best_model(spark: SparkSession, root: str) -> DataFrame:
    from pyspark.sql import Window
    board = run_type_training(spark, root).leaderboard
    rank = F.row_number().over(Window.orderBy(F.desc("macro_f1"), F.asc("fit_order"))).cast("int")
    return (board.select("model", "fit_order", "macro_f1").withColumn("rank", rank)
            .withColumn("winner", F.col("rank") == 1))


def winner_per_class_metrics(spark: SparkSession, root: str) -> DataFrame:
    return run_type_training(spark, root).winner_class_metrics


def training_report(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.json(run_type_training(spark, root).report_path)


def save_model_job(spark: SparkSession, root: str) -> DataFrame:
    """Train and store the type model; list the stored tables with their row counts."""
    return _stored_tables(spark, model_folder(spark, run_type_training(spark, root).model_path))


def _stored_tables(spark: SparkSession, path: str) -> DataFrame:
    counts = [(p, os.path.join(path, p), spark.read.parquet(os.path.join(path, p)).count())
              for p in ("vocabulary", "categories", "coefficients", "meta")]
    return spark.createDataFrame(counts, "part string, path string, rows long")


def load_model_job(spark: SparkSession, root: str) -> DataFrame:
    """Load the stored type model and show its coefficient table."""
    return coefficient_frame(spark, stored_model(spark, root, "type").model)


def arrivals_text(spark: SparkSession, root: str) -> DataFrame:
    """Distinct arrivals with the model text of subject and body (nulls as empty)."""
    arr = read_table(spark, root, "ticket_arrivals").dropDuplicates(["arrival_id"])
    return arr.select("arrival_id", KEY, combine_text_expr("subject", "body").alias("text"))


def label_arrivals(arrivals: DataFrame, tm: TextModel, out_col: str, text: str = "text",
                   categories: list[str] | None = None) -> DataFrame:
    """(arrival_id, ticket_id, <out_col>, confidence) for every row of ``arrivals``.

    Scoring is keyed by arrival_id, since one ticket may arrive under several ids.
    """
    cols = ["arrival_id", F.col(KEY).alias("_ticket"), text, *(categories or [])]
    df = arrivals.select(*cols).withColumnRenamed("arrival_id", KEY)
    vec = vectorize(df, tm, text, extra=["_ticket"])
    preds = score(vec, tm.model, ["_ticket"])
    return preds.select(F.col(KEY).alias("arrival_id"), F.col("_ticket").alias(KEY),
                        F.col("predicted").alias(out_col), "confidence")


def predict_ticket_types(spark: SparkSession, root: str) -> DataFrame:
    tm = stored_model(spark, root, "type")
    return label_arrivals(arrivals_text(spark, root), tm, "predicted_type")


# ---------------------------------------------------------------------------------------
# Models on every clean-labelled ticket


_ALL_ROWS: dict[tuple, tuple] = {}


def labelled_features(spark: SparkSession, root: str) -> tuple[FeatureSet, list[str]]:
    """TF-IDF (15,000 terms) fitted on every ticket with a type; persisted for the fits."""
    memo = _run_key(spark, root)
    if memo not in _ALL_ROWS:
        rows = type_rows(read_table(spark, root, "tickets"), dedupe=False)
        fs = fit_features(rows, "text", 15_000, extra=["label"])
        _ALL_ROWS[memo] = (fs, training_labels(fs.vectors), {})
    fs, labels, _ = _ALL_ROWS[memo]
    return fs, labels


def _all_rows_model(spark: SparkSession, root: str, kind: str) -> models.LinearModel:
    fs, labels = labelled_features(spark, root)
    fitted = _ALL_ROWS[_run_key(spark, root)][2]
    if kind not in fitted:
        fitted[kind] = fit_model(kind, fs.vectors, labels, fs.num_features, 1.0, alpha=0.1,
                                 weighted=(kind == models.LOGISTIC))
    return fitted[kind]


def fit_logistic(spark: SparkSession, root: str) -> DataFrame:
    return coefficient_frame(spark, _all_rows_model(spark, root, models.LOGISTIC))


def fit_linear_svm(spark: SparkSession, root: str) -> DataFrame:
    return coefficient_frame(spark, _all_rows_model(spark, root, models.LINEAR_SVM))


def fit_naive_bayes(spark: SparkSession, root: str) -> DataFrame:
    return coefficient_frame(spark, _all_rows_model(spark, root, models.NAIVE_BAYES))


def _ticket_margins(spark: SparkSession, root: str) -> tuple[DataFrame, list[str]]:
    model = _all_rows_model(spark, root, models.LOGISTIC)
    fs, _ = labelled_features(spark, root)
    tm = TextModel(model, fs.vocabulary, fs.vocab_size)
    texts = read_table(spark, root, "tickets").select(KEY, combine_text_expr("subject", "body").alias("text"))
    return models.margins(vectorize(texts, tm, "text"), KEY, model), model.labels


def decision_scores(spark: SparkSession, root: str) -> DataFrame:
    m, labels = _ticket_margins(spark, root)
    return models.decision_scores(m, KEY, labels)


def softmax_confidence(spark: SparkSession, root: str) -> DataFrame:
    m, labels = _ticket_margins(spark, root)
    return models.softmax_scores(m, KEY, labels)


def predict(spark: SparkSession, root: str) -> DataFrame:
    m, labels = _ticket_margins(spark, root)
    return models.predictions(m, KEY, labels, with_confidence=False)


# ---------------------------------------------------------------------------------------
# Queue model


QUEUE_TEXT = "body"
QUEUE_CATEGORIES = ["priority", "language"]


def queue_table(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Validated, filled queue table (ticket_id, body, priority, language, label) and fill counts."""
    tickets = read_table(spark, root, "tickets")
    report = clean.validate_training_table(tickets, "queue", QUEUE_TEXT, QUEUE_CATEGORIES)
    null_labels = tickets.agg(F.count_if(F.col("queue").isNull()).alias("n")).first()["n"] \
        if "queue" in tickets.columns else 0
    if null_labels:
        report = report.unionByName(spark.createDataFrame(
            [("label_not_null", int(null_labels), "", False)], "check string, violations long, detail string, "
                                                               "passed boolean"))
    clean.raise_on_failed_checks(report)
    sel = clean.select_features(tickets, KEY, QUEUE_TEXT, QUEUE_CATEGORIES, "queue")
    _, counts = clean.fill_categories(sel, KEY, QUEUE_CATEGORIES)
    table = sel.select(KEY, QUEUE_TEXT, F.col("queue").alias("label"),
                       *[clean.fill_categories_expr(c).alias(c) for c in QUEUE_CATEGORIES])
    return table, counts


@dataclass
class QueueRun:
    model_path: str
    coefficients: DataFrame
    fill_counts: list


_QUEUE_RUNS: dict[tuple, QueueRun] = {}


def run_queue_training(spark: SparkSession, root: str) -> QueueRun:
    memo = _run_key(spark, root)
    if memo in _QUEUE_RUNS:
        return _QUEUE_RUNS[memo]
    cfg = load_config(spark, root, 2)
    table, counts = queue_table(spark, root)
    fill_counts = [tuple(r) for r in counts.collect()]
    sided = split.stratified_split(table, KEY, "label", cfg["test_fraction"], cfg["seed"])
    fingerprint = split.split_fingerprint(sided, KEY, "label").first()
    fs = fit_features(sided, QUEUE_TEXT, int(cfg["max_features"]), F.col("side") == "train",
                      category_columns=QUEUE_CATEGORIES, extra=["label", "side"])
    train = fs.vectors.where(F.col("side") == "train")
    labels = training_labels(train)
    model = fit_model(models.LOGISTIC, train, labels, fs.num_features, float(cfg["c"]))
    fs.vectors.unpersist()
    path = model_dir(spark, root, "queue")
    tm = TextModel(model, fs.vocabulary, fs.vocab_size, fs.categories, fs.category_rows, QUEUE_CATEGORIES,
                   meta={"task": "queue", "seed": cfg["seed"], "test_fraction": cfg["test_fraction"],
                         "fingerprint_rows": fingerprint["rows"], "fingerprint_hash": fingerprint["hash_sum"]})
    save_model(spark, tm, path)
    coefs = _named_coefficients(spark, path)
    run = QueueRun(path, coefs, fill_counts)
    _QUEUE_RUNS[memo] = run
    return run


def _named_coefficients(spark: SparkSession, path: str) -> DataFrame:
    """(label, feature, coef) with 'term:<t>', '<column>=<category>' or '(intercept)'."""
    path = model_folder(spark, path)
    coef = spark.read.parquet(os.path.join(path, "coefficients"))
    vocab = spark.read.parquet(os.path.join(path, "vocabulary"))
    meta = spark.read.parquet(os.path.join(path, "meta")).first()
    v = int(meta["vocab_size"])
    names = vocab.select("idx", F.concat(F.lit("term:"), "term").alias("feature")).unionByName(
        spark.read.parquet(os.path.join(path, "categories"))
        .select((F.col("idx") + v).alias("idx"), F.concat("column_name", F.lit("="), "category").alias("feature")))
    names = names.unionByName(spark.createDataFrame([(-1, "(intercept)")], "idx int, feature string"))
    return coef.join(F.broadcast(names), "idx").select("label", "feature", "coef")


def train_queue_model(spark: SparkSession, root: str) -> DataFrame:
    return run_queue_training(spark, root).coefficients


def split_fingerprint(spark: SparkSession, root: str) -> DataFrame:
    """Rows on each side of the queue split, and the fingerprint that training stores with the queue model.

    Evaluation compares the two, so it notices tickets that changed after training.
    """
    stored_model(spark, root, "queue")
    cfg = load_config(spark, root, 2)
    table, _ = queue_table(spark, root)
    sided = split.stratified_split(table, KEY, "label", cfg["test_fraction"], cfg["seed"])
    sizes = sided.agg(F.count_if(F.col("side") == "train").alias("train_rows"), F.count_if(F.col("side") == "test").alias("test_rows"))
    return sizes.crossJoin(split.split_fingerprint(sided, KEY, "label")).select(
        "train_rows", "test_rows", F.concat_ws(":", "rows", "hash_sum").alias("fingerprint"))


def r4(name: str):
    return F.bround(F.col(name), 4)


def evaluate_saved_queue_model(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Rebuild the holdout, load the stored model, score it.

    Returns (summary row, per-class table, confusion matrix). Fails if the model is
    missing or the table changed since training (different split fingerprint).
    """
    cfg = load_config(spark, root, 2)
    path = model_dir(spark, root, "queue")
    tm = load_model(spark, path)
    table, _ = queue_table(spark, root)
    sided = split.stratified_split(table, KEY, "label", float(tm.meta["test_fraction"]), int(tm.meta["seed"]))
    fp = split.split_fingerprint(sided, KEY, "label").first()
    if str(fp["rows"]) != tm.meta.get("fingerprint_rows") or str(fp["hash_sum"]) != tm.meta.get("fingerprint_hash"):
        raise ValueError("the ticket table changed since the queue model was trained: split fingerprint differs")
    sided = sided.persist()
    test = sided.where(F.col("side") == "test")
    vec = vectorize(test, tm, QUEUE_TEXT, extra=["label"])
    preds = score(vec, tm.model, ["label"])
    cells = (metrics.cell_counts(preds.select(F.col("label").alias("actual"), "predicted"), [])
             .withColumn("_g", F.lit(1)).persist())
    summ = metrics.summary_metrics(cells, ["_g"])
    sizes = sided.groupBy().agg(F.count(F.lit(1)).cast("long").alias("total_rows"),
                                F.count_if(F.col("side") == "train").cast("long").alias("train_rows"),
                                F.count_if(F.col("side") == "test").cast("long").alias("test_rows"),
                                F.count_distinct(F.when(F.col("side") == "test", F.col("label")))
                                .cast("int").alias("num_classes"))
    base = float(cfg["baseline_accuracy"])
    summary = sizes.crossJoin(summ).select(
        "total_rows", "train_rows", "test_rows", "num_classes",
        r4("accuracy").alias("accuracy"), r4("macro_precision").alias("macro_precision"),
        r4("macro_recall").alias("macro_recall"), r4("macro_f1").alias("macro_f1"),
        r4("weighted_f1").alias("weighted_f1"),
        F.lit(base).alias("baseline_accuracy"), F.lit(base).alias("baseline_macro_f1"),
        F.bround(F.col("accuracy") - base, 4).alias("accuracy_delta"),
        F.bround(F.col("macro_f1") - base, 4).alias("macro_f1_delta"),
        metrics.verdict_expr(F.col("accuracy"), base).alias("verdict"))
    test_labels = test.select(F.lit(1).alias("_g"), "label").distinct()
    per_class = metrics.per_class_metrics(cells, ["_g"]).join(test_labels, ["_g", "label"], "left_semi").drop("_g")
    matrix = metrics.confusion_matrix(cells, ["_g"], test_labels).drop("_g")
    return summary, per_class, matrix


def evaluate_queue_model(spark: SparkSession, root: str) -> DataFrame:
    """Evaluate the stored queue model on its holdout and write the report. Fails if the tickets changed since."""
    tm = stored_model(spark, root, "queue")
    summary, per_class, matrix = evaluate_saved_queue_model(spark, root)
    report = _evaluation_report(summary, per_class, matrix, tm)
    report.coalesce(1).write.mode("overwrite").json(report_dir(spark, root, "queue_evaluation"))
    return summary


def _evaluation_report(summary: DataFrame, per_class: DataFrame, matrix: DataFrame, tm: TextModel) -> DataFrame:
    """Summary row with what the model was trained on, per-class metrics and the confusion matrix in label order."""
    pc = _per_class_list(per_class)
    rows = (matrix.groupBy("actual").agg(F.sort_array(F.collect_list(F.struct("predicted", "n"))).alias("cells"))
            .select("actual", F.transform("cells", lambda c: c["n"]).alias("counts")))
    mat = rows.agg(F.sort_array(F.collect_list(F.struct("actual", "counts"))).alias("m")).select(
        F.transform("m", lambda r: r["actual"]).alias("matrix_labels"),
        F.transform("m", lambda r: r["counts"]).alias("confusion_matrix"))
    described = summary.withColumns({
        "model": F.lit(DISPLAY_NAMES[models.LOGISTIC]), "target": F.lit("queue"),
        "features": F.array(*[F.lit(c) for c in (QUEUE_TEXT, *tm.category_columns)]),
        "split_method": F.lit("stratified by label"), "test_fraction": F.lit(float(tm.meta["test_fraction"])),
        "seed": F.lit(int(tm.meta["seed"])), "class_labels": F.array(*[F.lit(label) for label in tm.model.labels])})
    return described.crossJoin(pc).crossJoin(mat)


def evaluation_report(spark: SparkSession, root: str) -> DataFrame:
    evaluate_queue_model(spark, root)
    return spark.read.json(report_dir(spark, root, "queue_evaluation"))


def predict_ticket_queues(spark: SparkSession, root: str) -> DataFrame:
    tm = stored_model(spark, root, "queue")
    return label_queues(read_table(spark, root, "ticket_arrivals").dropDuplicates(["arrival_id"]), tm)


def label_queues(arrivals: DataFrame, tm: TextModel) -> DataFrame:
    """(arrival_id, ticket_id, predicted_queue, confidence) for every row of ``arrivals``."""
    df = arrivals.select("arrival_id", KEY, F.coalesce("body", F.lit("")).alias("body"),
                    *[clean.fill_categories_expr(c).alias(c) for c in QUEUE_CATEGORIES])
    return label_arrivals(df, tm, "predicted_queue", text="body", categories=QUEUE_CATEGORIES)


def predict_arriving_tickets(spark: SparkSession, root: str) -> DataFrame:
    """Stream the arrival table through the stored type model; every arrival labelled once."""
    from ticketsift.streaming.arrivals import label_stream, read_labels
    from ticketsift.sources.tables import table_path

    tm = stored_model(spark, root, "type")
    source = table_path(root, "ticket_arrivals")
    schema = read_table(spark, root, "ticket_arrivals").schema
    tag = hashlib.sha1(os.path.abspath(root).encode()).hexdigest()[:12]
    out = work_path(spark, "streams", tag, "type_labels")
    ckpt = work_path(spark, "streams", tag, "type_labels_checkpoint")

    def scorer(batch: DataFrame) -> DataFrame:
        text = batch.select("arrival_id", KEY, combine_text_expr("subject", "body").alias("text"))
        return label_arrivals(text, tm, "predicted_type")

    label_stream(spark, source, schema, scorer, out, ckpt)
    return read_labels(spark, out, ["arrival_id", KEY, "predicted_type", "confidence"])
