"""Model evaluation over scored, labelled customers.

Evaluation rows are risk scores on the train, validation and test splits with a label
and a usable probability; re-sent copies count once. Every metric is grouped by
(run_id, split) and built from per-group counts; the ranking metrics (AUC, ROC) aggregate
per distinct score first and then take running sums bucket by bucket, so no group is
sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnscore.functions.ranking import hash_bucket, row_rank, sums_below
from txnscore.functions.scoring import BAND5_LABELS, band5

EVAL_SPLITS = ("train", "validation", "test")
GROUP = ["run_id", "split"]
THRESHOLD = 0.5


def labelled_rows(scores: DataFrame) -> DataFrame:
    """Evaluation-split rows with a label; copies of a score_id once."""
    return (scores.where(F.col("split").isin(*EVAL_SPLITS) & F.col("is_high_risk").isNotNull())
            .dropDuplicates(["score_id"]))


def eval_rows(scores: DataFrame) -> DataFrame:
    """Labelled rows with a probability that is neither null nor NaN, plus ``prediction``."""
    p = F.col("risk_probability")
    return (labelled_rows(scores).where(p.isNotNull() & ~F.isnan(p))
            .withColumn("prediction", (p >= THRESHOLD).cast("int")))


def _safe_div(a, b):
    return F.when(b != 0, a / b).otherwise(F.lit(0.0))


def confusion_counts(rows: DataFrame, group=GROUP, label="is_high_risk",
                     pred="prediction") -> DataFrame:
    y, yhat = F.col(label), F.col(pred)
    return rows.groupBy(*group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if((y == 0) & (yhat == 0)).cast("long").alias("true_negatives"),
        F.count_if((y == 0) & (yhat == 1)).cast("long").alias("false_positives"),
        F.count_if((y == 1) & (yhat == 0)).cast("long").alias("false_negatives"),
        F.count_if((y == 1) & (yhat == 1)).cast("long").alias("true_positives"))


def metrics_from_counts(counts: DataFrame, group=GROUP) -> DataFrame:
    tp, fp = F.col("true_positives"), F.col("false_positives")
    fn, tn = F.col("false_negatives"), F.col("true_negatives")
    precision = _safe_div(tp, tp + fp)
    recall = _safe_div(tp, tp + fn)
    return counts.select(
        *group, _safe_div(tp + tn, F.col("rows")).alias("accuracy"),
        precision.alias("precision"), recall.alias("recall"),
        _safe_div(2 * precision * recall, precision + recall).alias("f1"),
        F.col("rows").alias("train_samples"), "true_negatives", "false_positives",
        "false_negatives", "true_positives")


def classification_metrics(scores: DataFrame) -> DataFrame:
    """Accuracy, precision, recall, F1 and confusion counts per (run, split)."""
    return metrics_from_counts(confusion_counts(eval_rows(scores)))


def score_counts(rows: DataFrame, group=GROUP, label="is_high_risk",
                 score="risk_probability") -> DataFrame:
    """Positives and negatives per distinct score (collapses map-side)."""
    return rows.groupBy(*group, F.col(score).alias("_s")).agg(
        F.count_if(F.col(label) == 1).cast("long").alias("pos"),
        F.count_if(F.col(label) == 0).cast("long").alias("neg"))


def auc_table(rows: DataFrame, group=GROUP, label="is_high_risk",
              score="risk_probability") -> DataFrame:
    """Exact ROC AUC per group (ties count one half), with positives and negatives."""
    return auc_of_counts(score_counts(rows, group, label, score), group)


def auc_of_counts(counts: DataFrame, group=GROUP) -> DataFrame:
    """:func:`auc_table` from the positives and negatives at each distinct score."""
    ranked = sums_below(counts, group, "_s", ["pos", "neg"])
    per = ranked.groupBy(*group).agg(
        F.sum(F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))).alias("_wins"),
        F.first("pos_total").alias("positives"), F.first("neg_total").alias("negatives"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_wins") / (F.col("positives") * F.col("negatives")))
    return per.select(*group, auc.alias("auc"), F.col("positives").cast("long"),
                      F.col("negatives").cast("long"))


def roc_auc(scores: DataFrame) -> DataFrame:
    return auc_table(eval_rows(scores))


def roc_curve(scores: DataFrame) -> DataFrame:
    """(threshold, fpr, tpr) at every distinct score, for groups with both classes."""
    ranked = sums_below(score_counts(eval_rows(scores)), GROUP, "_s", ["pos", "neg"])
    P, N = F.col("pos_total"), F.col("neg_total")
    return (ranked.where((P > 0) & (N > 0))
            .select(*GROUP, F.col("_s").alias("threshold"),
                    ((N - F.col("neg_below")) / N).alias("fpr"),
                    ((P - F.col("pos_below")) / P).alias("tpr")))


def threshold_sweep(scores: DataFrame, steps: int = 50) -> DataFrame:
    """Precision and recall at thresholds k / (steps - 1), k = 0..steps-1, per group."""
    rows = eval_rows(scores)
    last = steps - 1
    p = F.col("risk_probability")
    # Highest k with k/last <= p, computed against the same doubles used as thresholds.
    j = F.floor(p * last).cast("int")
    j = F.when((j + 1 <= last) & ((j + 1) / F.lit(float(last)) <= p), j + 1).otherwise(j)
    j = F.when(j / F.lit(float(last)) > p, j - 1).otherwise(j)
    j = F.least(F.greatest(j, F.lit(-1)), F.lit(last))
    per_bin = rows.groupBy(*GROUP, j.alias("_j")).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("is_high_risk") == 1).alias("_tp"))
    spark = scores.sparkSession
    ks = spark.range(steps).select(F.col("id").cast("int").alias("k"))
    groups = rows.groupBy(*GROUP).agg(F.count_if(F.col("is_high_risk") == 1).alias("_pos"))
    grid = groups.crossJoin(F.broadcast(ks))
    joined = grid.join(per_bin, GROUP, "left").where(F.col("_j").isNull() | (F.col("_j") >= F.col("k")))
    agg = joined.groupBy(*GROUP, "k", "_pos").agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("pp"), F.coalesce(F.sum("_tp"), F.lit(0)).alias("tp"))
    # rows of the grid whose group has no bin >= k vanish in the filter; add them back
    full = grid.join(agg.drop("_pos"), GROUP + ["k"], "left")
    pp, tp = F.coalesce(F.col("pp"), F.lit(0)), F.coalesce(F.col("tp"), F.lit(0))
    return full.select(*GROUP, "k", (F.col("k") / F.lit(float(last))).alias("threshold"),
                       F.when(pp > 0, tp / pp).alias("precision"),
                       F.when(F.col("_pos") > 0, tp / F.col("_pos")).alias("recall"))


def score_drift(scores: DataFrame, limit: float = 0.25) -> DataFrame:
    """Population stability index of each run's live scores against its test split, by risk band.

    Half a row is added to each band, so that an empty one has a share. ``drifted`` marks runs whose index is
    above ``limit``. Only runs with rows on both sides are listed, each with all five bands.
    """
    p = F.col("risk_probability")
    rows = scores.where(F.col("split").isin("test", "live") & p.isNotNull() & ~F.isnan(p)).dropDuplicates(["score_id"])
    counted = rows.groupBy("run_id", band5(p).alias("risk_category")).agg(
        *(F.count_if(F.col("split") == side).alias(f"{side}_rows") for side in ("test", "live")))
    run = Window.partitionBy("run_id")
    sides = ("test", "live")
    runs = counted.groupBy("run_id").agg(*(F.sum(f"{side}_rows").alias(f"_{side}") for side in sides)).where("_test > 0 and _live > 0")
    bands = runs.withColumn("risk_category", F.explode(F.array(*map(F.lit, BAND5_LABELS))))
    shares = bands.join(counted, ["run_id", "risk_category"], "left").fillna(0, [f"{side}_rows" for side in sides]).select(
        "*", *(((F.col(f"{side}_rows") + 0.5) / (F.col(f"_{side}") + 0.5 * len(BAND5_LABELS))).alias(f"{side}_share") for side in sides))
    part = (F.col("live_share") - F.col("test_share")) * F.log(F.col("live_share") / F.col("test_share"))
    return (shares.withColumn("psi_part", part).withColumn("psi", F.sum("psi_part").over(run))
            .select("run_id", "risk_category", "test_rows", "live_rows", "test_share", "live_share", "psi_part", "psi",
                    (F.col("psi") > limit).alias("drifted")))


def confusion_matrix(scores: DataFrame) -> DataFrame:
    """Counts of actual by predicted class; both actual classes always listed."""
    rows = eval_rows(scores)
    counts = rows.groupBy(*GROUP, F.col("is_high_risk").alias("actual")).agg(
        F.count_if(F.col("prediction") == 0).cast("long").alias("predicted_0"),
        F.count_if(F.col("prediction") == 1).cast("long").alias("predicted_1"))
    classes = scores.sparkSession.createDataFrame([(0,), (1,)], "actual int")
    grid = rows.select(*GROUP).distinct().crossJoin(F.broadcast(classes))
    return (grid.join(counts, GROUP + ["actual"], "left")
            .select(*GROUP, F.col("actual").cast("int"),
                    F.coalesce("predicted_0", F.lit(0)).cast("long").alias("predicted_0"),
                    F.coalesce("predicted_1", F.lit(0)).cast("long").alias("predicted_1")))


def classification_report(scores: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support, with accuracy and macro and
    weighted averages, per group."""
    c = confusion_counts(eval_rows(scores))
    tp, fp, fn, tn, n = (F.col(x) for x in ["true_positives", "false_positives",
                                             "false_negatives", "true_negatives", "rows"])

    def prf(t, predicted, support):
        pr, rc = _safe_div(t, predicted), _safe_div(t, support)
        return pr, rc, _safe_div(2 * pr * rc, pr + rc)

    p1, r1, f1 = prf(tp, tp + fp, tp + fn)
    p0, r0, f0 = prf(tn, tn + fn, tn + fp)
    s1, s0 = tp + fn, tn + fp
    acc = _safe_div(tp + tn, n)

    def row(label, pr, rc, f, s):
        return F.struct(F.lit(label).alias("label"), pr.cast("double").alias("precision"),
                        rc.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        s.cast("long").alias("support"))
    rows = F.array(
        row("0", p0, r0, f0, s0), row("1", p1, r1, f1, s1),
        row("accuracy", F.lit(None), F.lit(None), acc, n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
        row("weighted avg", _safe_div(p0 * s0 + p1 * s1, n), _safe_div(r0 * s0 + r1 * s1, n),
            _safe_div(f0 * s0 + f1 * s1, n), n))
    return c.select(*GROUP, F.explode(rows).alias("r")).select(*GROUP, "r.*")


def class_balance(scores: DataFrame) -> DataFrame:
    """Rows and share of each label class per (run, split)."""
    per = labelled_rows(scores).groupBy(*GROUP, "is_high_risk").agg(
        F.count(F.lit(1)).alias("rows"))
    totals = per.groupBy(*GROUP).agg(F.sum("rows").alias("_total"))
    return (per.join(totals, GROUP)
            .select(*GROUP, "is_high_risk", "rows", (F.col("rows") / F.col("_total")).alias("share")))


def balanced_weights(scores: DataFrame) -> DataFrame:
    """Class weight n / (classes x class rows) within each run's training split."""
    per = (labelled_rows(scores).where(F.col("split") == "train")
           .groupBy("run_id", "is_high_risk").agg(F.count(F.lit(1)).alias("rows")))
    totals = per.groupBy("run_id").agg(F.sum("rows").alias("_n"), F.count(F.lit(1)).alias("_k"))
    return (per.join(totals, "run_id")
            .select("run_id", "is_high_risk", "rows",
                    (F.col("_n") / (F.col("_k") * F.col("rows"))).alias("weight")))


def split_counts(n: F.Column, test_size: float = 0.2, validation_size: float = 0.25):
    """Test and validation quotas of a class with n members (rounded half up)."""
    test = F.floor(test_size * n + 0.5)
    validation = F.floor(validation_size * (n - test) + 0.5)
    return test, validation


def stratified_split(labelled: DataFrame, seed: int = 42, key: str = "customer_id",
                     label: str = "is_high_risk") -> DataFrame:
    """Assign each (key, label) row to train / validation / test, 60/20/20 per class.

    Rows are ordered within their class by a seeded 64-bit hash of the key, and cut at
    the exact quotas. The hash's top bits bucket the order, so a class is ranked bucket
    by bucket; the result depends only on seed and input, not on partitioning.
    """
    h = F.xxhash64(F.lit(seed), F.col(key))
    ranked = row_rank(labelled.withColumn("_h", h), [label], ["_h", key], hash_bucket("_h"))
    test, validation = split_counts(F.col("_group_rows"))
    r = F.col("_rank")
    split = (F.when(r < test, "test").when(r < test + validation, "validation")
             .otherwise("train"))
    return ranked.select(key, F.col(label).cast("int").alias(label), split.alias("split"))


def run_labels(scores: DataFrame, run_id: str | None = None) -> DataFrame:
    """Distinct (customer_id, is_high_risk) of one run's evaluation rows (default: the
    smallest run_id that has labelled rows)."""
    rows = labelled_rows(scores)
    if run_id is None:
        chosen = rows.agg(F.min("run_id").alias("run_id"))
        rows = rows.join(F.broadcast(chosen), "run_id")
    else:
        rows = rows.where(F.col("run_id") == run_id)
    return rows.select("customer_id", "is_high_risk").distinct()
