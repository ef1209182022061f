"""Learned views of the signals: next-day direction and status persistence.

Both train on Spark: the direction model is Spark ML logistic regression on
the snapshot's seven indicators; persistence rates are counts per code and
sector, shrunk toward the sector rate where a code has few events.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml import Pipeline
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sectorscope.functions.signals import OVERHEATED, UNDERVALUED
from sectorscope.session import checkpoint_root

FEATURES = ("change_pct", "dev_5", "dev_25", "dev_75", "rsi", "pct_b", "volume_ratio")
TRAIN_SHARE = 0.8
PERSIST_DAYS = 5


def direction_examples(snapshot: DataFrame) -> DataFrame:
    """Snapshot rows that have a later row of the same code; label = 1 if that next row's change is positive."""
    w = Window.partitionBy("code").orderBy("trade_date")
    nxt = F.lead("change_pct").over(w)
    return snapshot.withColumn("_next", nxt).filter(F.col("_next").isNotNull()).withColumn(
        "label", (F.col("_next") > 0).cast("int")
    ).drop("_next")


def date_cutoff(examples: DataFrame, share: float = TRAIN_SHARE):
    """The distinct trade date at the ``share`` quantile: examples before it train, the rest are scored."""
    dates = sorted(r[0] for r in examples.select("trade_date").distinct().collect())
    if not dates:
        return None
    return dates[min(len(dates) - 1, int(share * len(dates)))]


def next_day_direction(snapshot: DataFrame, reg: float = 0.05) -> DataFrame:
    """Probability that the next snapshot day of a code has a positive change, scored out of time.

    Training rows precede the date cutoff; the scored rows are those on or
    after it.  Features are standardised and the model is L2-regularised, so
    with little signal its output falls back toward the training base rate.
    """
    checkpoint_root(snapshot.sparkSession)
    ex = direction_examples(snapshot).select("code", "trade_date", "label", *FEATURES).checkpoint(eager=True)
    cutoff = date_cutoff(ex)
    spark = snapshot.sparkSession
    if cutoff is None:
        return spark.createDataFrame([], "code string, trade_date date, label int, prob_up double")
    train = ex.filter(F.col("trade_date") < F.lit(cutoff))
    test = ex.filter(F.col("trade_date") >= F.lit(cutoff))
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=50),
        ]
    )
    model = pipe.fit(train.withColumn("label", F.col("label").cast("double")))
    scored = model.transform(test.withColumn("label", F.col("label").cast("double")))
    return scored.select(
        "code",
        "trade_date",
        F.col("label").cast("int").alias("label"),
        vector_to_array("probability")[1].alias("prob_up"),
    )


def persistence_events(history: DataFrame, days: int = PERSIST_DAYS) -> DataFrame:
    """Overheated or undervalued records followed by at least ``days`` records of the same code.

    ``persisted`` is 1 when all of the next ``days`` records keep the status.
    """
    w = Window.partitionBy("code").orderBy("trade_date")
    names = [f"_next{i}" for i in range(1, days + 1)]
    # The following statuses are materialised before any row is filtered out,
    # so "next" always means the next archived record of the code.
    marked = history.withColumns({n: F.lead("status", i).over(w) for i, n in enumerate(names, start=1)})
    kept = F.col(names[0]) == F.col("status")
    for n in names[1:]:
        kept = kept & (F.col(n) == F.col("status"))
    return (
        marked.withColumn("persisted", F.coalesce(kept, F.lit(False)).cast("int"))
        .filter(F.col("status").isin(OVERHEATED, UNDERVALUED) & F.col(names[-1]).isNotNull())
        .drop(*names)
    )


def status_persistence(history: DataFrame, days: int = PERSIST_DAYS, prior_weight: float = 10.0) -> DataFrame:
    """Per code and status: how likely the status persists for the next ``days`` archived days.

    p_code is the code's own rate, p_sector its sector's, and p_persist the
    code rate shrunk toward the sector rate with ``prior_weight`` pseudo-events
    (an empirical-Bayes estimate that stays sensible for rare codes).
    """
    ev = persistence_events(history, days)
    by_code = ev.groupBy("code", "sector", "status").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_events"), F.sum("persisted").cast("bigint").alias("n_persisted")
    )
    by_sector = ev.groupBy("sector", "status").agg(
        F.count(F.lit(1)).alias("_sn"), F.sum("persisted").alias("_sp")
    ).withColumn("p_sector", F.col("_sp") / F.col("_sn"))
    out = by_code.join(by_sector, ["sector", "status"], "left")
    return out.select(
        "code",
        "sector",
        "status",
        "n_events",
        "n_persisted",
        (F.col("n_persisted") / F.col("n_events")).alias("p_code"),
        "p_sector",
        ((F.col("n_persisted") + F.lit(prior_weight) * F.col("p_sector")) / (F.col("n_events") + F.lit(prior_weight))).alias(
            "p_persist"
        ),
    )
