"""Models: a monthly units forecast and a call-importance classifier.

The forecast works on every (partner code, warehouse) monthly series, from
the series' first month to the latest month of regular sales, months without
sales counting as 0 units. Its default is a level model — the mean of the
series' last ``window`` months — which beat a least-squares trend and the
last month's value in hold-out backtests on the sales data; the trend
(Spark's ``regr_slope``/``regr_intercept`` aggregates) is available as
``method="trend"``. Each series is one group of a distributed aggregate and
no series is collected anywhere.

The importance classifier is a Spark ML pipeline (tokens of description and
topic plus the call direction → hashed term frequencies → IDF → multinomial
logistic regression), trained on calls whose export states an importance and
applied to those where it was left empty.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions import sale_time, whole_number
from ledgerflow.session import fresh_work_dir, staged

FORECAST_HORIZON = 3
LEVEL_WINDOW = 6
#: Months without any sale after which later dates count as mistyped.
LONGEST_GAP = 12
#: So few lines, or less than a hundredth of the longest stretch's, are mistyped ones.
STRAY_LINES = 3


def _month_number(ts) -> Column:
    return F.year(ts) * 12 + F.month(ts) - 1


def _month_text(n: Column) -> Column:
    year = F.floor(n / 12).cast("int")
    month = (n % 12 + 1).cast("int")
    return F.format_string("%04d-%02d", year, month)


def _sales_period(monthly: DataFrame) -> tuple[int, int]:
    """First and last month of the sales, without stray ones.

    A stretch ends where more than ``LONGEST_GAP`` months pass without any sale. One with hardly
    any lines holds mistyped years and moves nothing; all others count, so sales after a long
    pause do too. The window runs over one row per month.
    """
    months = monthly.groupBy("t").agg(F.sum("lines").alias("lines"))
    in_time = Window.orderBy("t")
    begins = F.coalesce(F.col("t") - F.lag("t").over(in_time) > LONGEST_GAP, F.lit(False))
    stretches = (months.withColumn("begins", begins.cast("int"))
                 .withColumn("stretch", F.sum("begins").over(in_time))
                 .groupBy("stretch").agg(F.min("t").alias("first"), F.max("t").alias("last"),
                                         F.sum("lines").alias("lines"))
                 .withColumn("most", F.max("lines").over(Window.partitionBy())))
    real = (F.col("lines") == F.col("most")) | (
        (F.col("lines") > STRAY_LINES) & (F.col("lines") * 100 >= F.col("most")))
    found = stretches.where(real).agg(F.min("first").alias("first"), F.max("last").alias("last")
                                      ).first()
    return (found["first"], found["last"]) if found["first"] is not None else (0, 0)


def monthly_series(revenue: DataFrame, as_of: str | None = None) -> tuple[DataFrame, int]:
    """Units per (partner code, warehouse, month number), and the last month's number.

    Series are zero-filled from their first month to the last one: ``as_of`` (``yyyy-MM``), or
    else the end of the period that holds the sales. Sales outside that period are left out.
    """
    sales = (revenue
             .select("partner_code", "warehouse", sale_time("date_sale").alias("ts"),
                     whole_number("count").alias("units"))
             .where(F.col("partner_code").isNotNull() & F.col("warehouse").isNotNull()
                    & F.col("ts").isNotNull()))
    # the sums are far smaller than the sales and needed several times
    folder = fresh_work_dir(revenue.sparkSession, "monthly_series")
    (sales.groupBy("partner_code", "warehouse", _month_number(F.col("ts")).alias("t"))
     .agg(F.coalesce(F.sum("units"), F.lit(0)).alias("units"), F.count(F.lit(1)).alias("lines"))
     .write.parquet(folder))
    monthly = revenue.sparkSession.read.parquet(folder)
    first, last = _sales_period(monthly)
    if as_of is not None:
        year, month = as_of.split("-")
        last = int(year) * 12 + int(month) - 1
    monthly = monthly.where(F.col("t").between(first, last)).drop("lines")
    spans = (monthly.groupBy("partner_code", "warehouse")
             .agg(F.min("t").alias("first"))
             .select("partner_code", "warehouse",
                     F.explode(F.sequence(F.col("first"), F.lit(last))).alias("t")))
    return (spans.join(monthly, ["partner_code", "warehouse", "t"], "left")
            .select("partner_code", "warehouse", "t",
                    F.coalesce("units", F.lit(0)).alias("units"))), last


def _fits(series: DataFrame, last, window: int) -> DataFrame:
    """Per series: trend coefficients, full and trailing means, last value, months fitted."""
    return (series.groupBy("partner_code", "warehouse")
            .agg(F.regr_slope("units", "t").alias("slope"),
                 F.regr_intercept("units", "t").alias("intercept"),
                 F.avg("units").alias("mean"),
                 F.avg(F.when(F.col("t") > last - window, F.col("units"))).alias("level"),
                 F.max_by("units", "t").alias("last_units"),
                 F.count(F.lit(1)).alias("months_fitted")))


def _prediction(method: str) -> Column:
    if method == "level":
        return F.coalesce(F.col("level"), F.col("mean"))
    if method == "trend":
        return F.coalesce(F.col("intercept") + F.col("slope") * F.col("t"), F.col("mean"))
    raise ValueError(f"unknown method {method!r}")


def monthly_units_forecast(revenue: DataFrame, horizon: int = FORECAST_HORIZON,
                           method: str = "level", window: int = LEVEL_WINDOW,
                           as_of: str | None = None) -> DataFrame:
    """Units forecast for the ``horizon`` months after ``as_of``, else after the latest sales.

    One row per (partner code, warehouse, forecast month) with the number of
    months fitted.
    """
    series, last = monthly_series(revenue, as_of)
    ahead = F.explode(F.sequence(F.lit(last + 1), F.lit(last + horizon))).alias("t")
    return (_fits(series, last, window).select("*", ahead)
            .select("partner_code", "warehouse", _month_text(F.col("t")).alias("month"),
                    _prediction(method).alias("units_forecast"), "months_fitted"))


def monthly_units_forecast_backtest(revenue: DataFrame, holdout: int = FORECAST_HORIZON,
                                    method: str = "level",
                                    window: int = LEVEL_WINDOW) -> DataFrame:
    """How the forecast would have done on the last ``holdout`` months.

    Each series is fitted on its months before the hold-out window (the last
    ``holdout`` months with sales anywhere) and scored on the window, where a
    month without sales counts as 0 units. ``mae`` is the method's mean
    absolute error there, ``naive_mae`` that of repeating the last fitted
    month and ``trend_mae`` that of the least-squares trend; series with no
    month before the window are left out.
    """
    series, last = monthly_series(revenue)
    cutoff = last - holdout
    fits = _fits(series.where(F.col("t") <= cutoff), cutoff, window)
    window_months = F.explode(F.sequence(F.lit(cutoff + 1), F.lit(last))).alias("t")
    actual = series.where(F.col("t") > cutoff).select("partner_code", "warehouse", "t",
                                                      F.col("units").alias("actual"))
    scored = (fits.select("*", window_months)
              .join(actual, ["partner_code", "warehouse", "t"], "left")
              .withColumn("actual", F.coalesce("actual", F.lit(0)).cast("double")))

    def mae(prediction: Column) -> Column:
        return F.avg(F.abs(prediction - F.col("actual")))

    return (scored.groupBy("partner_code", "warehouse", "months_fitted")
            .agg(mae(_prediction(method)).alias("mae"),
                 mae(F.col("last_units")).alias("naive_mae"),
                 mae(_prediction("trend")).alias("trend_mae")))


def _features(calls: DataFrame) -> DataFrame:
    text = F.concat_ws(" ", F.coalesce("description", F.lit("")), F.coalesce("topic", F.lit("")),
                       F.concat(F.lit("incoming_"), F.coalesce(F.lower(F.trim("incoming")),
                                                                F.lit("unknown"))))
    importance = F.lower(F.trim("importance"))
    return calls.withColumn("_text", text).withColumn(
        "_label_text", F.when(importance != F.lit(""), importance))


def _term_stages(num_features: int = 1 << 14) -> list:
    """From a call's text to its term counts; nothing here is learned."""
    return [RegexTokenizer(inputCol="_text", outputCol="_tokens", pattern=r"[^\p{L}\p{N}_]+"),
            HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=num_features)]


def _learning_stages() -> list:
    return [IDF(inputCol="_tf", outputCol="_features"),
            StringIndexer(inputCol="_label_text", outputCol="_label", handleInvalid="keep"),
            LogisticRegression(featuresCol="_features", labelCol="_label", maxIter=30,
                               regParam=0.01, family="multinomial")]


def importance_pipeline(num_features: int = 1 << 14) -> Pipeline:
    return Pipeline(stages=[*_term_stages(num_features), *_learning_stages()])


def fit_importance_model(calls: DataFrame):
    """Fits the classifier on calls with a stated importance."""
    labelled = _features(calls).where(F.col("_label_text").isNotNull())
    return importance_pipeline().fit(labelled)


def call_importance_model(calls: DataFrame) -> DataFrame:
    """Loaded calls with importance filled in where the export left it empty.

    ``importance`` keeps the stated value (trimmed, lower-cased) and takes the
    model's prediction otherwise; ``predicted`` says which. The calls are
    written once to the shared work folder, so fitting (several passes) and
    scoring read that copy instead of recomputing the calls each time.
    """
    calls = staged(calls, "call_importance_model")
    model = fit_importance_model(calls)
    indexer = model.stages[3]
    scored = model.transform(_features(calls))
    named = IndexToString(inputCol="prediction", outputCol="_predicted",
                          labels=indexer.labels).transform(scored)
    stated = F.lower(F.trim("importance"))
    has_stated = stated.isNotNull() & (stated != F.lit(""))
    return named.select(
        "source_path", "index", "link",
        F.when(has_stated, stated).otherwise(F.col("_predicted")).alias("importance"),
        (~has_stated).alias("predicted"),
        "incoming", "topic", "description")


def call_importance_model_evaluation(sources: dict[str, DataFrame], folds: int = 4) -> DataFrame:
    """Held-out accuracy and recall of the importance classifier, per source and class.

    Every call with a stated importance is judged once, by a model that learned from the other
    folds. Texts are cut into terms once for all folds. Rows of one link share a fold, so no copy of a call is learned from. ``trusted``
    says whether the model beats always naming the largest class.
    """
    judged = []
    for source, calls in sources.items():
        call = F.when(F.col("link").isNotNull(), F.xxhash64("link")).otherwise(
            F.xxhash64(*calls.columns))
        terms = PipelineModel(_term_stages()).transform(
            _features(calls).where(F.col("_label_text").isNotNull())
            .select(F.pmod(call, F.lit(folds)).alias("fold"), "_text", "_label_text"))
        stated = staged(terms.select("fold", "_tf", "_label_text"), "importance_evaluation")
        for fold in range(folds):
            learned, asked = stated.where(F.col("fold") != fold), stated.where(F.col("fold") == fold)
            named = F.lit(None).cast("string")
            if not learned.isEmpty():
                model = Pipeline(stages=_learning_stages()).fit(learned)
                asked = model.transform(asked)
                names = F.array(*(F.lit(name) for name in model.stages[1].labels))
                named = F.get(names, F.col("prediction").cast("int"))
            judged.append(asked.select(
                F.lit(source).alias("source"), F.col("_label_text").alias("importance"),
                F.coalesce(named == F.col("_label_text"), F.lit(False)).alias("right")))
    of_source = Window.partitionBy("source")
    total = F.sum("rows").over(of_source)
    return (reduce(DataFrame.union, judged).groupBy("source", "importance")
            .agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("right"), 1)).alias("correct"))
            .withColumn("recall", F.col("correct") / F.col("rows"))
            .withColumn("accuracy", F.sum("correct").over(of_source) / total)
            .withColumn("baseline_accuracy", F.max("rows").over(of_source) / total)
            .withColumn("trusted", F.col("accuracy") > F.col("baseline_accuracy")))
