"""Question classifiers that use only author-provided content as features."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.functions.columns import prevent_inlining, coalesce_zero
from devpulse.functions.text import parse_tags, distinct_words
from devpulse.models.holdout import is_held_out
from devpulse.models.storage import ModelStore
from devpulse.operators.joins import salted_lookup_join
from devpulse.operators.languages import with_languages
from devpulse.plans.run import Run
from devpulse.session import cached, materialize_with_metrics
from devpulse.sources.language_map import read_language_tags
from devpulse.sources.tables import read_documents

# Number of hash buckets for words and tags, which keeps model size independent of data size.
HASHED_FEATURES = 2**16

# L2 penalty relative to the summed loss, so its effect shrinks as the training set grows.
RIDGE_PENALTY = 20.0

# Training stops when the relative loss improvement is below TOLERANCE, and fails at MAX_ITERATIONS.
TOLERANCE = 1e-3
MAX_ITERATIONS = 500

# Additive smoothing applied to every (word, language) count.
SMOOTHING = 0.1

# Fixed-point unit for log-probabilities, which makes their sum independent of row order.
_LOG_UNIT = 1e-9


class ConvergenceError(RuntimeError):
    """Raised when training reaches the iteration limit without converging."""


def with_features(questions: DataFrame) -> DataFrame:
    """Add a ``features`` vector of hashed title words, tags and tag count."""
    tags = F.transform("tag_list", lambda tag: F.concat(F.lit("tag:"), tag))
    tag_count = F.concat(F.lit("tags:"), F.size("tag_list").cast("string"))
    terms = questions.withColumn("tag_list", parse_tags("tags")).withColumn(
        "terms", F.concat(distinct_words("title"), tags, F.array(tag_count))
    )
    hasher = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=HASHED_FEATURES
    )
    return hasher.transform(terms)


def fit_answer_model(train_df: DataFrame, num_examples: int) -> LogisticRegressionModel:
    """Fit a logistic regression for ``is_answered`` on the ``num_examples`` rows of ``train_df``."""
    estimator = LogisticRegression(
        family="binomial",
        regParam=RIDGE_PENALTY / num_examples,
        standardization=False,
        tol=TOLERANCE,
        maxIter=MAX_ITERATIONS,
    )
    label = F.col("is_answered").cast("double").alias("label")
    with cached(with_features(train_df).select(label, "features")) as labelled:
        model = estimator.fit(labelled)
    if model.summary.totalIterations >= MAX_ITERATIONS:
        raise ConvergenceError(
            f"The answer model has not settled after {MAX_ITERATIONS} iterations"
        )
    return model


def with_answer_probability(
    questions: DataFrame, model: LogisticRegressionModel
) -> DataFrame:
    """Add each question's ``probability`` of being answered, predicted from ``title`` and ``tags``."""
    # Round away floating-point noise caused by the order of gradient aggregation.
    probability = F.round(vector_to_array("probability")[1], 4)
    scored = model.transform(with_features(questions))
    return scored.select(*questions.columns, probability.alias("probability"))


def predict_question_answered(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict the probability that each held-out question is answered, using only title and tags.

    The model is saved as ``answer_model``. If all training questions have the same label, no model
    is trained and every question gets the smoothed answer rate.
    """
    questions = read_documents(spark, data_dir, "stored_questions")
    labelled = questions.where(F.isnotnull("is_answered"))
    train_df = labelled.where(~is_held_out())
    test_df = labelled.where(is_held_out())
    num_examples, num_answered = train_df.agg(
        F.count("*"), F.count_if("is_answered")
    ).first()
    if num_answered in (0, num_examples):
        scored = test_df.withColumn(
            "probability", F.lit((num_answered + 1) / (num_examples + 2))
        )
    else:
        # Score with the reloaded model. A freshly fitted model references the session through its
        # training summary, and a session with observed metrics cannot be serialized to executors.
        store = ModelStore(
            spark, f"{Run.start(spark, data_dir, out_dir).out_dir}/answer_model"
        )
        store.replace(fit_answer_model(train_df, num_examples))
        scored = with_answer_probability(test_df, store.read(LogisticRegressionModel))
    return scored.select("question_id", "is_answered", "probability")


class NaiveBayesModel(NamedTuple):
    """A naive Bayes model backed by a DataFrame.

    ``words`` holds each ``word``, its document frequency (``titles``) and its log-probability for
    each language (``logs``).
    """

    languages: list[str]
    priors: list[int]
    words: DataFrame


def fit_language_model(train_df: DataFrame) -> NaiveBayesModel | None:
    """Fit naive Bayes to predict ``actual_language`` from ``words``, or return None on empty input.

    The vocabulary size is unlimited. Only the languages are collected to the driver, and their
    number is bounded by the language map.
    """
    class_counts = dict(sorted(train_df.groupBy("actual_language").count().collect()))
    if not class_counts:
        return None
    count_cols = {f"count_{i}": language for i, language in enumerate(class_counts)}
    label = F.col("actual_language")
    count_exprs = [
        F.count_if(label == language).alias(name)
        for name, language in count_cols.items()
    ]
    word_counts, totals = materialize_with_metrics(
        train_df.select(label, F.explode("words").alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("titles"), *count_exprs),
        words=F.count("*"),
        **{name: coalesce_zero(F.sum(name)) for name in count_cols},
    )
    total_smoothing = SMOOTHING * max(totals["words"], 1)
    probs = (
        (F.col(name) + SMOOTHING) / (totals[name] + total_smoothing)
        for name in count_cols
    )
    log_probs = F.array(*(F.floor(F.log(prob) / _LOG_UNIT) for prob in probs))
    priors = [
        math.floor(math.log(count) / _LOG_UNIT) for count in class_counts.values()
    ]
    return NaiveBayesModel(
        list(class_counts),
        priors,
        word_counts.select("word", "titles", log_probs.alias("logs")),
    )


def with_predicted_language(titles: DataFrame, model: NaiveBayesModel) -> DataFrame:
    """Replace ``words`` with the most likely language (the first on ties). Rows must be distinct."""
    key_cols = [name for name in titles.columns if name != "words"]
    words = titles.select(*key_cols, F.explode_outer("words").alias("word"))
    scores = (
        coalesce_zero(F.sum(F.get("logs", i))) + prior
        for i, prior in enumerate(model.priors)
    )
    best_index = F.array_position("scores", F.array_max("scores")).cast("int")
    return (
        salted_lookup_join(words, model.words, ["word"], "titles", "left")
        .groupBy(*key_cols)
        .agg(F.array(*scores).alias("scores"))
        .select(
            *key_cols,
            F.element_at(F.lit(model.languages), best_index).alias(
                "predicted_language"
            ),
        )
    )


def predict_question_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a question's language from its title, so that untagged questions can be counted too.

    The model is trained on questions with exactly one mapped language. Returns the held-out subset
    of those, with their ``actual_language``, and all questions without a language.
    """
    questions = with_languages(
        read_documents(spark, data_dir, "stored_questions"),
        read_language_tags(spark, data_dir),
    ).withColumn("languages", prevent_inlining(F.col("languages")))
    titles = questions.where(F.size("languages") <= 1).select(
        "question_id",
        F.get("languages", 0).alias("actual_language"),
        distinct_words("title").alias("words"),
    )
    is_training = F.isnotnull("actual_language") & ~is_held_out()
    with cached(titles.where(is_training)) as train_df:
        model = fit_language_model(train_df)
    inference_df = titles.where(~is_training)
    if model is None:
        return inference_df.drop("words").withColumn(
            "predicted_language", F.lit(None).cast("string")
        )
    return with_predicted_language(inference_df, model)
