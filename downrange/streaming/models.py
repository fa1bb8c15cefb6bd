"""Streaming job that scores launches with the landing classifier."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downrange.ml.features import is_valid_example
from downrange.ml.metrics import accuracy
from downrange.ml.saving import Classifier
from downrange.plans.models.preparation import FEATURES, to_examples, load_examples
from downrange.plans.models.scoring import fit_landing_classifier
from downrange.runtime import resolve_output_dir
from downrange.sources.outputs import is_up_to_date
from downrange.streaming.feeds import TableStream
from downrange.streaming.sinks import AppendSink

DAYS_PER_YEAR = 365


def stream_model_accuracy(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    first_scored_day: int = 11 * DAYS_PER_YEAR,
) -> DataFrame:
    """Score incoming launches with a model trained on earlier ones and return accuracy per year.

    The logistic regression model is trained on launches before program day ``first_scored_day``.
    It is saved to ``model`` before the stream starts and reused on restart. Every prediction is
    appended to ``predictions``.
    """
    job_dir = resolve_output_dir(spark, output_dir)
    program_day = F.col("features")[FEATURES.index("program_day")]
    model_root = f"{job_dir}/model"
    tag = f"before-day-{first_scored_day}"
    if not is_up_to_date(spark, model_root, tag):
        train_df = load_examples(spark, input_dir).filter(
            program_day < first_scored_day
        )
        fit_landing_classifier(train_df).save(spark, model_root, tag)

    source = TableStream(spark, input_dir, "training_rows", job_dir)
    examples = to_examples(source.rows).filter(
        is_valid_example() & (program_day >= first_scored_day)
    )
    scoring_df = examples.withColumn(
        "program_year", F.floor(program_day / DAYS_PER_YEAR).cast("int")
    )
    sink = AppendSink(spark, f"{job_dir}/predictions")
    source.catch_up(
        Classifier.load(spark, model_root).predict(scoring_df).drop("features"),
        sink.write,
    )

    return accuracy(sink.read(), by=["program_year"]).select(
        "program_year",
        "n_rows",
        (F.col("fn") + F.col("tp")).alias("n_landed"),
        (F.col("tn") + F.col("tp")).alias("n_correct"),
        "accuracy",
    )
