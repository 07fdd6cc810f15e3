"""Training and scoring jobs for the churn model.

Models are saved in `model_dir`, which defaults to `<output_dir>/model`. If the default location is
empty, a scoring job first trains a model on the training table. Restarts reuse the saved model.
"""

from pyspark.sql import DataFrame, SparkSession

from changescore.changes.capture import now_ms
from changescore.changes.documents import extract_prediction_fields
from changescore.changes.history import dump_as_history, stored_history
from changescore.changes.replay import get_latest_state
from changescore.changes.updates import get_typed_updates
from changescore.model import refit, risk, training
from changescore.model.forest import ChurnModel
from changescore.plans import inputs
from changescore.schemas import CUSTOMERS, IDENTITIES, PREDICTION_TOPIC
from changescore.settings import chosen_database
from changescore.sinks.database import KeylessTable
from changescore.sinks.topics import FolderTopic
from changescore.sources.csv_files import CSV_FORMAT, parse_lines, sound_rows
from changescore.sources.database import Database
from changescore.sources.tables import read_table
from changescore.streaming import scoring
from changescore.streaming.capture import TableCapture
from changescore.streaming.changes import IndexJob
from changescore.streaming.job import run_jobs_concurrently
from changescore.workspace import materialize, new_work_dir

# Multiline CSV files are not splittable, so each is read by a single task, and a Parquet partition
# is many times larger when written as CSV.
_MAX_ROWS_PER_FILE = 1_000_000


def train_churn_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Train, evaluate and save the churn model using the training table.

    The table is first exported to CSV as training input. Predictions for the 25% holdout of
    labelled rows are returned and written as CSV, with the overall accuracy on each row.
    """
    output_dir = output_dir or new_work_dir(spark, "training")
    training_csv_dir = new_work_dir(spark, "training-file")
    train_df = read_table(spark, data_dir, "churn_train")
    train_df.write.options(maxRecordsPerFile=_MAX_ROWS_PER_FILE, **CSV_FORMAT).csv(
        training_csv_dir
    )
    return training.train_from_csv(
        spark,
        training_csv_dir,
        output_dir,
        _resolve_model_dir(spark, output_dir, model_dir),
        multi_line=True,
    )


def tune_churn_forest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Tune the random forest's tree count and depth, and save the best model.

    Returns one row per parameter set with its 3-fold cross-validation accuracy, split by customer.
    """
    train_df = read_table(spark, data_dir, "churn_train")
    return training.tune(train_df, _resolve_model_dir(spark, output_dir, model_dir))


def retrain_from_change_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Retrain on each customer's latest CDC state and save the better of the old and new models.

    Returns one row each for the original and retrained models, with their accuracy on the labelled
    rows of the incoming files.
    """
    training_sets = {
        "original": read_table(spark, data_dir, "churn_train"),
        "retrained": get_latest_state(
            inputs.read_customer_change_records(spark, data_dir), CUSTOMERS
        ),
    }
    test_df = sound_rows(
        parse_lines(inputs.read_incoming_lines(spark, data_dir), CUSTOMERS)
    )
    return training.choose_model(
        training_sets, test_df, _resolve_model_dir(spark, output_dir, model_dir)
    )


def score_churn_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Predict churn for the customers in the incoming CSV files using the saved model.

    Returns one row per valid line and also writes them as CSV. Malformed lines are quarantined.
    """
    output_dir = output_dir or new_work_dir(spark, "scoring")
    model_dir = model_dir or _train_and_save_model(spark, data_dir, output_dir)
    lines_df = inputs.read_incoming_lines(spark, data_dir)
    return training.score_lines(lines_df, model_dir, output_dir, single_file)


def evaluate_churn_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Evaluate the model on labelled live customers to help choose a decision threshold.

    Returns one row per threshold from 5% to 95%, with confusion matrix counts, accuracy and the
    overall ROC AUC.
    """
    live_df = read_table(spark, data_dir, "churn_live")
    return risk.threshold_table(
        _load_or_train_model(spark, data_dir, model_dir), live_df
    )


def score_calibration(
    spark: SparkSession, data_dir: str, model_dir: str | None = None, bands: int = 10
) -> DataFrame:
    """Check whether scores are well-calibrated probabilities.

    Returns one row per score bin, with the expected and observed churn rates among labelled live
    customers.
    """
    live_df = read_table(spark, data_dir, "churn_live")
    return risk.calibration(
        _load_or_train_model(spark, data_dir, model_dir), live_df, bands
    )


def feature_importance(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Rank the model's features by importance.

    Returns one row per feature with its share of the forest's total decrease in Gini impurity,
    showing which features drive the scores.
    """
    return risk.ranked_importances(
        spark, _load_or_train_model(spark, data_dir, model_dir)
    )


def top_risk_customers(
    spark: SparkSession, data_dir: str, model_dir: str | None = None, count: int = 100
) -> DataFrame:
    """Return the top `count` customers by churn risk per contract type, for retention outreach.

    Churned customers are excluded. Each row also includes the number of customers in its ranking.
    """
    live_df = read_table(spark, data_dir, "churn_live")
    return risk.riskiest_customers(
        _load_or_train_model(spark, data_dir, model_dir), live_df, count
    )


def revenue_at_risk(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Estimate the revenue at risk from churn among active customers.

    Returns one row per contract type and payment method, with the expected loss in customers and
    monthly charges.
    """
    live_df = read_table(spark, data_dir, "churn_live")
    return risk.expected_losses(
        _load_or_train_model(spark, data_dir, model_dir), live_df
    )


def risk_shift_on_update(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute the change in churn risk for each customer update.

    Returns one row per update with the before and after scores, to help evaluate offers such as a
    longer contract.
    """
    updates_df = get_typed_updates(
        inputs.read_customer_change_records(spark, data_dir, only=["u"]), CUSTOMERS
    )
    return risk.risk_shifts(
        _load_or_train_model(spark, data_dir, model_dir), updates_df
    )


def stream_score_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Score each incoming customer change, append it to the history and publish the prediction.

    Returns the history, one row per record. Deletes are not scored, and invalid records are
    quarantined. `score_stream` runs the same job against Kafka and a database.
    """
    job = _build_scoring_job(spark, data_dir, output_dir, model_dir)
    return job.run(
        inputs.stream_archived_records(spark, data_dir), interval
    ).history.read()


def stream_into_existing_histories(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    customer_table: str = f"{CUSTOMERS.name}_captured",
    identity_table: str = f"{IDENTITIES.name}_captured",
    database: Database | None = None,
) -> DataFrame:
    """Append scored customer changes and identity changes to keyless database tables.

    Missing tables are first created from the snapshots. Returns all existing and new rows, read
    back from both tables. Uses `database` if given, then the environment's database, then one
    embedded in `output_dir` (local mode only). The `stream_histories` command runs it continuously.
    """
    output_dir = output_dir or new_work_dir(spark, "histories")
    database = database or chosen_database(spark, output_dir)
    customer_sink = KeylessTable(spark, database, customer_table)
    identity_sink = KeylessTable(spark, database, identity_table)
    initial_history_df = dump_as_history(read_table(spark, data_dir, "churn_base"))
    customer_sink.create(risk.scored_history(None, initial_history_df))
    identity_sink.create(dump_as_history(read_table(spark, data_dir, "identity_base")))

    model = _load_saved_model(spark, data_dir, output_dir, model_dir)
    records = inputs.stream_archived_records(spark, data_dir)
    scoring.run_both_histories(records, output_dir, model, customer_sink, identity_sink)
    return stored_history(customer_sink.read(), CUSTOMERS, customer_table).union(
        stored_history(identity_sink.read(), IDENTITIES, identity_table)
    )


def index_prediction_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Score the change stream, then index the published predictions for dashboards.

    The prediction topic connects the two streaming queries. Returns one row per document, read
    back from the index, with its source record.
    """
    scorer = _build_scoring_job(spark, data_dir, output_dir, model_dir)
    return _score_and_index(
        scorer, inputs.stream_archived_records(spark, data_dir), interval
    )


def capture_score_and_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Run the end-to-end pipeline: capture, score and index table changes for dashboards.

    Publishes the diff of the two customer snapshots to a topic, scores that stream and indexes
    the predictions as documents. Reruns process only the changes since the previous run.
    """
    output_dir = output_dir or new_work_dir(spark, "capture-scoring")
    topic = FolderTopic(spark, f"{output_dir}/topics", CUSTOMERS.topic)
    capture = TableCapture(spark, f"{output_dir}/capture", CUSTOMERS, topic)
    capture.begin_with(read_table(spark, data_dir, "churn_base"))
    capture.poll(
        read_table(spark, data_dir, "churn_live"), max(now_ms(), capture.position() + 1)
    )
    return _score_and_index(
        _build_scoring_job(spark, data_dir, output_dir, model_dir), topic.stream()
    )


def stream_score_with_batch_refit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Score the change stream, refitting the categorical encodings on each padded micro-batch.

    This reproduces deployments that saved a random forest without its encodings. Returns the same
    history as `stream_score_changes`, except that scores depend on the other rows in the batch.
    """
    return _run_refit_stream(
        spark, data_dir, output_dir, model_dir, interval
    ).history.read()


def refit_prediction_flips(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Measure how refitting the categorical encodings per batch affects predictions.

    Returns one row per arrival date, with the number of predictions that differ between the
    refitted and saved encodings, and the accuracy of each.
    """
    job = _run_refit_stream(spark, data_dir, output_dir, model_dir)
    return refit.count_prediction_flips(job.model, job.history.read())


def stream_current_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain each customer's current churn risk for downstream lookups.

    Returns one row per customer with the score of their latest change, excluding deleted customers.
    """
    output_dir = output_dir or new_work_dir(spark, "current-risk")
    model = _load_saved_model(spark, data_dir, output_dir, model_dir)
    job = scoring.CurrentRiskJob(spark, output_dir, model)
    return job.run(inputs.stream_archived_records(spark, data_dir), interval).scores()


def stream_daily_accuracy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track the deployed model's daily accuracy to detect model drift.

    Returns one row per arrival date, comparing predictions with the labels in the change records.
    """
    output_dir = output_dir or new_work_dir(spark, "accuracy")
    model = _load_saved_model(spark, data_dir, output_dir, model_dir)
    job = scoring.DailyAccuracyJob(spark, output_dir, model)
    return job.run(inputs.stream_archived_records(spark, data_dir), interval).figures()


def _build_scoring_job(
    spark: SparkSession, data_dir: str, output_dir: str | None, model_dir: str | None
) -> scoring.ScoringJob:
    output_dir = output_dir or new_work_dir(spark, "stream-scoring")
    prediction_topic = FolderTopic(spark, f"{output_dir}/topics", PREDICTION_TOPIC)
    model = _load_saved_model(spark, data_dir, output_dir, model_dir)
    return scoring.ScoringJob(spark, output_dir, model, prediction_topic)


def _score_and_index(
    scorer: scoring.ScoringJob, records: DataFrame, interval: str | None = None
) -> DataFrame:
    indexer = IndexJob(scorer.spark, f"{scorer.folder}/index")
    if interval:
        run_jobs_concurrently(
            {scorer: records, indexer: scorer.predictions.stream()}, interval
        )
    else:
        indexer.run(scorer.run(records).predictions.stream())
    return extract_prediction_fields(indexer.indexes.read())


def _run_refit_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    model_dir: str | None,
    interval: str | None = None,
) -> scoring.RefitScoringJob:
    output_dir = output_dir or new_work_dir(spark, "refit-scoring")
    prediction_topic = FolderTopic(spark, f"{output_dir}/topics", PREDICTION_TOPIC)
    model = _load_saved_model(spark, data_dir, output_dir, model_dir)
    padding_df = materialize(inputs.read_padding_rows(spark, data_dir), "padding")
    job = scoring.RefitScoringJob(
        spark, output_dir, model, prediction_topic, padding_df
    )
    return job.run(inputs.stream_archived_records(spark, data_dir), interval)


def _load_or_train_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> ChurnModel:
    if model_dir:
        return ChurnModel.load(spark, model_dir)
    return ChurnModel.train(read_table(spark, data_dir, "churn_train"))


def _resolve_model_dir(
    spark: SparkSession, output_dir: str | None, model_dir: str | None = None
) -> str:
    return model_dir or f"{output_dir or new_work_dir(spark, 'training')}/model"


def _load_saved_model(
    spark: SparkSession, data_dir: str, output_dir: str, model_dir: str | None
) -> ChurnModel:
    return ChurnModel.load(
        spark, model_dir or _train_and_save_model(spark, data_dir, output_dir)
    )


def _train_and_save_model(spark: SparkSession, data_dir: str, output_dir: str) -> str:
    model_dir = _resolve_model_dir(spark, output_dir)
    if not ChurnModel.is_saved(spark, model_dir):
        _load_or_train_model(spark, data_dir).save(spark, model_dir)
    return model_dir
