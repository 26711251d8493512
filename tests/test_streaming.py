"""Tests for streaming job restarts and failure recovery, using synthetic input files."""

import datetime

import pytest

from tests.support import rows, read_test_table
from twofold.queries import streams
from twofold.streaming import jobs, sinks
from twofold.streaming.sinks import process_available_and_read

NAN = float("nan")


class FileStreamSource:
    """A Parquet source that writes one file per ``deliver`` call and reads one per micro-batch."""

    def __init__(self, spark, folder, schema):
        self.spark = spark
        self.path = str(folder / "feed")
        self.schema = schema

    def deliver(self, *records):
        df = self.spark.createDataFrame(records, self.schema)
        df.repartition(1).write.mode("append").parquet(self.path)

    def stream(self):
        reader = self.spark.readStream.schema(self.schema)
        return reader.option("maxFilesPerTrigger", 1).parquet(self.path)


def test_deduplicates_across_batches_and_restarts(spark, tmp_path, folder):
    source = FileStreamSource(spark, tmp_path, "id INT, x DOUBLE")
    source.deliver((1, NAN), (1, None), (2, 0.5))
    source.deliver((2, 0.5), (3, 0.5))
    process_available_and_read(jobs.distinct_rows(source.stream(), folder))
    source.deliver((1, NAN), (4, None))
    expected = [(1, None), (2, 0.5), (3, 0.5), (4, None)]
    assert (
        rows(process_available_and_read(jobs.distinct_rows(source.stream(), folder)))
        == expected
    )


def test_resumed_stream_reuses_model_when_training_data_changes(spark, small, tmp_path):
    patients = read_test_table(small, "patients")
    admissions = read_test_table(small, "admissions")
    source_dir = tmp_path / "admissions.parquet"
    output_dir = str(tmp_path / "out")
    source_dir.mkdir()

    def run_stream(record_ids, training_data):
        training_data.to_parquet(tmp_path / "patients.parquet")
        for record_id in record_ids:
            message = admissions[:1].assign(
                record_id=record_id, id_patient_care_situation=record_id
            )
            message.to_parquet(source_dir / f"{record_id}.parquet")
        return rows(
            streams.stream_predict(spark, str(tmp_path), output_dir).select(
                "probability"
            )
        )

    first, *_ = run_stream([1, 2, 3], patients)
    assert (
        run_stream([4], patients.assign(survived_1_year=1 - patients.survived_1_year))
        == [first] * 4
    )


def test_running_auc_counts_replayed_batch_once(spark, tmp_path, folder, monkeypatch):
    schema = (
        "model_id INT, label INT, probability ARRAY<DOUBLE>, scored_at TIMESTAMP_NTZ"
    )
    source = FileStreamSource(spark, tmp_path, schema)
    event_time = datetime.datetime(2020, 1, 1)
    source.deliver(
        (1, 1, [0.5, 0.5], event_time), (1, 0, [0.9, 0.1], event_time.replace(day=2))
    )
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="ZeroDivisionError"
    ):
        patch.setattr(sinks, "current_version", lambda *_: 1 / 0)
        process_available_and_read(jobs.running_aucs(source.stream(), folder))
    source.deliver((1, 0, [0.5, 0.5], event_time))
    actual = rows(
        process_available_and_read(jobs.running_aucs(source.stream(), folder))
    )
    assert [row[2:] for row in actual] == [(1, 1, 0.5), (0, 1, None), (1, 2, 0.75)]


def test_late_scores_are_aggregated_by_event_date(spark, tmp_path, folder):
    schema = (
        "model_id INT, label INT, probability ARRAY<DOUBLE>, scored_at TIMESTAMP_NTZ"
    )
    source = FileStreamSource(spark, tmp_path, schema)
    event_time = datetime.datetime(2020, 1, 1, 23, 59)
    source.deliver(
        (1, 1, [0.5, 0.5], event_time),
        (1, 0, [0.9, 0.1], event_time.replace(year=2025)),
    )
    process_available_and_read(jobs.daily_metrics(source.stream(), folder))
    source.deliver((1, 0, [0.2, 0.8], event_time), (1, 9, [0.2, 0.8], event_time))
    first_day, second_day = rows(
        process_available_and_read(jobs.daily_metrics(source.stream(), folder))
    )
    assert first_day[:7] == (1, event_time.date(), 1, 1, 0, 0, 0.5) and second_day[
        2:6
    ] == (0, 0, 1, 0)


def test_batch_that_fails_after_write_is_counted_once(
    spark, tmp_path, folder, monkeypatch
):
    source = FileStreamSource(spark, tmp_path, "x DOUBLE, flat DOUBLE, void DOUBLE")
    publish = sinks.publish

    def compute_moments():
        return rows(
            process_available_and_read(
                jobs.feature_moments(source.stream(), ["x", "flat", "void"], folder)
            )
        )

    def publish_and_fail(df, path):
        publish(df, path)
        raise RuntimeError("power cut")

    source.deliver((1.0, 0.1, None), (NAN, 0.1, None))
    compute_moments()
    source.deliver((5.0, 0.1, NAN))
    with monkeypatch.context() as patch, pytest.raises(Exception, match="power cut"):
        patch.setattr(sinks, "publish", publish_and_fail)
        compute_moments()
    constant, all_missing, x = compute_moments()
    assert (constant[4], all_missing, x) == (
        0,
        ("void", 0, 3, None, None),
        ("x", 2, 1, 3.0, 2.0),
    )


def test_feature_moments_lists_all_features_for_empty_stream(spark, small, tmp_path):
    empty_df = spark.read.parquet(f"{small}/admissions.parquet").limit(0)
    empty_df.write.parquet(f"{tmp_path}/admissions.parquet")
    moments = streams.stream_feature_moments(spark, str(tmp_path))
    assert rows(moments.drop("feature")) == [(0, 0, None, None)] * 11


def test_replayed_table_spans_multiple_batches_and_is_not_reprocessed(
    spark, small, tmp_path
):
    first_run = rows(streams.stream_feature_moments(spark, small, str(tmp_path)))
    assert (
        rows(streams.stream_feature_moments(spark, small, str(tmp_path))) == first_run
    )
    assert len(list(tmp_path.glob("checkpoint/commits/[0-9]"))) == 3
