"""Tests for write jobs: idempotent reruns, interruptions and recovery."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests import samples
from tests.compare import assert_same_rows, run_reference_query
from tests.samples import AS_OF, days_ago, create_df, collect_sorted_tuples
from topicloom import Locations, TopicTable, backfill, cli, publish_day
from topicloom.config import ALS, RECENCY, TFIDF
from topicloom.day import Day
from topicloom.functions.days import AS_OF_ENV_VAR, DayRange, landing_cutoff
from topicloom.jobs.compaction import compact_day
from topicloom.jobs.daily import NoHistoryError, RunReport
from topicloom.jobs.erasure import erase_accounts
from topicloom.jobs.history import UserTitles, load_reports
from topicloom.jobs.nightly import run_night
from topicloom.operators.layout import BROADCAST_LIMIT_SETTING
from topicloom.plans import catalog, publishing
from topicloom.sources import schemas, tables
from topicloom.sources.files import Folder

TFIDF_MODELS = [TFIDF, RECENCY]


def list_parquet_files(folder: Path) -> set[Path]:
    return set(folder.rglob("*.parquet"))


def published(spark, *tag_ids: str | None):
    rows = [
        (tag_id, "u", "Noir", 1.0, None, None, None, TFIDF, "v1") for tag_id in tag_ids
    ]
    return create_df(spark, rows, schemas.PUBLISHED_TOPICS)


def inject_failure_at_call(
    monkeypatch, target: type, method_name: str, call_number: int
) -> None:
    """Raise InterruptedError on the nth call to a method (1-based) to simulate a killed job."""
    original, calls = getattr(target, method_name), []

    def fail_on_nth_call(*args, **kwargs):
        calls.append(args)
        if len(calls) == call_number:
            raise InterruptedError
        return original(*args, **kwargs)

    monkeypatch.setattr(target, method_name, fail_on_nth_call)


class TestDailyJob:
    def test_reports_counts_and_writes_hive_style_partitions(
        self, spark, sample_data, tmp_path
    ):
        report = publish_day(spark, sample_data, str(tmp_path), AS_OF, TFIDF_MODELS)
        assert report == RunReport(
            AS_OF,
            (TFIDF, RECENCY),
            publishable_tags=14,
            known_people=4,
            tags_without_weight=3,
        )
        assert collect_sorted_tuples(
            spark.read.parquet(str(tmp_path)).select("day", "model").distinct()
        ) == [
            (AS_OF, RECENCY),
            (AS_OF, TFIDF),
        ]

    def test_rerun_overwrites_only_its_partition_even_with_empty_output(
        self, spark, sample_data, tmp_path
    ):
        table = TopicTable(spark, f"{tmp_path}/out")
        for day, model in [(days_ago(1), TFIDF), (AS_OF, RECENCY), (AS_OF, TFIDF)]:
            table.publish(published(spark, "1"), day, model)
        publish_day(
            spark,
            samples.write(tmp_path / "in", topics=[]),
            f"{tmp_path}/out",
            AS_OF,
            [TFIDF],
        )
        assert collect_sorted_tuples(table.read(), "day", "model") == [
            (days_ago(1), TFIDF),
            (AS_OF, RECENCY),
        ]
        assert table.is_complete(AS_OF, TFIDF)

    def test_failed_rerun_preserves_files_and_marks_partition_incomplete(
        self, spark, tmp_path
    ):
        table = TopicTable(spark, str(tmp_path))
        table.publish(published(spark, "1"), AS_OF, TFIDF)
        original_files = list_parquet_files(tmp_path)
        failing_df = (
            published(spark, "2")
            .repartition(2)
            .withColumn("tag_id", F.raise_error("stop").cast("string"))
        )
        with pytest.raises(Exception, match="stop"):
            table.publish(failing_df, AS_OF, TFIDF)
        assert list_parquet_files(tmp_path) == original_files and not table.is_complete(
            AS_OF, TFIDF
        )
        assert collect_sorted_tuples(table.read(), "tag_id") == [("1",)]

    @pytest.mark.parametrize("method", ["_set_status", "_overwrite"])
    def test_rerun_is_atomic_when_interrupted_at_any_step(
        self, spark, tmp_path, monkeypatch, method
    ):
        table = TopicTable(spark, str(tmp_path))
        old_rows = [("1",), ("2",)]
        new_rows = [("3",), ("4",)]
        for call_number, expected in enumerate(
            (
                [old_rows, old_rows, new_rows]
                if method == "_set_status"
                else [old_rows, new_rows]
            ),
            1,
        ):
            table.publish(published(spark, "1", "2"), AS_OF, TFIDF)
            with monkeypatch.context() as patch, pytest.raises(InterruptedError):
                inject_failure_at_call(patch, TopicTable, method, call_number)
                table.publish(published(spark, "3", "4"), AS_OF, TFIDF)
            publish_started = (method, call_number) != ("_set_status", 1)
            assert (
                collect_sorted_tuples(table.read(), "tag_id") == expected
                and table.is_complete(AS_OF, TFIDF) != publish_started
            )

    def test_resume_reruns_only_incomplete_model(
        self, spark, sample_data, tmp_path, monkeypatch
    ):
        inject_failure_at_call(monkeypatch, TopicTable, "_set_status", 4)
        with pytest.raises(InterruptedError):
            publish_day(spark, sample_data, str(tmp_path), AS_OF, TFIDF_MODELS)
        table = TopicTable(spark, str(tmp_path))
        tfidf_files = list_parquet_files(tmp_path / f"day={AS_OF}" / f"model={TFIDF}")
        assert list_parquet_files(tmp_path) > tfidf_files and collect_sorted_tuples(
            table.read().select("model").distinct()
        ) == [(TFIDF,)]

        assert publish_day(
            spark, sample_data, str(tmp_path), AS_OF, TFIDF_MODELS, resume=True
        ).published == (RECENCY,)
        assert list_parquet_files(tmp_path) > tfidf_files
        assert_same_rows(
            table.read().filter(f"model = '{RECENCY}'").drop("day"),
            run_reference_query(sample_data, "recency_topics"),
        )

    def test_defaults_to_yesterday_and_fails_without_history(
        self, spark, sample_data, tmp_path, monkeypatch
    ):
        monkeypatch.delenv(AS_OF_ENV_VAR)
        with pytest.raises(NoHistoryError, match=str(date.today() - timedelta(days=1))):
            publish_day(spark, sample_data, str(tmp_path))

    def test_invalid_input_schema_fails_before_writing(
        self, spark, sample_data, tmp_path
    ):
        table = TopicTable(spark, str(tmp_path))
        table.publish(published(spark, "1"), AS_OF, TFIDF)
        locations = Locations.of(sample_data)
        with pytest.raises(schemas.SchemaError, match="tv_catalog.actors is missing"):
            publish_day(
                spark,
                replace(locations, tv_catalog=locations.topics),
                str(tmp_path),
                AS_OF,
                [TFIDF],
            )
        assert collect_sorted_tuples(table.read(), "tag_id") == [("1",)]

    def test_invalid_catalog_schema_fails_before_training(
        self, spark, sample_data, tmp_path, monkeypatch
    ):
        inject_failure_at_call(monkeypatch, Day, "keep_viewing", 1)
        locations = Locations.of(sample_data)
        with pytest.raises(schemas.SchemaError):
            publish_day(
                spark,
                replace(locations, tv_catalog=locations.topics),
                str(tmp_path),
                AS_OF,
                [ALS],
            )

    def test_backfill_skips_completed_days(self, spark, sample_data, tmp_path):
        backfill(spark, sample_data, str(tmp_path), AS_OF, AS_OF)
        completed_files = list_parquet_files(tmp_path)
        reports = backfill(spark, sample_data, str(tmp_path), days_ago(1), days_ago(-1))
        assert [report.as_of for report in reports] == [
            days_ago(1),
            days_ago(-1),
        ] and list_parquet_files(tmp_path) > completed_files
        assert (
            backfill(spark, sample_data, str(tmp_path), days_ago(1), days_ago(-1)) == []
        )
        assert_same_rows(
            TopicTable(spark, str(tmp_path)).read(),
            run_reference_query(sample_data, "topic_dump_backfill"),
        )


class TestCompaction:
    @pytest.fixture
    def appended(self, spark, tmp_path) -> Path:
        for day in (days_ago(1), AS_OF, AS_OF):
            df = published(spark, "1", "2", None).repartition(3)
            df.write.mode("append").partitionBy("model").parquet(
                f"{tmp_path}/day={day}"
            )
        return tmp_path

    def test_deduplicates_rows_and_merges_files(self, spark, appended):
        other_day_files = list_parquet_files(appended / f"day={days_ago(1)}")
        assert collect_sorted_tuples(
            compact_day(spark, str(appended), AS_OF, max_files=1)
        ) == [(TFIDF, 6, 3, 1, 2)]
        assert (
            len(list_parquet_files(appended) - other_day_files) == 1
            and list_parquet_files(appended) > other_day_files
        )
        assert collect_sorted_tuples(compact_day(spark, str(appended), AS_OF)) == [
            (TFIDF, 3, 3, 1, 2)
        ]

    def test_interruption_after_partition_truncation_loses_no_rows(
        self, spark, appended, monkeypatch
    ):
        def truncate_then_fail(self, df, path, overwrite=TopicTable._overwrite):
            overwrite(self, df if "_copies" in path else df.limit(0), path)
            if "_copies" not in path:
                raise InterruptedError

        table = TopicTable(spark, str(appended))
        expected = [(None,), ("1",), ("2",)]
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(TopicTable, "_overwrite", truncate_then_fail)
            table.compact(AS_OF)
        assert (
            collect_sorted_tuples(table.read(DayRange.only(AS_OF)), "tag_id")
            == expected
        )
        table.compact(AS_OF)
        assert (
            collect_sorted_tuples(
                spark.read.parquet(f"{appended}/day={AS_OF}"), "tag_id"
            )
            == expected
        )


def test_exported_files_are_sorted_by_line_number(
    spark, configure, small_data, tmp_path
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    line_count = publishing.topic_dump_sorted_export(
        spark, small_data, output=str(tmp_path)
    ).count()
    files = sorted(list_parquet_files(tmp_path))
    assert len(files) > 1
    assert [
        n for file in files for n in pq.read_table(file)["line_no"].to_pylist()
    ] == list(range(1, line_count + 1))


def test_load_is_idempotent_keeps_earliest_report_and_feeds_daily_job(
    spark, sample_data, tmp_path
):
    reports_df = spark.read.parquet(Locations.of(sample_data).watch_history)
    for _ in range(2):
        load_reports(reports_df, f"{tmp_path}/stored", f"{tmp_path}/quarantine")
    stored_df = spark.read.parquet(f"{tmp_path}/stored").filter(
        f"watch_day = '{AS_OF}'"
    )
    assert collect_sorted_tuples(
        stored_df, "user_id", "title_ids", "watch_day", "landed_at"
    ) == [samples.HISTORY[0]]
    quarantine_reasons = collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/quarantine"), "user_id", "reason"
    )
    assert quarantine_reasons == [(None, "no_user"), *[("eve", "no_titles")] * 3]
    locations = replace(Locations.of(sample_data), watch_history=f"{tmp_path}/stored")
    assert_same_rows(
        Day(spark, locations, AS_OF).published(TFIDF),
        run_reference_query(sample_data, "tfidf_topics"),
    )


@pytest.mark.parametrize("step", [1, -1], ids=["in order", "latest first"])
def test_incremental_loads_with_late_rows_match_single_load(spark, tmp_path, step):
    def load_batch(reports: list[tuple], prefix: str):
        return load_reports(
            create_df(spark, reports, schemas.WATCH_HISTORY),
            *(f"{tmp_path}/{prefix}-{n}" for n in range(2)),
        )

    late_rows = [
        ("ann", ["duo", "solo"], 0),
        ("late", ["duo", None], 0),
        ("late", ["duo", None], 0),
        (None, ["duo"], 1),
    ]
    batches = [
        samples.HISTORY,
        [
            samples.make_watch_report(*row, delay_hours=999)
            for row in late_rows + late_rows[-1:]
        ],
    ]
    load_batch(batches[0] + batches[1], "once")
    counts = [
        collect_sorted_tuples(load_batch(batch, "apart")) for batch in batches[::step]
    ]
    for n in range(2):
        assert_same_rows(
            spark.read.parquet(f"{tmp_path}/apart-{n}"),
            spark.read.parquet(f"{tmp_path}/once-{n}"),
        )
    if step == 1:
        assert counts[1] == [(days_ago(1), 2, 2, 0, 0, 1), (AS_OF, 3, 0, 0, 2, 2)]


def test_nightly_retry_after_interrupted_load_loses_no_rows(
    spark, sample_data, tmp_path, monkeypatch
):
    paths = {name: f"{tmp_path}/{name}" for name in ("history", "quarantine", "output")}
    batch_df = create_df(spark, samples.HISTORY, schemas.WATCH_HISTORY)
    inject_failure_at_call(monkeypatch, Folder, "move_files", 3)
    with pytest.raises(InterruptedError):
        run_night(batch_df, sample_data, AS_OF, models=[TFIDF], **paths)
    run_night(batch_df, sample_data, AS_OF, models=[TFIDF], **paths)
    assert spark.read.parquet(paths["history"]).count() == 12
    assert_same_rows(
        TopicTable(spark, paths["output"]).read().drop("day"),
        run_reference_query(sample_data, "tfidf_topics"),
    )


@pytest.mark.parametrize(
    ("owner", "method", "call"),
    [(tables, "store_day", 1), (TopicTable, "_overwrite", 2)],
)
def test_erasure_retry_completes_and_preserves_unaffected_data(
    spark, tmp_path, monkeypatch, owner, method, call
):
    history_path = f"{tmp_path}/history"
    topic_table = TopicTable(spark, f"{tmp_path}/topics")
    reports_df = create_df(spark, samples.HISTORY, schemas.WATCH_HISTORY).withColumn(
        "device", F.lit("tv")
    )
    tables.replace_partitions(reports_df, history_path, "watch_day")
    topic_table.publish(published(spark, "1"), AS_OF, RECENCY)
    topic_table.publish(
        published(spark, "cat", "u").withColumn("user_id", F.col("tag_id")),
        AS_OF,
        TFIDF,
    )
    unaffected_files = {
        file
        for file in list_parquet_files(tmp_path)
        if file.parent.name in (f"watch_day={AS_OF}", f"model={RECENCY}")
    }

    closed_accounts_df = create_df(
        spark, [("cat",), ("cat",), ("",), ("ANN",), (None,)], "user_id string"
    )
    inject_failure_at_call(monkeypatch, owner, method, call)
    with pytest.raises(InterruptedError):
        erase_accounts(closed_accounts_df, history_path, topic_table.root.path)
    erase_accounts(closed_accounts_df, history_path, topic_table.root.path)

    expected_df = reports_df.filter("user_id IS NULL OR user_id NOT IN ('cat', '')")
    assert_same_rows(
        spark.read.parquet(history_path).select(*reports_df.columns), expected_df
    )
    assert collect_sorted_tuples(topic_table.read(), "model", "user_id") == [
        (RECENCY, "u"),
        (TFIDF, "u"),
    ]
    assert list_parquet_files(tmp_path) > unaffected_files
    users_on_disk = {
        user
        for file in list_parquet_files(tmp_path)
        for user in pq.ParquetFile(file).read()["user_id"].to_pylist()
    }
    assert not users_on_disk & {"cat", ""}


@pytest.mark.parametrize(
    ("broadcast_limit", "shuffles_by_day"), [(1 << 20, 0), (-1, 1)]
)
def test_erasure_repartitions_history_only_after_shuffle_join(
    spark, tmp_path, configure, monkeypatch, capsys, broadcast_limit, shuffles_by_day
):
    history_path = f"{tmp_path}/history"
    topic_table = TopicTable(spark, f"{tmp_path}/topics")
    reports = [
        ("u", AS_OF),
        ("u", AS_OF),
        ("v", AS_OF),
        (None, AS_OF),
        ("v", days_ago(1)),
    ]
    tables.replace_partitions(
        create_df(spark, reports, "user_id string, watch_day date"),
        history_path,
        "watch_day",
    )
    for model in TFIDF_MODELS:
        topic_table.publish(published(spark, "1", "2"), AS_OF, model)
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path, **options):
        if path.startswith(history_path) and writer._df.inputFiles():
            writer._df.explain()
        original_write(writer, path, **options)

    configure(BROADCAST_LIMIT_SETTING, broadcast_limit)
    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    assert collect_sorted_tuples(
        erase_accounts(
            create_df(spark, [("u",)], "user_id string"),
            history_path,
            topic_table.root.path,
        )
    ) == [
        ("history", days_ago(1), 1, 0, 0, 1, 1),
        ("history", AS_OF, 4, 2, 1, 2, 1),
        ("topics", AS_OF, 4, 4, 1, 0, 0),
    ]
    plans = capsys.readouterr().out
    assert plans.count("== Physical Plan ==") == 2
    assert plans.count("Exchange hashpartitioning(watch_day") == shuffles_by_day


def test_user_titles_update_incrementally_from_new_rows(spark, sample_data, tmp_path):
    history_df = Day(spark, sample_data, AS_OF).history_of(None)
    table = UserTitles(spark, str(tmp_path))
    table.advance(history_df, days_ago(1), landing_cutoff(days_ago(1)))
    assert ("bob", "solo") in collect_sorted_tuples(table.read(), "user_id", "title_id")

    incremental_df = history_df.filter(
        f"watch_day = '{AS_OF}' OR landed_at >= '{landing_cutoff(days_ago(1))}'"
    )
    table.advance(incremental_df, AS_OF, landing_cutoff(AS_OF))
    written_files = list_parquet_files(tmp_path)
    table.advance(incremental_df, AS_OF, landing_cutoff(AS_OF))
    assert list_parquet_files(tmp_path) == written_files
    assert_same_rows(
        table.read(), run_reference_query(sample_data, "user_titles_incremental")
    )
    with pytest.raises(ValueError, match="go back"):
        table.advance(history_df, days_ago(-1), landing_cutoff(days_ago(1)))


def test_recomputed_idf_weights_can_replace_precomputed_weights(
    spark, sample_data, tmp_path
):
    weights_df = catalog.idf_from_catalog(spark, sample_data, output=str(tmp_path))
    pipeline = Day(
        spark, replace(Locations.of(sample_data), idf_weights=str(tmp_path)), AS_OF
    )
    assert_same_rows(pipeline.tag_weights, weights_df.select("tag", "idf"))


def test_cli_runs_daily_job_and_report(spark, sample_data, tmp_path):
    common_args = ["--data", sample_data, "--as-of", str(AS_OF), "--output"]
    cli.main(
        [
            "daily",
            *common_args,
            f"{tmp_path}/topics",
            "--models",
            "recency",
            "--keep-idle-viewers",
        ]
    )
    stored_df = TopicTable(spark, f"{tmp_path}/topics").read().drop("day")
    assert_same_rows(
        stored_df, run_reference_query(sample_data, "recency_topics_fallback")
    )
    cli.main(["report", "title_sets", *common_args, f"{tmp_path}/sets"])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/sets"),
        run_reference_query(sample_data, "title_sets"),
    )
