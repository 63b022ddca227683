from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader

from tests import samples
from tests.compare import assert_same_rows, run_reference_query
from tests.samples import AS_OF, days_ago, create_df, collect_sorted_tuples
from topicloom import Locations, Rules, Source, TopicTable, cli
from topicloom.config import TFIDF
from topicloom.day import Day
from topicloom.functions.days import DayRange, landing_cutoff
from topicloom.sources import schemas, scratch, tables

WINDOW = DayRange.ending(AS_OF, 90)


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_validation_reports_all_nested_schema_mismatches(spark):
    invalid_df = schemas.empty_dataframe(
        spark,
        "title_id int, snapshot_day date, title string, actors array<string>, extra int,"
        "gpt_meta struct<l2_tags: array<struct<tag: string, relevance: double>>, summary: string>",
    )
    with pytest.raises(schemas.SchemaError) as exc_info:
        schemas.validate(invalid_df, schemas.CATALOG, "films")
    assert str(exc_info.value).split("; ") == [
        "films.title_id is int, not string",
        "films.directors is missing",
        "films.gpt_meta.l2_tags[].relevance is double, not string",
    ]


def test_tag_struct_fields_are_resolved_by_name_ignoring_extra_fields(
    spark, sample_data, tmp_path
):
    locations = Locations.of(sample_data)
    entries = F.transform(
        "gpt_meta.l2_tags",
        lambda entry: F.struct(
            F.lit(1).alias("votes"),
            entry.relevance.alias("relevance"),
            entry.tag.alias("tag"),
        ),
    )
    movies_df = spark.read.parquet(locations.movie_catalog).withColumn(
        "gpt_meta", F.struct(entries.alias("l2_tags"))
    )
    movies_df.write.parquet(f"{tmp_path}/films")

    def read_tag_entries(input_locations: Locations):
        return tables.read_catalog(spark, input_locations).select(
            "title_id", F.inline("entries")
        )

    assert_same_rows(
        read_tag_entries(replace(locations, movie_catalog=f"{tmp_path}/films")),
        read_tag_entries(locations),
    )


@pytest.mark.parametrize("folder_name", ["watch_day", "day"])
def test_partitioned_history_matches_unpartitioned_and_prunes_other_days(
    spark, sample_data, tmp_path, folder_name
):
    locations = Locations.of(sample_data)
    history_df = tables.read_history(spark, locations).withColumnRenamed(
        "watch_day", folder_name
    )
    history_df.write.partitionBy(folder_name).parquet(f"{tmp_path}/history")
    (tmp_path / "history" / f"{folder_name}={days_ago(50)}").mkdir()
    out_of_window_dir = tmp_path / "history" / f"{folder_name}={days_ago(200)}"
    out_of_window_dir.mkdir()
    (out_of_window_dir / "part-0.parquet").write_text(
        "made up for the test: not Parquet"
    )

    partitioned_df = tables.read_history(
        spark, replace(locations, watch_history=f"{tmp_path}/history"), WINDOW
    )
    assert_same_rows(partitioned_df, tables.read_history(spark, locations, WINDOW))
    assert collect_sorted_tuples(
        partitioned_df.select(F.min("watch_day"), F.max("watch_day"))
    ) == [(days_ago(89), AS_OF)]


def test_missing_or_empty_partitions_return_no_rows(spark, sample_data, tmp_path):
    (tmp_path / f"watch_day={AS_OF}").mkdir()
    locations = replace(Locations.of(sample_data), watch_history=str(tmp_path))
    assert tables.read_history(spark, locations, WINDOW).isEmpty()
    assert tables.read_history(spark, locations, WINDOW.following(7)).isEmpty()


def test_unpartitioned_scan_uses_predicate_pushdown_and_column_pruning(
    spark, configure, sample_data
):
    configure("spark.sql.maxMetadataStringLength", 1000)
    plan = get_executed_plan(
        tables.read_history(spark, Locations.of(sample_data), WINDOW).select("user_id")
    )
    assert (
        "GreaterThanOrEqual(watch_day,2025-04-02), LessThanOrEqual(watch_day,2025-06-30)"
        in plan
    )
    assert "title_ids" not in plan


def test_nested_summary_field_is_pruned(spark, configure, small_data):
    configure("spark.sql.maxMetadataStringLength", 1000)
    plan = get_executed_plan(Day(spark, small_data, AS_OF).pairings)
    assert "relevance" in plan and "summary" not in plan


def test_reads_sources_with_custom_column_names_paths_and_formats(
    spark, sample_data, tmp_path
):
    pipeline = Day(spark, sample_data, AS_OF, Rules(weights_by_position=True))
    history_df = (
        pipeline.history_of(None).drop("landed_at").toDF("account", "played", "day")
    )
    history_df.write.partitionBy("day").parquet(f"{tmp_path}/plays")
    for table in ("movie_catalog", "tv_catalog"):
        snapshot_df = spark.read.parquet(getattr(pipeline.locations, table)).filter(
            F.col("snapshot_day") == AS_OF
        )
        snapshot_df.drop("snapshot_day").withColumnRenamed(
            "title_id", "key"
        ).write.parquet(f"{tmp_path}/{AS_OF}/{table}")
    pipeline.topics.withColumnRenamed("topic_id", "key").write.json(
        f"{tmp_path}/documents"
    )
    vector = np.full(17, np.nan)
    for _, _, slot, idf in pipeline.weight_vector.collect():
        vector[slot] = idf
    np.save(tmp_path / f"weights-{AS_OF}.npy", vector)

    (tmp_path / "sources.toml").write_text(f"""
        movie_catalog = {{ path = "{tmp_path}/{{day}}/movie_catalog", columns.title_id = "key" }}
        tv_catalog = {{ path = "{tmp_path}/{{day}}/tv_catalog", columns.title_id = "key" }}
        idf_weights = {{ path = "{tmp_path}/weights-{{day}}.npy", format = "npy" }}
        [watch_history]
        path = "{tmp_path}/plays"
        columns = {{ user_id = "account", title_ids = "played" }}
        [topics]
        format = "json"
        options.path = "{tmp_path}/documents"
        columns = {{ topic_id = "lpad(key, 6, '0')", parent_id = "string(parent_id)" }}
        """)
    cli_args = [
        "--sources",
        f"{tmp_path}/sources.toml",
        "--as-of",
        str(AS_OF),
        "--output",
        f"{tmp_path}/out",
    ]
    cli.main(["daily", *cli_args, "--models", "tfidf"])
    expected_df = spark.createDataFrame(
        run_reference_query(sample_data, "tfidf_topics_by_position")
    )
    actual_df = TopicTable(spark, f"{tmp_path}/out").read().drop("day")
    assert_same_rows(
        actual_df, expected_df.withColumn("tag_id", F.lpad("tag_id", 6, "0"))
    )


def test_landed_at_is_required_only_with_a_cutoff(spark, sample_data, tmp_path):
    locations = replace(Locations.of(sample_data), watch_history=f"{tmp_path}/history")
    Day(spark, sample_data, AS_OF).history.drop("landed_at").write.parquet(
        locations.watch_history
    )
    assert Day(spark, locations, AS_OF).history.columns == [
        "user_id",
        "title_ids",
        "watch_day",
    ]
    with pytest.raises(schemas.SchemaError, match="watch_history.landed_at is missing"):
        Day(spark, locations, AS_OF, landed_before=landing_cutoff(AS_OF)).history_of(
            None
        )


def test_reads_topics_from_custom_data_source_without_path(spark, sample_data):
    collections = {"topics": samples.TOPICS}
    schema = schemas.TOPICS.toDDL().replace("topic_name", "name")

    class CollectionReader(DataSourceReader):
        def __init__(self, name):
            self.name = name

        def read(self, partition):
            yield from collections[self.name]

    class DocumentStore(DataSource):
        def schema(self):
            return schema

        def reader(self, schema):
            return CollectionReader(self.options["collection"])

    spark.dataSource.register(DocumentStore)
    source = Source(
        format="DocumentStore",
        options={"collection": "topics"},
        columns={"topic_name": "name"},
    )
    pipeline = Day(spark, replace(Locations.of(sample_data), topics=source), AS_OF)
    assert_same_rows(
        pipeline.published(TFIDF), run_reference_query(sample_data, "tfidf_topics")
    )


def test_scratch_tables_use_directory_from_session_config(
    spark, configure, monkeypatch, tmp_path
):
    scratch.shared_folder(spark)
    configure("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    configure(scratch.SHARED_FOLDER_SETTING, "")
    monkeypatch.setattr(scratch, "_application_folders", {})
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match=scratch.SHARED_FOLDER_SETTING
    ):
        patch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
        scratch.shared_folder(spark)
    configure(scratch.SHARED_FOLDER_SETTING, tmp_path)
    assert all(
        str(tmp_path) in file
        for file in scratch.materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_removes_only_its_own_tables(spark):
    def get_table_dir(df) -> Path:
        return Path(df.inputFiles()[0].removeprefix("file:")).parent

    unscoped_dir = get_table_dir(scratch.materialize(spark.range(3)))
    with scratch.scratch_scope(spark):
        scoped_dir = get_table_dir(scratch.materialize(spark.range(3)))
        assert scoped_dir.exists()
    assert unscoped_dir.exists() and not scoped_dir.exists()

    checkpointer = scratch.IterationCheckpointer(spark)
    step_dirs = []
    for _ in range(3):
        with checkpointer.step():
            step_dirs.append(get_table_dir(scratch.materialize(spark.range(3))))
    assert [step_dir.exists() for step_dir in step_dirs] == [
        False,
        False,
        True,
    ] and unscoped_dir.exists()
