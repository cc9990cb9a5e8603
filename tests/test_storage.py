"""Tests for sinks, keyed tables and the shared storage folder."""

from datetime import date
from itertools import count
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shelfwatch.operators import batches
from shelfwatch.plans.rehearsal import until_broken, with_failing_writes
from shelfwatch.sources import sinks, storage
from shelfwatch.sources.keyed_table import KeyedTable
from shelfwatch.sources.outputs import Outputs
from shelfwatch.sources.schemas import RUN_LOG
from shelfwatch.sources.stored_table import IncompatibleSchemaError
from tests.builders import at, get_file_mtimes, get_table_path, make_df, unreadable
from tests.compare import assert_rows, read_with_duckdb

MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)
DAILY_SCHEMA = {"value": "bigint", "scrape_date": "date"}


def make_daily_df(spark, *rows):
    return make_df(spark, "value long, scrape_date date", rows)


def assert_table_rows(table, expected) -> None:
    """Assert that both the library and an external reader (DuckDB) return the expected rows."""
    assert_rows(table.read(DAILY_SCHEMA), expected)
    assert_rows(read_with_duckdb(table, DAILY_SCHEMA), expected)


def test_loads_append_and_retry_overwrites_only_same_load_id(spark, any_outputs):
    table = any_outputs.table("table")
    for value, load_id in [(1, None), (1, None), (2, "a"), (3, "b"), (4, "a")]:
        assert (
            sinks.append_daily_snapshot(
                make_daily_df(spark, (value, MONDAY)), table, load_id
            )
            == 1
        )
    assert_table_rows(table, [(value, MONDAY) for value in (1, 1, 3, 4)])


def test_replace_days_leaves_other_partitions_untouched(spark, outputs):
    path = outputs.path("table")
    sinks.replace_days(make_daily_df(spark, (1, MONDAY), (2, TUESDAY)), path)
    monday_mtimes = get_file_mtimes(f"{path}/scrape_date={MONDAY}")
    sinks.replace_days(make_daily_df(spark, (3, TUESDAY)), path)
    assert_rows(outputs.read("table", DAILY_SCHEMA), [(1, MONDAY), (3, TUESDAY)])
    assert get_file_mtimes(f"{path}/scrape_date={MONDAY}") == monday_mtimes


def test_rerun_with_no_rows_clears_partition_or_load(spark, any_outputs):
    days_table = any_outputs.table("days")
    loads_table = any_outputs.table("loads")
    both_days_df = make_daily_df(spark, (1, MONDAY), (2, TUESDAY))
    sinks.replace_days(both_days_df, days_table)
    sinks.append_daily_snapshot(both_days_df, loads_table, "a")
    original_files = [
        file
        for table in (days_table, loads_table)
        for file in table.read(DAILY_SCHEMA).inputFiles()
    ]
    sinks.replace_days(make_daily_df(spark), days_table, days=[MONDAY])
    sinks.append_daily_snapshot(make_daily_df(spark, (2, TUESDAY)), loads_table, "a")
    for table in (days_table, loads_table):
        assert_table_rows(table, [(2, TUESDAY)])
        assert table.days() == table.latest_days() == [TUESDAY]
    assert sinks.append_daily_snapshot(make_daily_df(spark), loads_table, "a") == 0
    assert loads_table.read(DAILY_SCHEMA).isEmpty()
    retained_files = {
        file.name for file in get_table_path(days_table).parent.rglob("*.parquet")
    }
    assert (
        original_files
        and {Path(file).name for file in original_files} <= retained_files
    )


WRITE_OPERATIONS = {
    "replace": sinks.replace_table,
    "retry": lambda df, table: sinks.append_daily_snapshot(df, table, "a"),
    "replace days": lambda df, table: sinks.replace_days(df, table, days=[MONDAY]),
}


@pytest.mark.parametrize("write", WRITE_OPERATIONS.values(), ids=WRITE_OPERATIONS)
def test_failed_write_preserves_existing_rows(spark, any_outputs, write):
    table = any_outputs.table("table")
    existing_rows = [(1, MONDAY), (2, TUESDAY)]
    write(make_daily_df(spark, *existing_rows), table)
    mtimes_before = get_file_mtimes(get_table_path(table).parent)
    with until_broken():
        write(make_daily_df(spark, (3, TUESDAY)), with_failing_writes(table))
    assert_table_rows(table, existing_rows)
    assert (
        mtimes_before.items() <= get_file_mtimes(get_table_path(table).parent).items()
    )

    write(
        table.read(DAILY_SCHEMA)
        .filter("value = 2")
        .withColumn("value", F.expr("value + 1")),
        table,
    )
    assert_table_rows(table, [(3, TUESDAY)])
    retired_df = spark.read.parquet(
        f"{table.retired_folder()}/*", recursiveFileLookup=True
    )
    assert_rows(retired_df.select("value"), zip([1, 2]))


@pytest.mark.parametrize("write", WRITE_OPERATIONS.values(), ids=WRITE_OPERATIONS)
def test_recovery_completes_commit_killed_at_any_rename(
    spark, any_outputs, killed, write
):
    new_rows = [(3, TUESDAY), (4, date(2024, 1, 3))]
    for crash_point in count():
        table = any_outputs.table(f"table{crash_point}")
        write(make_daily_df(spark, (1, MONDAY), (2, TUESDAY)), table)
        was_killed = killed(
            lambda: write(make_daily_df(spark, *new_rows), table), crash_point
        )
        table.settle()
        assert_table_rows(table, new_rows)
        if not was_killed:
            break
    assert crash_point >= 3


def test_failed_rename_rolls_back_commit(spark, any_outputs, monkeypatch):
    table = any_outputs.table("table")
    original_move = storage.move

    def fail_on_staged_files(spark, source, target):
        if "_staging" in source and str(TUESDAY) in source:
            raise OSError("over quota")
        original_move(spark, source, target)

    sinks.replace_days(make_daily_df(spark, (1, MONDAY)), table)
    monkeypatch.setattr(storage, "move", fail_on_staged_files)
    with pytest.raises(OSError, match="over quota"):
        sinks.replace_days(make_daily_df(spark, (2, MONDAY), (3, TUESDAY)), table)
    table.settle()
    assert_table_rows(table, [(1, MONDAY)])
    assert table.days() == [MONDAY]


def test_replace_rows_rewrites_only_affected_files_and_keeps_loads_isolated(
    spark, any_outputs
):
    table = any_outputs.table("table")
    sinks.append_daily_snapshot(
        make_daily_df(spark, (1, MONDAY), (None, MONDAY)).coalesce(1), table, "a"
    )
    sinks.append_daily_snapshot(make_daily_df(spark, (2, MONDAY)), table, "b")
    unaffected_files = table.files([MONDAY], "b")
    assert (
        table.replace_rows(
            make_daily_df(spark, (7, MONDAY)), F.col("value") == 1, [MONDAY]
        )
        == 1
    )
    assert_table_rows(table, [(value, MONDAY) for value in (None, 2, 7)])
    assert table.files([MONDAY], "b") == unaffected_files
    sinks.append_daily_snapshot(make_daily_df(spark), table, "a")
    assert_table_rows(table, [(2, MONDAY), (7, MONDAY)])


@pytest.mark.parametrize(
    "definition",
    [
        "(note string, VALUE bigint, city string) USING parquet PARTITIONED BY (scrape_date date)",
        "(value bigint) USING orc PARTITIONED BY (scrape_date date, city string) LOCATION '{} a'",
    ],
)
def test_append_preserves_existing_table_schema_and_partitioning(
    spark, named_outputs, tmp_path, definition
):
    table = named_outputs.table("theirs")
    city = "Kota/D'pok 100%"
    spark.sql(f"CREATE TABLE {table} {definition.format(tmp_path / 'folder')}")
    layout = spark.table(table.name).schema, table.partitioning()
    existing_df = make_daily_df(spark, (1, MONDAY)).withColumn("city", F.lit(city))
    existing_df.to(layout[0]).write.insertInto(table.name)
    for rows in ([(2, MONDAY), (3, TUESDAY)], [(4, MONDAY), (5, MONDAY)]):
        sinks.append_daily_snapshot(
            make_daily_df(spark, *rows).withColumn("city", F.lit(city)), table, "a"
        )
    table.replace_rows(existing_df.limit(0), F.col("value") == 5, [MONDAY])
    assert_rows(spark.table(table.name).select("value", "city"), [(1, city), (4, city)])
    assert (
        spark.table(table.name).schema,
        named_outputs.table("theirs").partitioning(),
    ) == layout
    assert table.days() == [MONDAY]


@pytest.mark.parametrize(
    "statements",
    [
        ["TABLE {0} (value bigint, scrape_date date) USING parquet"],
        ["TABLE {0} (scrape_date date) USING parquet PARTITIONED BY (value bigint)"],
        [
            "TABLE {0} (value bigint) USING parquet PARTITIONED BY (scrape_date date, city string)"
        ],
        ["TABLE {0} (value int) USING parquet PARTITIONED BY (scrape_date date)"],
        ["TABLE {0} (other bigint) USING parquet PARTITIONED BY (scrape_date date)"],
        ["TABLE {0} (value bigint) USING csv PARTITIONED BY (scrape_date date)"],
        [
            "TABLE {0} (value bigint) USING parquet PARTITIONED BY (scrape_date date)"
            " CLUSTERED BY (value) INTO 2 BUCKETS"
        ],
        [
            "TABLE {0} (value bigint) USING parquet PARTITIONED BY (scrape_date date)",
            "TABLE {0} ADD PARTITION (scrape_date = '2024-01-01') LOCATION '{1}'",
        ],
        ["VIEW {0} AS SELECT 1L AS value, DATE'2024-01-01' AS scrape_date LIMIT 0"],
    ],
)
def test_append_rejects_incompatible_table(spark, named_outputs, tmp_path, statements):
    table = named_outputs.table("theirs")
    for command, statement in zip(("CREATE", "ALTER"), statements):
        spark.sql(f"{command} {statement.format(table, tmp_path / 'elsewhere')}")
    metadata_before = spark.sql(f"DESCRIBE EXTENDED {table}").collect()
    with pytest.raises(IncompatibleSchemaError):
        sinks.append_daily_snapshot(make_daily_df(spark, (1, MONDAY)), table)
    assert spark.sql(f"DESCRIBE EXTENDED {table}").collect() == metadata_before
    assert spark.table(table.name).isEmpty() and not list(tmp_path.rglob("*.parquet"))


def test_daily_append_rejects_unpartitioned_folder(spark, outputs):
    outputs.replace("table", make_daily_df(spark, (1, MONDAY)))
    with pytest.raises(IncompatibleSchemaError, match="scrape_date"):
        outputs.append("table", make_daily_df(spark, (2, MONDAY)))
    assert_table_rows(outputs.table("table"), [(1, MONDAY)])


def test_append_conforms_to_schema_of_externally_written_folder(spark, outputs):
    table = outputs.table("theirs")
    arrow_table = pa.table({"note": ["kept"], "VALUE": [1], "scrape_date": [MONDAY]})
    pq.write_to_dataset(arrow_table, table.path, ["scrape_date"])
    Path(table.path, "scrape_date=2024-02-01").mkdir()
    for value in (2, 3):
        narrow_df = make_df(spark, "scrape_date date, value int", [(TUESDAY, value)])
        sinks.append_daily_snapshot(narrow_df, table, "a")
    expected = [("kept", 1, MONDAY), (None, 3, TUESDAY)]
    assert_rows(read_with_duckdb(table, arrow_table.column_names), expected)
    schemas = map(pq.read_schema, get_table_path(table).rglob("*.parquet"))
    assert len({tuple(zip(schema.names, schema.types)) for schema in schemas}) == 1


@pytest.mark.parametrize(
    "columns", [["string(value) AS value"], ["value", "1 AS further"]]
)
@pytest.mark.parametrize("write", [sinks.append_daily_snapshot, sinks.append_table])
def test_append_to_folder_rejects_incompatible_schema(spark, outputs, write, columns):
    table = outputs.table("table")
    write(make_daily_df(spark, (1, MONDAY)), table)
    mtimes_before = get_file_mtimes(outputs.folder)
    with pytest.raises(IncompatibleSchemaError, match="has no column"):
        write(
            make_daily_df(spark, (2, TUESDAY)).selectExpr(*columns, "scrape_date"),
            table,
        )
    assert get_file_mtimes(outputs.folder) == mtimes_before


def test_append_with_unchanged_schema_reads_no_existing_data_files(spark, any_outputs):
    table = any_outputs.table("table")
    sinks.append_daily_snapshot(make_daily_df(spark, (1, MONDAY)), table)
    with unreadable(get_table_path(table).rglob("*.parquet")):
        sinks.append_daily_snapshot(make_daily_df(spark, (2, TUESDAY)), table)
    assert_table_rows(table, [(1, MONDAY), (2, TUESDAY)])


def test_replace_rejects_folder_with_delta_log(spark, outputs):
    Path(outputs.path("table"), "_delta_log").mkdir(parents=True)
    with pytest.raises(IncompatibleSchemaError, match="_delta_log"):
        outputs.replace("table", make_daily_df(spark, (1, MONDAY)))


def test_resume_does_not_read_log_files_of_other_runs(spark, any_outputs):
    def open_run_log(run_id: str):
        return Outputs(spark, any_outputs.folder, run_id=run_id).log

    open_run_log("monday").run_stage("first", lambda: 1)
    with unreadable(get_table_path(any_outputs.log.table).rglob("*.parquet")):
        open_run_log("monday, again").run_stage("second", lambda: 2)
        assert open_run_log("monday, again").finished(["first", "second"]) == {"second"}
        assert open_run_log("monday again").finished(["first", "second"]) == set()
    assert read_with_duckdb(any_outputs.log.table, RUN_LOG).num_rows == 4


def test_plain_partitioned_table_supports_append_and_partition_overwrite(
    spark, outputs
):
    df = make_daily_df(spark, (1, MONDAY), (2, TUESDAY))
    df.write.partitionBy("scrape_date").parquet(outputs.path("table"))
    outputs.append("table", make_daily_df(spark, (3, MONDAY), (4, TUESDAY)))
    sinks.replace_days(make_daily_df(spark, (5, TUESDAY)), outputs.path("table"))
    assert_table_rows(outputs.table("table"), [(1, MONDAY), (3, MONDAY), (5, TUESDAY)])


def test_read_days_prunes_other_partitions(spark, outputs):
    outputs.append("table", make_daily_df(spark, (1, MONDAY), (2, TUESDAY)))
    assert outputs.days("table") == [MONDAY, TUESDAY]
    tuesday_df = outputs.read_days("table", DAILY_SCHEMA, [TUESDAY, date.max])
    assert_rows(tuesday_df, [(2, TUESDAY)])
    assert [str(TUESDAY) in path for path in tuesday_df.inputFiles()] == [True]
    assert outputs.read_days("unwritten", DAILY_SCHEMA, [MONDAY]).isEmpty()


def test_replace_with_empty_df_truncates_table(spark, any_outputs):
    any_outputs.replace("table", make_daily_df(spark, (1, MONDAY)))
    assert any_outputs.publish("table", make_daily_df(spark)).isEmpty()


def test_replace_table_overwrites_schema_only_on_success(spark, any_outputs):
    table = any_outputs.table("table")
    sinks.replace_table(make_daily_df(spark, (1, MONDAY)), table)
    new_schema_df = table.read(DAILY_SCHEMA).selectExpr(
        "string(value + 1) AS value", "true AS is_new"
    )
    with until_broken():
        sinks.replace_table(new_schema_df, with_failing_writes(table))
    assert_table_rows(table, [(1, MONDAY)])

    assert sinks.replace_table(new_schema_df, table) == 1
    assert_rows(table.read(dict(new_schema_df.dtypes)), [("2", True)])
    assert spark.read.parquet(table.path).dtypes == new_schema_df.dtypes
    sinks.append_table(make_df(spark, "value string", [["3"]]), table)
    assert_rows(
        read_with_duckdb(table, new_schema_df.columns), [("2", True), ("3", None)]
    )


def test_replaced_table_stays_in_catalog_under_retired_name(spark, named_outputs):
    named_outputs.replace("report", make_daily_df(spark, (1, MONDAY)))
    named_outputs.replace("report", spark.range(1))
    database = named_outputs.folder.prefix.removesuffix(".")
    table_names = sorted(
        row.tableName for row in spark.sql(f"SHOW TABLES IN {database}").collect()
    )
    assert [name.rstrip("0123456789") for name in table_names] == [
        "report",
        "report_retired_",
    ]
    assert_rows(spark.table(f"{database}.{table_names[0]}"), [(0,)])
    assert_rows(spark.table(f"{database}.{table_names[1]}"), [(1, MONDAY)])


def test_replace_preserves_external_table_schema(spark, named_outputs, tmp_path):
    table = named_outputs.table("theirs")
    make_daily_df(spark, (1, MONDAY)).write.saveAsTable(
        table.name, path=str(tmp_path / "theirs")
    )
    with pytest.raises(IncompatibleSchemaError, match="no column id"):
        sinks.replace_table(spark.range(1), table)
    sinks.replace_table(spark.range(1).toDF("value"), table)
    assert_table_rows(table, [(0, None)])


def test_stale_statistics_do_not_trigger_broadcast_after_append(
    spark, named_outputs, set_conf, capsys
):
    def is_broadcast() -> bool:
        spark.range(10**6).join(spark.table(table.name), "id").explain()
        return "BroadcastHashJoin" in capsys.readouterr().out

    set_conf({"spark.sql.autoBroadcastJoinThreshold": "100k"})
    table = named_outputs.table("table")
    sinks.append_table(spark.range(1), table)
    spark.sql(f"ANALYZE TABLE {table} COMPUTE STATISTICS")
    assert is_broadcast()
    sinks.append_table(spark.range(100_000), table)
    assert not is_broadcast()


def test_write_rejects_blocks_path_traversal_in_load_id(outputs):
    with pytest.raises(ValueError, match="must consist of"):
        sinks.write_rejects([], outputs.path("rejects"), "listings", "../..")


def test_split_rejects_accounts_for_every_row(spark):
    df = make_daily_df(spark, (1, MONDAY), (0, None), (None, MONDAY), (2, None))
    valid_df, rejects_df = batches.split_rejects(
        df, {"zero": F.col("value") == 0, "undated": F.isnull("scrape_date")}
    )
    assert_rows(valid_df, [(1, MONDAY), (None, MONDAY)])
    assert_rows(rejects_df, [(0, None, "zero"), (2, None, "undated")])


def test_add_run_timestamp_sets_same_timestamp_on_all_rows(spark):
    assert_rows(
        batches.add_run_timestamp(spark.range(2), at(2, 0)),
        [(n, at(2, 0), TUESDAY) for n in (0, 1)],
    )


@pytest.fixture
def keyed(outputs):
    def get_max_value_per_day(df):
        return df.groupBy("scrape_date").agg(F.max("value").alias("value"))

    return KeyedTable(outputs.table("t"), DAILY_SCHEMA, get_max_value_per_day)


def test_merge_keeps_one_row_per_key_and_bounds_layer_count(spark, keyed):
    assert keyed.read().isEmpty()
    keyed.merge(make_daily_df(spark, (0, MONDAY), (0, TUESDAY)))
    for value in range(1, 8):
        keyed.merge(make_daily_df(spark, (value, TUESDAY)))
        assert_rows(keyed.read(), [(0, MONDAY), (value, TUESDAY)])
        assert len(keyed.layers()) <= 3
    keyed.compact()
    assert_table_rows(keyed.folder, [(0, MONDAY), (7, TUESDAY)])


def test_incremental_merges_do_not_read_or_rewrite_large_table(spark, keyed):
    def make_batch(num_keys: int, value: int):
        date_col = F.date_from_unix_date((F.col("id") * 7919 % 400_000).cast("int"))
        return spark.range(num_keys).select(
            F.lit(value).alias("value"), date_col.alias("scrape_date")
        )

    keyed.merge(make_batch(400_000, 0))
    output_root = str(get_table_path(keyed.folder).parent)
    initial_bytes = storage.file_bytes(spark, output_root)
    with unreadable(get_table_path(keyed.folder).rglob("*.parquet")):
        for value in range(1, 18):
            keyed.merge(make_batch(2000, value))
    assert storage.file_bytes(spark, output_root) < 1.5 * initial_bytes
    assert_rows(keyed.read().groupBy("value").count(), [(0, 398_000), (17, 2000)])


def test_merge_skips_replayed_version(spark, keyed):
    keyed.merge(make_daily_df(spark, (1, MONDAY)), version=4)
    mtimes_before = get_file_mtimes(keyed.folder.path)
    keyed.merge(make_daily_df(spark, (2, MONDAY)), version=4)
    assert get_file_mtimes(keyed.folder.path) == mtimes_before


def test_interrupted_merge_preserves_previous_state(spark, keyed):
    keyed.merge(make_daily_df(spark, (1, MONDAY)))
    failing_df = spark.range(8).select(
        F.expr("8 div (7 - id)").alias("value"), F.lit(MONDAY).alias("scrape_date")
    )
    with pytest.raises(PySparkException):
        keyed.merge(failing_df)
    # Simulate a partial staging file left behind by a killed job.
    staging_dir = (
        get_table_path(keyed.folder).parent / "_staging/t/work-killed/rows/layer=1"
    )
    staging_dir.mkdir(parents=True)
    (staging_dir / "part-0.parquet").write_text("half a file")
    assert_rows(keyed.read(), [(1, MONDAY)])

    keyed.merge(make_daily_df(spark, (2, TUESDAY)))
    assert_rows(keyed.read(), [(1, MONDAY), (2, TUESDAY)])


def test_temp_folders_are_unique_and_under_checkpoint_dir(spark):
    first_path, second_path = (
        storage.create_temp_folder(spark, "test") for _ in range(2)
    )
    assert first_path != second_path
    assert first_path.startswith(spark.sparkContext.getCheckpointDir())


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
