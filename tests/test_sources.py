"""Test readers, writers and the shared scratch directory."""

from types import SimpleNamespace

import pytest

from fivestack.session import scoped_settings
from fivestack.sources import archive, files, scratch
from fivestack.sources.archive import (
    read_range_blocks,
    scan_match_lines,
    write_range_blocks,
)
from fivestack.sources.key_value import read_key_value_text, write_key_value_text
from fivestack.sources.keyed_table import KeyedTable
from fivestack.sources.range_list import read_ranges
from tests import samples
from tests.compare import assert_same_rows, collect_tuples


def test_scan_reads_directory_file_or_glob_and_preserves_file_names(spark, tmp_path):
    rows = [("a+b 100% (é).gz", " {} "), ("a+b 100% (é).gz", ""), ("plain", "x\ry")]
    folder = samples.write_blocks(
        tmp_path, [samples.line(text, name) for name, text in rows]
    )
    assert_same_rows(scan_match_lines(spark, folder), rows)
    assert_same_rows(scan_match_lines(spark, f"{folder}/*.gz"), rows[:2])
    assert_same_rows(scan_match_lines(spark, f"{folder}/plain"), rows[2:])


def test_oversized_gzip_block_is_repartitioned_without_data_loss(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(archive, "MIN_OVERSIZED_BYTES", 100)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    rows = [("large.gz", str(i)) for i in range(5000)] + [("small.gz", "{}")]
    folder = samples.write_blocks(
        tmp_path, [samples.line(text, name) for name, text in rows]
    )
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        lines = collect_tuples(
            scan_match_lines(spark, folder).selectExpr("*", "spark_partition_id()")
        )
    assert_same_rows([line[:2] for line in lines], rows)
    assert (
        len({partition_id for name, _, partition_id in lines if name == "large.gz"}) > 1
    )


def test_range_blocks_round_trip_and_are_named_by_bounds(spark, tmp_path):
    rows = [(-5, 2**40, '\t{"é": 1} \r'), (0, 7, "{}"), (0, 7, "{}")]
    schema = "start_seq BIGINT, limit_seq BIGINT, line_text STRING"
    write_range_blocks(spark.createDataFrame(rows, schema), str(tmp_path))
    assert_same_rows(read_range_blocks(spark, str(tmp_path)), rows)
    expected_lines = [(f"matches_{start}-{limit}", text) for start, limit, text in rows]
    assert_same_rows(scan_match_lines(spark, str(tmp_path)), expected_lines)


def test_key_value_text_is_sorted_across_part_files(spark, tmp_path):
    df = (
        spark.range(-50, 1000)
        .repartition(4)
        .selectExpr("id", "concat('\"', id) AS text")
    )
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_key_value_text(df, "id", "text", str(tmp_path / "out"))
    part_files = sorted((tmp_path / "out").glob("part-*"))
    assert len(part_files) > 1
    lines = "".join(part_file.read_text() for part_file in part_files).splitlines()
    assert lines == [f'{key}\t"{key}' for key in range(-50, 1000)]
    actual = read_key_value_text(spark, str(tmp_path / "out"), "id BIGINT, text STRING")
    assert_same_rows(actual, df)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('{"ranges": []}', []),
        ('{"ranges": [\n[30, 40],\n[1, 2]]}\n', [(0, 30, 40), (1, 1, 2)]),
    ],
)
def test_read_ranges_preserves_order(spark, tmp_path, text, expected):
    (tmp_path / "ranges.json").write_text(text)
    assert collect_tuples(read_ranges(spark, str(tmp_path / "ranges.json"))) == expected


@pytest.mark.parametrize(
    "ranges",
    ["[[1, 2]", "null", "[[1]]", "[[1, null]]", '[["1", 2]]', "[null]", "[]} {"],
)
def test_read_ranges_rejects_malformed_file(spark, tmp_path, ranges):
    (tmp_path / "ranges.json").write_text(f'{{"ranges": {ranges}}}')
    with pytest.raises(ValueError, match="must hold"):
        read_ranges(spark, str(tmp_path / "ranges.json"))


def test_keyed_table_upserts_by_key_and_preserves_snapshots(spark, tmp_path):
    schema = "name STRING, id INT"
    table = KeyedTable(spark, str(tmp_path), schema, ["id"], max_parts=3)
    expected, snapshots = {}, [(table.read(), [])]
    for step, ids in enumerate([(1, 2), (2, 3), (3, 4), (1, 4), (), (5, 1)]):
        changes = {key: f"{key} in step {step}" if key != 3 else None for key in ids}
        table.upsert(
            spark.createDataFrame(list(zip(changes.values(), changes)), schema)
        )
        expected |= changes
        snapshots.append((table.read(), list(zip(expected.values(), expected))))
    assert table.version() == 6
    for snapshot, rows in snapshots:
        assert_same_rows(snapshot, rows)


def test_intermediate_tables_use_configured_shared_folder(spark, tmp_path):
    session = SimpleNamespace(
        conf={scratch.SHARED_FOLDER_SETTING: "hdfs://cluster/shared"},
        sparkContext=spark.sparkContext,
    )
    assert scratch.get_shared_folder(session) == "hdfs://cluster/shared"
    written = scratch.materialize(spark.range(3), "numbers")
    folder = scratch.get_shared_folder(spark).removeprefix("file://")
    assert written.count() == 3 and all(folder in path for path in written.inputFiles())


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_session_requires_shared_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_local_session_falls_back_to_local_folder():
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    folder = scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    assert folder.startswith("file:///")


def test_temporary_table_is_deleted_on_failure(spark):
    with pytest.raises(KeyError), scratch.materialized(spark.range(3), "numbers") as df:
        part_file = df.inputFiles()[0]
        assert files.exists(spark, part_file)
        raise KeyError
    assert not files.exists(spark, part_file)


def test_advance_deletes_previous_step_files(spark):
    steps = scratch.Steps("numbers")
    first = steps.advance(spark.range(3))
    part_file = first.inputFiles()[0]
    assert steps.advance(first.filter("id > 0")).count() == 2 and not files.exists(
        spark, part_file
    )


def test_keyed_table_compacts_small_parts_and_deletes_only_its_own_files(
    spark, tmp_path
):
    def open_table():
        schema = "id BIGINT, step INT"
        return KeyedTable(
            spark, str(tmp_path), schema, ["id"], max_parts=3, kept_versions=2
        )

    open_table().replace(
        spark.range(50_000, numPartitions=1).selectExpr("id", "0 AS step")
    )
    open_table().upsert(spark.sql("SELECT 1L AS id, 1 AS step"))
    preexisting_paths = set(tmp_path.glob("*/[!.]*"))
    table = open_table()
    largest_file = max(
        tmp_path.glob("data/*/*.parquet"), key=lambda path: path.stat().st_size
    )
    for step in range(2, 14):
        table.upsert(
            spark.sql(f"SELECT {step % 3}L AS id, {step} AS step"), "load" * (step == 2)
        )
    assert_same_rows(table.read().filter("step > 0"), [(0, 12), (1, 13), (2, 11)])
    assert (table.version(), table.has_applied("load"), table.read().count()) == (
        14,
        True,
        50_000,
    )
    assert largest_file.as_uri() in table.read().inputFiles()
    remaining_paths = set(tmp_path.glob("*/[!.]*"))
    new_path_dirs = [path.parent.name for path in remaining_paths - preexisting_paths]
    limit = table.max_parts + table.kept_versions
    assert preexisting_paths < remaining_paths
    assert (
        new_path_dirs.count("commits") <= limit + 1
        and new_path_dirs.count("data") <= 2 * limit
    )


def test_scan_reads_parquet_regardless_of_path_name(spark, tmp_path):
    samples.write_table(
        tmp_path / "lines" / "0.parquet", "match_lines", [samples.line("{}", "a")]
    )
    no_suffix_path = samples.write_table(
        tmp_path / "bare", "match_lines", [samples.line("{}", "b")]
    )
    assert collect_tuples(scan_match_lines(spark, str(tmp_path / "lines"))) == [
        ("a", "{}")
    ]
    assert collect_tuples(scan_match_lines(spark, no_suffix_path, "parquet")) == [
        ("b", "{}")
    ]
