"""Tests for CSV and Parquet I/O, scratch storage and commit logs. All data is synthetic."""

import csv
import io
import random
import sys
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error
from support import column, records, parse_utc_timestamp

from claimscope.session import temporary_defaults
from claimscope.shipping import ship_package
from claimscope.sources import commit_log, csv_records, scratch
from claimscope.sources.commit_log import Batch, CommitLog, latest_commit_wins
from claimscope.sources.tables import normalize_names, read_claims, write_claims


def test_csv_is_read_as_strings_with_na_markers_as_null(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_bytes(
        '\ufeff CLAIM NO ,Notes,FILED\r\n007,"a ""b""\nc",2025-01-10\r\nN/A, x ,junk\r\n'.encode()
    )
    assert records(
        read_claims(spark, str(path), types={"filed": "timestamp"}), "row_id"
    ) == [
        {
            "row_id": 1,
            "claim_no": "007",
            "notes": 'a "b"\nc',
            "filed": parse_utc_timestamp("2025-01-10"),
        },
        {"row_id": 2, "claim_no": None, "notes": " x ", "filed": None},
    ]
    assert read_claims(spark, str(path), columns=["notes"]).count() == 2
    with pytest.raises(ValueError, match="missing required columns: payee"):
        read_claims(spark, str(path), columns=["payee"])


def test_large_csv_files_keep_row_order_and_require_matching_headers(
    spark, tmp_path, setting
):
    setting("spark.sql.files.maxPartitionBytes", "500")
    (tmp_path / "a.txt").write_text(
        "CLAIM NO,NOTES\n" + "".join(f'{n},"x\ny"\n' for n in range(200))
    )
    assert column(read_claims(spark, str(tmp_path)), "claim_no", "row_id") == list(
        map(str, range(200))
    )
    (tmp_path / "b.txt").write_text("NOTES,CLAIM NO\n")
    with pytest.raises(ValueError, match="different headers"):
        read_claims(spark, str(tmp_path))
    with pytest.raises(ValueError, match="no data at"):
        read_claims(spark, str(tmp_path / "absent"))


@pytest.mark.parametrize("split", [1, 8])
@pytest.mark.parametrize(
    ("content", "expected"),
    [
        ('a,b\n1,x\n2,"y\nz"\n3\n', [(1, "1", "x"), (2, "2", "y\nz"), (3, "3", None)]),
        ('\r\na,b\r\n1,"y\r\nz"\r\n\r\n2,x', [(1, "1", "y\r\nz"), (2, "2", "x")]),
        ('a,b\n1,"open\n2,x\n3,y\n', "invalid quoting .* line 1 after"),
        ('a,b\n0,x\n5" pipe,"y\nz"\n', [(1, "0", "x"), (2, '5" pipe', "y\nz")]),
        ('a,b\n0,x\n"5" pipe,y\n', "invalid quoting .* line 2 after"),
        ("a,b\n1,2,3\n", "too many fields"),
        ("a,b\r1,x\r2,y\r", "bare carriage return"),
    ],
)
def test_csv_gives_same_rows_or_error_regardless_of_partitioning(
    spark, tmp_path, setting, split, content, expected
):
    setting("spark.sql.files.openCostInBytes", 0)
    setting("spark.sql.files.minPartitionNum", split)
    (tmp_path / "export.csv").write_bytes(content.encode())
    if isinstance(expected, str):
        with pytest.raises(ValueError, match=expected):
            read_claims(spark, str(tmp_path))
    else:
        assert sorted(read_claims(spark, str(tmp_path)).collect()) == expected


def test_unescaped_quote_handling_matches_csv_module(spark, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", "2000")
    fields = [
        "x",
        '5" pipe',
        'a""b',
        '"a""b"',
        '",a"',
        '"a,"',
        '"y\nz"',
        '"\n,"',
        '",\n""\n"',
    ]
    rng = random.Random(3)
    body = "".join(",".join(rng.choices(fields, k=2)) + "\n" for _ in range(1500))
    (tmp_path / "export.csv").write_text("a,b\n" + body)
    expected = [
        (row_id, *row) for row_id, row in enumerate(csv.reader(io.StringIO(body)), 1)
    ]
    assert sorted(read_claims(spark, str(tmp_path)).collect()) == expected


def test_accepts_integers_formatted_as_doubles(spark, tmp_path):
    (tmp_path / "counts.csv").write_text("n,other\n12.0,x\n,x\n")
    actual = column(
        read_claims(spark, str(tmp_path), types={"n": "bigint"}), "n", "row_id"
    )
    assert actual == [12, None]


@pytest.mark.parametrize(
    ("file_format", "split"), [("parquet", "128MB"), ("csv", "128MB"), ("csv", "4k")]
)
def test_write_read_round_trip_is_lossless(
    spark, table, tmp_path, setting, file_format, split
):
    setting("spark.sql.files.maxPartitionBytes", split)
    rng = random.Random(5)
    tokens = [
        "a",
        " ",
        "\t",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\r\n",
        "#",
        "\0",
        "\ufeff",
        "\U0001f3e5",
    ]
    strings = ["".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in range(4_000)]
    data = [
        (first, row_id, last)
        for row_id, (first, last) in enumerate(zip(strings, [None, *strings]))
    ]
    df = table("first string, row_id bigint, last string", data)

    write_claims(df.limit(3), str(tmp_path / "out"), file_format)
    written_df = write_claims(df, str(tmp_path / "out"), file_format)
    assert records(written_df, "row_id") == records(df, "row_id")
    assert records(read_claims(spark, str(tmp_path / "out")), "row_id") == records(
        df, "row_id"
    )


def test_rejects_duplicate_normalized_column_names(table):
    with pytest.raises(ValueError, match="claim_no"):
        normalize_names(table("`CLAIM NO` string, ` claim no` string", []))


def test_write_overwrites_only_previous_output(spark, tmp_path):
    (tmp_path / "export.csv").write_text("a\n1\n")
    for path in (tmp_path, tmp_path / "export.csv"):
        with pytest.raises(ValueError, match="not earlier output"):
            write_claims(spark.range(1), str(path))
    assert (tmp_path / "export.csv").read_text() == "a\n1\n"


def test_write_does_not_overwrite_its_input(spark, tmp_path):
    written_df = write_claims(spark.range(3), str(tmp_path))
    with pytest.raises(ValueError, match="also an input"):
        write_claims(written_df.filter("id > 0"), str(tmp_path))
    assert written_df.count() == 3


def test_temporary_defaults_do_not_override_explicit_config(spark):
    defaults = {"spark.sql.shuffle.partitions": "999", "spark.claimscope.example": "on"}
    with temporary_defaults(spark, defaults):
        assert [spark.conf.get(key) for key in defaults] == ["8", "on"]
    assert [spark.conf.get(key, None) for key in defaults] == ["8", None]


def test_scratch_tables_stay_in_checkpoint_dir_until_scope_exit(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        scoped_file = Path(
            scratch.materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert (
            scoped_file.is_relative_to(spark.conf.get(scratch.CHECKPOINT_DIR))
            and scoped_file.exists()
        )
    assert not scoped_file.exists()
    assert outer_df.count() == 3


def test_workspace_cleans_up_all_but_retained_results(spark):
    with scratch.workspace(spark) as retain:
        intermediate_df = scratch.materialize(spark.range(3))
        retained_df = retain(intermediate_df.groupBy("id").count(), "counts")
    assert not Path(intermediate_df.inputFiles()[0].removeprefix("file://")).exists()
    assert (
        retained_df.count() == 3
        and spark.conf.get(scratch.SHUFFLE_CLEANUP, None) is None
    )


def test_package_is_shipped_to_executors_once(spark):
    def list_archives(_):
        names = [Path(entry).name for entry in sys.path if entry.endswith(".zip")]
        yield pa.record_batch({"name": names})

    ship_package(spark)
    ship_package(spark)
    names = column(
        spark.range(1, numPartitions=1).mapInArrow(list_archives, "name string"), "name"
    )
    assert sum(name.startswith("claimscope-") for name in names) == 1


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.fixture
def log(spark, tmp_path):
    path = str(tmp_path / "log")
    merge_fn = latest_commit_wins("key")
    return CommitLog(spark, path, "key int, x int", merge_fn, key="key", merge_after=3)


def test_commit_log_upserts_compacts_and_skips_replayed_batches(table, log):
    assert log.is_new() and log.read().isEmpty()
    for batch_id in range(5):
        log.append(
            table(log.schema, [(0, batch_id), (batch_id + 1, 1)]),
            Batch(batch_id, "first"),
        )
    log.append(table(log.schema, [(0, 99)]), Batch(4, "first"))
    for invalid_batch in (Batch(2, "first"), Batch(4, "second"), Batch(5, "second")):
        with pytest.raises(ValueError, match="lost its checkpoint"):
            log.append(table(log.schema, [(0, 99)]), invalid_batch)
    assert dict(log.read().collect()) == {0: 4, 1: 1, 2: 1, 3: 1, 4: 1, 5: 1}
    assert len(log.superseded()) == 3

    log.merge(table(log.schema, [(0, -1), (9, 9)]))
    assert dict(log.read(lambda df: df.filter("key IN (0, 5, 9)")).collect()) == {
        0: -1,
        5: 1,
        9: 9,
    }


@pytest.mark.parametrize("folds", [True, False])
def test_small_commits_are_compacted_without_rewriting_snapshot(
    spark, table, log, monkeypatch, folds
):
    monkeypatch.setattr(commit_log, "COMMITS_PER_PAGE", 4)
    log.fold = log.fold if folds else None
    data = [(key, -1) for key in range(10)]
    log.replace(table(log.schema, data))
    (snapshot,) = commit_log.committed_folders(spark, log.path)
    for i in range(13):
        data.append((i % 5, i))
        log.append(table(log.schema, data[-1:]))

    active_folders = commit_log.committed_folders(spark, log.path)
    assert len(active_folders) == 4 and active_folders[-1] == snapshot
    assert sorted(log.read().collect()) == sorted(dict(data).items() if folds else data)


def test_failed_write_leaves_table_unchanged(table, log):
    log.replace(table(log.schema, [(1, 1)]))
    with pytest.raises(PySparkException):
        log.replace(
            log.read().withColumn("x", raise_error("executor lost").cast("int"))
        )
    # Simulate a job that wrote all its data files but stopped before writing the _SUCCESS marker.
    uncommitted_writer = table(log.schema, [(1, 2)]).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    uncommitted_writer.parquet(f"{log.path}/000000000007_snapshot_-1_stopped")
    assert dict(log.read().collect()) == {1: 1}

    log.append(table(log.schema, [(1, 3)]))
    assert dict(log.read().collect()) == {1: 3}


def test_only_multiline_records_are_shuffled_for_reassembly(spark, tmp_path):
    rng = random.Random(1)
    lines = [
        f'{n},"x\ny\nz"' if n % 50 == 0 else rng.randbytes(99).hex()
        for n in range(9000)
    ]
    (tmp_path / "export.csv").write_text("\n".join(lines))
    joined_row_counts = []
    original_join_spans = csv_records._join_spans

    def join_spans_spy(df, spans):
        joined_row_counts.append(df.count())
        return original_join_spans(df, spans)

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(csv_records, "_join_spans", join_spans_spy)
        records_df = csv_records.read_csv_records(spark, str(tmp_path))
    assert column(records_df, "line_text", "line_id") == lines
    assert joined_row_counts == [3 * 180]
