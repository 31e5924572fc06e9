"""Test streaming against batch results on synthetic data with late rows, duplicates and crashes."""

import random
from collections import Counter
from datetime import date, timedelta

import pytest
from odd_tables import make_export_row, save, make_stored_flag
from pyspark.errors import StreamingQueryException
from support import (
    assert_same_rows,
    column,
    get_physical_plan,
    records,
    parse_utc_timestamp,
)

from claimscope.claims.cleaning import clean_claims
from claimscope.detection.events import Lookups
from claimscope.detection.flags import (
    Assessor,
    open_flag_store,
    summarize_flags,
    migrate_flags,
    upsert_flags,
)
from claimscope.operators.joins import semi_join_on_key
from claimscope.sources.commit_log import CommitLog
from claimscope.streaming.cleaning import open_cleaned_table, start_cleaning_stream
from claimscope.streaming.feeds import backfill, read_feed
from claimscope.streaming.flagging import score_stream, write_flag_stream
from claimscope.streaming.volumes import (
    FacilityActivity,
    FacilityVolume,
    MemberFrequency,
)


@pytest.fixture
def deliver(spark, table, tmp_path, monkeypatch):
    """Run a stream over input batches, failing the second once before and once after a write."""
    input_dir = str(tmp_path / "inbox")
    original_append = CommitLog.append

    def fail_before_write(*_):
        raise OSError("stopped before the write")

    def fail_after_write(*args):
        original_append(*args)
        raise OSError("stopped after the write")

    def run_stream(table_name, batches, start_query):
        for batch_index, rows in enumerate(batches):
            table(table_name, rows).coalesce(2).write.mode("append").parquet(input_dir)
            for failing_append in (
                [fail_before_write, fail_after_write] if batch_index == 1 else []
            ):
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="stopped"
                ):
                    patch.setattr(CommitLog, "append", failing_append)
                    start_query(
                        read_feed(spark, input_dir, table_name)
                    ).awaitTermination()
            query = start_query(read_feed(spark, input_dir, table_name))
            query.awaitTermination()
        return query

    return run_stream


@pytest.fixture(scope="module")
def saves():
    """Return out-of-order save events, many of which correct a claim's facility, member or date."""
    rng = random.Random(7)
    days = [
        None,
        *(
            date(2025, 1, 1) + timedelta(offset)
            for offset in (0, 1, 29, 30, 89, 90, 200)
        ),
    ]
    return [
        save(
            save_id,
            rng.randrange(40),
            f"2025-0{rng.randint(6, 9)}-01",
            facility_id=rng.choice([1, 1, 2, None]),
            insuree_id=rng.choice([1, 1, 2, 3, None]),
            date_claimed=rng.choice(days),
            icd_id=rng.choice([1, None]),
        )
        for save_id in range(150)
    ]


def make_overlapping_batches(rows: list) -> list[list]:
    return [rows[:60], rows[50:110] + rows[100:110], rows[110:] + rows[:20]]


def test_cleaning_deduplicates_across_batches(spark, table, deliver, tmp_path):
    batches = [
        [
            make_export_row(3),
            make_export_row(1, invoice_amount="1,000"),
            make_export_row(2, claim_date="junk"),
        ],
        [
            make_export_row(4),
            make_export_row(6, claim_no="C2"),
            make_export_row(5, claim_no="C2"),
            make_export_row(5, claim_no="C2"),
        ],
        [
            make_export_row(5, claim_no="C2"),
            make_export_row(7, claim_date=None),
            make_export_row(8, notes="new"),
        ],
    ]
    output_dir = tmp_path / "cleaned"
    deliver(
        "raw_claims", batches, lambda feed: start_cleaning_stream(feed, str(output_dir))
    )

    streamed_df = open_cleaned_table(spark, str(output_dir)).read()
    assert [row["row_id"] for row in records(streamed_df, "row_id")] == [1, 2, 5, 8]
    assert_same_rows(
        streamed_df.toArrow(),
        clean_claims(table("raw_claims", sum(batches, []))).toArrow(),
    )
    stored_bytes = b"".join(
        file.read_bytes() for file in output_dir.rglob("*") if file.is_file()
    )
    assert b"Invented" not in stored_bytes and b"M001" not in stored_bytes


def test_stream_fails_when_checkpoint_is_lost_after_one_batch(spark, table, tmp_path):
    input_dir = str(tmp_path / "inbox")
    volume = FacilityVolume(spark, str(tmp_path / "volume"))
    fields = {"facility_id": 1, "date_claimed": date(2025, 7, 1)}
    table("claim_saves", [save(1, 1, "2025-08-01", **fields)]).write.parquet(input_dir)
    volume.start(read_feed(spark, input_dir, "claim_saves")).awaitTermination()

    table("claim_saves", [save(2, 2, "2025-08-01", **fields)]).write.mode(
        "append"
    ).parquet(input_dir)
    volume.path = str(tmp_path / "no-checkpoint-here")
    with pytest.raises(StreamingQueryException, match="lost its checkpoint"):
        volume.start(read_feed(spark, input_dir, "claim_saves")).awaitTermination()


def test_rows_scanned_stay_bounded_when_history_grows_tenfold(
    spark, table, tmp_path, setting
):
    def count_scanned_rows(num_rows: int) -> int:
        log = CommitLog(
            spark, str(tmp_path / str(num_rows)), "id bigint", key="id", clustered=True
        )
        log.replace(spark.range(num_rows).selectExpr(f"id * 7919 % {num_rows} AS id"))
        keys_df = table("id bigint", [(5,), (num_rows // 2,), (num_rows - 1,), (None,)])
        matched_df = log.read(lambda df: semi_join_on_key(df, keys_df, "id"))
        assert len(matched_df.collect()) == 3
        scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    setting("spark.sql.adaptive.enabled", "false")
    assert (
        0 < count_scanned_rows(4_000_000) <= 1.5 * count_scanned_rows(400_000) < 100_000
    )


def test_streamed_flags_match_single_batch_upsert(
    spark, table, deliver, saves, tmp_path
):
    assessor = Assessor(Lookups(table("icd_codes", [(1, "Z51.9", None)])))
    existing_df = table(
        "fraud_flags",
        [make_stored_flag(claim_id, "Old rule") for claim_id in range(30, 50)],
    )
    store = open_flag_store(spark, str(tmp_path / "flags"), existing_df)
    deliver(
        "claim_saves",
        make_overlapping_batches(saves),
        lambda feed: write_flag_stream(feed, assessor, store),
    )

    batch_df = upsert_flags(
        migrate_flags(existing_df), assessor.assess(table("claim_saves", saves))
    )
    assert_same_rows(
        summarize_flags(store.read()).toArrow(), summarize_flags(batch_df).toArrow()
    )

    scored_stream = score_stream(
        read_feed(spark, str(tmp_path / "inbox"), "claim_saves", max_files=4), assessor
    )
    writer = scored_stream.writeStream.trigger(availableNow=True).option(
        "checkpointLocation", str(tmp_path / "c")
    )
    writer.start(str(tmp_path / "scored")).awaitTermination()
    scored_df = spark.read.parquet(str(tmp_path / "scored"))
    assert scored_df.select("save_id").distinct().count() == len(saves)


def test_facility_volume_matches_reference_counts(spark, deliver, saves, tmp_path):
    volume = FacilityVolume(spark, str(tmp_path / "volume"))
    deliver("claim_saves", make_overlapping_batches(saves), volume.start)

    distinct_keys = {
        (row["facility_id"], row["date_claimed"], row["claim_id"]) for row in saves
    }
    daily_counts = Counter(
        (facility, day) for facility, day, _ in distinct_keys if facility and day
    )
    assert set(volume.read().collect()) == {
        (
            facility,
            day,
            count,
            sum(daily_counts[facility, day - timedelta(lag)] for lag in range(30)),
        )
        for (facility, day), count in daily_counts.items()
    }


def test_running_stream_updates_later_rolling_counts_for_late_claim(
    spark, table, tmp_path
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    volume = FacilityVolume(spark, str(tmp_path / "volume"))
    query = volume.start(
        read_feed(spark, str(input_dir), "claim_saves"), every="100 milliseconds"
    )
    try:
        for claim_id, day, expected_counts in [
            (1, 20, [1]),
            (1, 20, [1]),
            (2, 10, [1, 2]),
        ]:
            fields = {"facility_id": 1, "date_claimed": date(2025, 7, day)}
            batch_df = table(
                "claim_saves", [save(claim_id, claim_id, "2025-08-01", **fields)]
            )
            batch_df.write.mode("append").parquet(str(input_dir))
            query.processAllAvailable()
            assert (
                column(volume.read(), "claims_30d", "date_claimed") == expected_counts
            )
    finally:
        query.stop()


@pytest.mark.parametrize("limit", [0, 10**9])
def test_member_frequency_reflects_claim_corrections(
    spark, deliver, saves, tmp_path, broadcast_limit, limit
):
    broadcast_limit(limit)
    frequency = MemberFrequency(spark, str(tmp_path / "frequency"))
    deliver("claim_saves", make_overlapping_batches(saves), frequency.start)

    sorted_saves = sorted(saves, key=lambda row: (row["saved_at"], row["save_id"]))
    latest_by_claim = {
        row["claim_id"]: (row["insuree_id"], row["date_claimed"])
        for row in sorted_saves
    }
    daily_counts = Counter(latest_by_claim.values())

    def count_claims_90d(member, day):
        if member is None or day is None:
            return None
        return sum(daily_counts[member, day - timedelta(lag)] for lag in range(90))

    assert set(frequency.read().collect()) == {
        (claim, *member_day, count_claims_90d(*member_day))
        for claim, member_day in latest_by_claim.items()
    }


def test_facility_activity_deduplicates_saves_and_evicts_expired_windows(
    spark, deliver, tmp_path
):
    first_save = save(1, 1, "2025-07-10 00:00", facility_id=1)
    near_watermark_save = save(2, 1, "2025-07-08 00:00:01", facility_id=1)
    latest_save = save(3, 2, "2025-09-01 12:00", facility_id=1)
    batches = [
        [first_save, first_save, save(9, 9, "2025-07-10")],
        [first_save, near_watermark_save],
        [latest_save],
    ]
    activity = FacilityActivity(spark, str(tmp_path / "activity"))
    query = deliver("claim_saves", batches, activity.start)

    expected_counts = Counter(
        parse_utc_timestamp(day) - timedelta(lag)
        for day in ("2025-07-10", "2025-07-08", "2025-09-01")
        for lag in range(7)
    )
    actual_rows = records(activity.read())
    assert {
        row["window_start"]: row["save_count"] for row in actual_rows
    } == expected_counts
    assert {row["window_end"] - row["window_start"] for row in actual_rows} == {
        timedelta(7)
    }
    assert (
        max(operator.numRowsTotal for operator in query.lastProgress.stateOperators)
        == 7
    )


def test_backfill_cleans_all_batches_without_round_robin_shuffle_or_sort_aggregate(
    spark, table, tmp_path, monkeypatch
):
    rows = [make_export_row(row_id, claim_no=f"C{row_id % 20}") for row_id in range(60)]
    raw_df = table("raw_claims", rows * 2)
    output_dir = str(tmp_path / "cleaned")
    plans = []
    original_write = type(raw_df).write.fget

    def spy_write(df):
        plans.append(get_physical_plan(df))
        return original_write(df)

    monkeypatch.setattr(type(raw_df), "write", property(spy_write))
    backfill(raw_df, "row_id", lambda feed: start_cleaning_stream(feed, output_dir))
    assert plans and not any(
        "RoundRobin" in plan or "SortAggregate" in plan for plan in plans
    )
    assert_same_rows(
        open_cleaned_table(spark, output_dir).read().toArrow(),
        clean_claims(raw_df).toArrow(),
    )


def test_cleaning_scans_and_shuffles_each_batch_once(
    spark, table, tmp_path, monkeypatch
):
    input_dir = str(tmp_path / "inbox")
    output_dir = str(tmp_path / "cleaned")
    plans = []
    rows = [make_export_row(row_id, claim_no=f"C{row_id % 20}") for row_id in range(60)]
    table("raw_claims", rows).write.parquet(input_dir)
    original_append = CommitLog.append

    def spy_append(log, cleaned_df, batch):
        plans.append(get_physical_plan(cleaned_df))
        original_append(log, cleaned_df, batch)

    monkeypatch.setattr(CommitLog, "append", spy_append)
    query = start_cleaning_stream(read_feed(spark, input_dir, "raw_claims"), output_dir)
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == len(rows)
    assert plans and not any("Exchange" in plan for plan in plans)
    assert column(
        open_cleaned_table(spark, output_dir).read(), "row_id", "row_id"
    ) == list(range(20))


def test_cleaning_deduplicates_blank_repeated_and_null_id_rows(spark, table, tmp_path):
    input_dir = str(tmp_path / "inbox")
    output_dir = str(tmp_path / "cleaned")
    minimal_fields = {
        "prod_currency": "KES",
        "inv_currency": "KES",
        "benefit_code": "B1",
    }
    batches = [
        [
            {"row_id": 1},
            {"row_id": 3, **minimal_fields},
            {"row_id": 2, "notes": "", **minimal_fields},
        ],
        [],
        [
            make_export_row(None),
            make_export_row(4, claim_no=None),
            {"row_id": 5, **minimal_fields},
        ]
        * 2,
    ]
    for rows in batches:
        table("raw_claims", rows).write.mode("append").parquet(input_dir)
        start_cleaning_stream(
            read_feed(spark, input_dir, "raw_claims"), output_dir
        ).awaitTermination()

    streamed_df = open_cleaned_table(spark, output_dir).read()
    assert Counter(column(streamed_df, "row_id")) == {None: 1, 2: 1, 4: 1}
    assert_same_rows(
        streamed_df.toArrow(),
        clean_claims(table("raw_claims", sum(batches, []))).toArrow(),
    )
