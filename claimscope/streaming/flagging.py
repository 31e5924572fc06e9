"""Streaming risk assessment of claim save events."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from claimscope.detection.flags import Assessor, summarize_flags
from claimscope.sources.commit_log import Batch, CommitLog
from claimscope.streaming.feeds import start_stream


def score_stream(saves_df: DataFrame, assessor: Assessor) -> DataFrame:
    """Return a stateless stream of each save event's rules, score and risk level, for any sink."""
    return summarize_flags(assessor.assess(saves_df))


def write_flag_stream(
    saves_df: DataFrame, assessor: Assessor, store: CommitLog, every: str | None = None
) -> StreamingQuery:
    """Start a query that updates the flag store from a stream of save events.

    Each micro-batch appends one update per affected claim without reading the store, whose merge
    function never overwrites a newer save with an older one. The query is therefore stateless,
    idempotent on replay, and accepts arbitrarily late events.
    """

    def write_batch(batch_df: DataFrame, _: Batch) -> None:
        store.append(assessor.assess_latest(batch_df))

    return start_stream(saves_df, write_batch, f"{store.path}/_checkpoint", every)
