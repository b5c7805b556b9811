"""Detect what is new in each micro-batch using only a streaming aggregation.

Unlike streaming deduplication or a stream-stream join, an aggregation combines rows before the
shuffle, so a hot seller key sends only one row per task to the state store.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from lendfunnel.operators.grouping import summarize

# In a streaming query this is the micro-batch start time. Spark logs it with the batch's offsets,
# so it is stable on replay. It is only compared for equality because clocks are not monotonic.
_BATCH_TIMESTAMP_EXPR = "current_timestamp()"


def track_seen_flags(
    stream_df: DataFrame,
    keys: Sequence[str],
    conditions: Mapping[str, str],
    **aggregates: str,
) -> DataFrame:
    """Flag which of the named ``conditions`` have been met for each key in a micro-batch.

    ``has_<name>`` is true if any row so far met the condition, and ``had_<name>`` if a row in an
    earlier batch did. ``aggregates`` are additional running aggregates. The result must be written
    in update mode.
    """
    timestamp_aggs, flag_exprs = {}, []
    for name, condition in conditions.items():
        timestamp_aggs[f"first_{name}"] = f"min(IF({condition}, batch_start, NULL))"
        timestamp_aggs[f"last_{name}"] = f"max(IF({condition}, batch_start, NULL))"
        in_other_batch = f"first_{name} != {_BATCH_TIMESTAMP_EXPR} OR last_{name} != {_BATCH_TIMESTAMP_EXPR}"
        flag_exprs.append(f"first_{name} IS NOT NULL AS has_{name}")
        flag_exprs.append(f"coalesce({in_other_batch}, false) AS had_{name}")
    timestamped_df = stream_df.selectExpr(
        "*", f"{_BATCH_TIMESTAMP_EXPR} AS batch_start"
    )
    return summarize(timestamped_df, keys, **timestamp_aggs, **aggregates).selectExpr(
        *keys, *flag_exprs, *aggregates
    )
