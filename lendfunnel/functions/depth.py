"""Application funnel depth, encoded as a single rank that can be aggregated with ``max``.

The deepest visit has the highest step. A null step ranks lowest, and ties go to the
lexicographically smallest path. Packing step and path into a bigint allows a hash aggregate,
whereas comparing structs would sort the entire log.
"""

from __future__ import annotations

from lendfunnel.config import Campaign
from lendfunnel.functions.expressions import array_literal

# Makes every 32-bit step positive, reserving zero for a null step.
_STEP_OFFSET = 2**31 + 1


def depth_rank(step: str, path: str, campaign: Campaign) -> str:
    """Encode a visit's step and path as a rank. The path must be a campaign page or null."""
    paths, ranks_per_step = _ranked_paths(campaign)
    return (
        f"coalesce({step} + {_STEP_OFFSET}L, 0L) * {ranks_per_step}"
        f" + coalesce(array_position({paths}, {path}), 0L)"
    )


def decode_depth_rank(rank: str, campaign: Campaign) -> list[str]:
    """Decode a rank into ``step`` and ``path`` column expressions."""
    paths, ranks_per_step = _ranked_paths(campaign)
    return [
        f"CAST(nullif({rank} DIV {ranks_per_step}, 0L) - {_STEP_OFFSET}L AS INT) AS step",
        f"CAST(get({paths}, CAST({rank} % {ranks_per_step} AS INT) - 1) AS STRING) AS path",
    ]


def _ranked_paths(campaign: Campaign) -> tuple[str, int]:
    """Return the paths in ascending rank order and the ranks per step (one extra for null)."""
    paths = {path for pages in campaign.application_paths.values() for path in pages}
    return array_literal(sorted(paths, reverse=True)), len(paths) + 1
