"""Run state tracking for restartable refreshes and atomic snapshot publishing.

Run ``n`` writes its snapshots and progress markers to ``runs/<n>``. Readers use the latest run
with a ``published`` marker. The marker is a single file written after all four cubes complete, so
the four snapshots replace the previous run's atomically. A run also checkpoints the activity table
used by its funnel cubes, so a restart does not need to reread the logs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from lendfunnel.config import Campaign
from lendfunnel.sources.folders import Folder
from lendfunnel.sources.sinks import is_write_complete, replacing
from lendfunnel.sources.snapshots import (
    CUBE_LAYOUTS,
    UNIVERSE,
    MissingSnapshotError,
    read_snapshot,
    write_snapshot,
)

_STARTED = "started.json"
_PUBLISHED = "published.json"
_CLOSED = "closed.json"


class Run:
    """The state of one refresh run: its settings, completed cubes and snapshots."""

    def __init__(self, folder: Folder) -> None:
        self.folder = folder

    @classmethod
    def start(cls, output: Folder, source_dir: str, campaign: Campaign) -> Run:
        """Resume the latest run if it is open with the same settings, otherwise start a new one."""
        settings = {"source_dir": str(source_dir), "campaign": campaign.settings()}
        run_numbers = _list_run_numbers(output)
        if run_numbers:
            latest_folder = _run_folder(output, run_numbers[-1])
            is_open = latest_folder.has(_STARTED) and not latest_folder.has(_CLOSED)
            if is_open and latest_folder.read_record(_STARTED) == settings:
                return cls(latest_folder)
        folder = _run_folder(output, max(run_numbers, default=0) + 1)
        folder.add_record(_STARTED, settings)
        return cls(folder)

    @classmethod
    def published(cls, output: Folder) -> Run:
        """Return the latest published run."""
        for run_number in reversed(_list_run_numbers(output)):
            folder = _run_folder(output, run_number)
            if folder.has(_PUBLISHED):
                return cls(folder)
        raise MissingSnapshotError(f"no snapshots have been published in {output.path}")

    @property
    def campaign(self) -> Campaign:
        """The run's campaign settings, including its run date."""
        return Campaign.from_settings(self.folder.read_record(_STARTED)["campaign"])

    def unfinished(self) -> list[str]:
        """Return the names of the cubes that have no completion marker."""
        return [
            name
            for name in CUBE_LAYOUTS
            if not self.folder.has(_completion_marker_name(name))
        ]

    def keep_activity(self, activity_df: DataFrame) -> DataFrame:
        """Checkpoint the activity table to Parquet and read it back.

        If a completed cube was built from an existing checkpoint, that checkpoint is returned
        instead, so all funnel cubes in a run are based on the same log rows.
        """
        checkpoint_folder = self.folder / "activity"
        completed_funnel_cubes = CUBE_LAYOUTS.keys() - {UNIVERSE, *self.unfinished()}
        if not (completed_funnel_cubes and is_write_complete(checkpoint_folder)):
            replacing(activity_df).parquet(checkpoint_folder.path)
        return checkpoint_folder.spark.read.schema(activity_df.schema).parquet(
            checkpoint_folder.path
        )

    def store(self, name: str, cube_df: DataFrame) -> None:
        """Write a cube's snapshot, overwriting any partial output, and mark it complete."""
        write_snapshot(cube_df, self.folder, name)
        self.folder.add_record(
            _completion_marker_name(name),
            {"rows": read_snapshot(self.folder, name).count()},
        )

    def publish(self) -> None:
        """Make this run's snapshots visible to readers."""
        missing_cubes = self.unfinished()
        if missing_cubes:
            raise MissingSnapshotError(
                f"cannot publish without {', '.join(missing_cubes)}"
            )
        if not self.folder.has(_PUBLISHED):
            row_counts = {
                name: self.folder.read_record(_completion_marker_name(name))["rows"]
                for name in CUBE_LAYOUTS
            }
            self.folder.add_record(_PUBLISHED, row_counts)

    def close(self) -> None:
        """Mark the run as closed so it is not resumed."""
        self.folder.add_record(_CLOSED, {})

    def row_counts(self) -> dict[str, int]:
        """Return the row count of each published cube."""
        return self.folder.read_record(_PUBLISHED)

    def cubes(self) -> dict[str, DataFrame]:
        """Read the four cube snapshots, raising an error if any is missing."""
        return {name: read_snapshot(self.folder, name) for name in CUBE_LAYOUTS}


def _completion_marker_name(cube_name: str) -> str:
    return f"{cube_name}.finished.json"


def _list_run_numbers(output: Folder) -> list[int]:
    return sorted(int(name) for name in (output / "runs").names() if name.isdigit())


def _run_folder(output: Folder, run_number: int) -> Folder:
    return output / "runs" / f"{run_number:06d}"
