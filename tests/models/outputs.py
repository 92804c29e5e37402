"""Helpers for locating model artifacts saved by queries."""

from pathlib import Path

from cairnwatch.sources.workspace import get_checkpoint_folder


def get_latest_model_dir(spark):
    """Return the most recently modified model directory."""
    model_dirs = Path(get_checkpoint_folder(spark)).glob("models-*")
    return str(max(model_dirs, key=lambda path: path.stat().st_mtime_ns))
