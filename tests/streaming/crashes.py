"""Failure injection for streaming checkpoint recovery tests."""

from pathlib import Path


def lose_last_commit(progress):
    """Delete the latest checkpoint commit to simulate a crash between a micro-batch's write and commit."""
    last_commit = max(
        Path(progress, "commits").glob("[0-9]*"), key=lambda path: int(path.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
