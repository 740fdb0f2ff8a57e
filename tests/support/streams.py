"""Helpers for simulating streaming query restarts and crashes."""

from pathlib import Path

from editwake.streaming.runs import StreamRun


def uncommit_last_batch(run: StreamRun) -> None:
    """Delete a test checkpoint's last commit to simulate a crash between batch write and commit."""
    commits_dir = Path(run.progress) / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
