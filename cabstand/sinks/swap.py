"""A rename-based commit protocol for staged directories that can be resumed after a restart.

Replaced data is archived in ``_superseded`` until the storage's lifecycle policy expires it.
"""

from collections.abc import Iterable
from datetime import UTC, datetime

from cabstand.storage import STAGING, Storage

SUPERSEDED = "_superseded"


def commit_staged(
    storage: Storage,
    root: str,
    staging_dir: str,
    staged: str,
    replaced: Iterable[str] = (),
    change: str | None = None,
) -> None:
    """Archive the ``replaced`` entries of ``root``, then move in the contents of ``staging_dir/staged``.

    Staged files are merged into directories that still exist in ``root``. ``change``, if given, is marked as applied.
    """
    intent = {
        "staged": staged,
        "replaced": sorted(set(replaced).intersection(storage.names(root))),
        "archive": f"{SUPERSEDED}/{datetime.now(UTC):%Y-%m-%d}/{staging_dir.rpartition('/')[2]}",
        "change": change,
    }
    storage.write_json(f"{staging_dir}/intent.json", intent)
    _finish(storage, root, staging_dir, intent)


def recover_interrupted_commits(storage: Storage, root: str) -> None:
    """Complete any commit that a previous run fully staged but did not finish."""
    for name in storage.names(f"{root}/{STAGING}"):
        staging_dir = f"{root}/{STAGING}/{name}"
        if intent := storage.find_json(f"{staging_dir}/intent.json"):
            _finish(storage, root, staging_dir, intent)


def has_applied(storage: Storage, root: str, change: str) -> bool:
    """Recover interrupted commits, then return whether ``change`` has been committed."""
    recover_interrupted_commits(storage, root)
    return storage.exists(f"{root}/_applied/{change}")


def _finish(storage: Storage, root: str, staging_dir: str, intent: dict) -> None:
    if intent["replaced"] and not storage.exists(f"{staging_dir}/retired"):
        to_archive = set(intent["replaced"]).intersection(storage.names(root))
        storage.move_all(
            {
                f"{root}/{name}": f"{root}/{intent['archive']}/{name}"
                for name in sorted(to_archive)
            }
        )
        storage.write_bytes(f"{staging_dir}/retired", b"")

    src_dir = f"{staging_dir}/{intent['staged']}"
    existing = set(storage.names(root))
    moves = {}
    for name in storage.names(src_dir):
        if not name.startswith(("_", ".")):
            entries = (
                [f"{name}/{file}" for file in storage.names(f"{src_dir}/{name}")]
                if name in existing
                else [name]
            )
            moves |= {f"{src_dir}/{entry}": f"{root}/{entry}" for entry in entries}
    storage.move_all(moves)
    if intent["change"]:
        storage.write_bytes(f"{root}/_applied/{intent['change']}", b"")
    storage.write_json(f"{staging_dir}/intent.json", None)
