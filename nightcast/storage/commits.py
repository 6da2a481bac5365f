"""Atomic commits on non-transactional storage.

Each write goes to a new numbered folder, ``00000007_append_<load>``, and is committed only once that folder
contains a marker file. A failed job leaves an uncommitted folder that readers ignore. Nothing is renamed or
overwritten, so this is as safe on an object store as on a file system. A table or model supports only one
writer at a time.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from nightcast.storage.files import Folder

_COMMIT_MARKER = "_COMMITTED"
_ATTEMPT_GLOB = "[0-9]" * 8 + "_*_*"


def iter_commits(home: Folder, load: str | None = None) -> Iterator[Folder]:
    """Yield the commits under ``home``, newest first, optionally for one load. Finding the first takes one listing."""
    for name in reversed(home.find(_ATTEMPT_GLOB)):
        if load in (None, parse_load_id(name)) and home.child(name).contains(
            _COMMIT_MARKER
        ):
            yield home.child(name)


def parse_load_id(commit_name: str) -> str:
    """Extract the load ID from a commit folder name."""
    return commit_name.split("_", 2)[2]


def next_commit_number(home: Folder) -> int:
    """Return the sequence number for the next commit under ``home``."""
    return (
        max((int(name.split("_")[0]) for name in home.find(_ATTEMPT_GLOB)), default=0)
        + 1
    )


@contextmanager
def new_commit(home: Folder, action: str, load: str = "") -> Iterator[Folder]:
    """Yield the folder for the next write, and mark it committed if the block exits without an error."""
    if not re.fullmatch(r"[\w.-]*", load, re.ASCII):
        raise ValueError(
            f"a load name holds only letters, digits, dots, dashes and underscores: {load!r}"
        )
    folder = home.child(
        f"{next_commit_number(home):08d}_{action}_{load or uuid.uuid4().hex}"
    )
    yield folder
    folder.write_text(_COMMIT_MARKER, "")
