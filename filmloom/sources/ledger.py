"""Commit log for publishing staged files to multiple tables together and tracking their metadata.

A step (transaction) writes under `_staged`, which readers ignore. A single rename then marks its
entry as pending, which is the commit point. Its files are then moved into the tables; if that is
interrupted, the next writer rolls the commit forward. Superseded files are archived under
`_replaced`, which is never read. Concurrent writers are not supported.
"""

import json
import uuid
import zlib
from collections.abc import Iterator
from contextlib import closing
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession

from filmloom.errors import TableWriteError
from filmloom.session import get_fs_and_path, list_visible_names

# Superseded files are identified by a short hash (slot) of their name, which bounds the list size.
FILE_SLOTS = 1 << 20

_LAST, _PENDING = "_ledger.json", "_pending.json"


@dataclass
class CommitEntry:
    """A step's table changes, plus the job metadata (`notes`) carried over between steps."""

    number: int = 0
    notes: dict = field(default_factory=dict)
    attempt: str = field(default_factory=lambda: uuid.uuid4().hex)
    replaced: list[str] = field(default_factory=list)
    extended: list[str] = field(default_factory=list)
    superseded_slots: dict[str, list[int]] = field(default_factory=dict)

    def staged(self, name: str) -> str:
        """Return this step's staging path for a table, relative to the root."""
        return f"_staged/{self.attempt}/{name}"


class CommitLog:
    """Tracks only the latest commit for the tables under `root`, so it does not grow with history."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._root = spark, root
        self._files, _ = get_fs_and_path(spark, root)
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")

    def notes(self) -> dict:
        """Return the metadata of the latest commit, even if pending. Has no side effects."""
        return (self._read(_PENDING) or self._read(_LAST) or CommitEntry()).notes

    def next_entry(self) -> CommitEntry:
        """Roll any pending commit forward, then return an empty entry for the next step."""
        if pending_entry := self._read(_PENDING):
            self._switch(pending_entry)
        last_entry = self._read(_LAST)
        return (
            CommitEntry(last_entry.number + 1, last_entry.notes)
            if last_entry
            else CommitEntry()
        )

    def commit(self, entry: CommitEntry) -> None:
        """Commit a fully staged step. Raises if another step has committed since it began."""
        if self.next_entry().number != entry.number:
            raise TableWriteError(f"another job changed {self._root} during this step")
        with closing(self._files.create(self._path(entry.staged(_PENDING)))) as stream:
            stream.write(json.dumps(asdict(entry)).encode())
        self._move(entry.staged(_PENDING), _PENDING)
        self._switch(entry)

    def _switch(self, entry: CommitEntry) -> None:
        """Apply the entry's file moves. Completed moves are skipped, so this is safe to retry."""
        archive_dir = f"_replaced/step-{entry.number}"
        prefix = f"step-{entry.number}-"
        for table in entry.replaced:
            if self._exists(entry.staged(table)):
                self._move(table, f"{archive_dir}/{table}")
                self._move(entry.staged(table), table)
        for table, slot_list in entry.superseded_slots.items():
            slots = set(slot_list)
            for name in self._data_files(table):
                if zlib.crc32(
                    name.encode()
                ) % FILE_SLOTS in slots and not name.startswith(prefix):
                    self._move(f"{table}/{name}", f"{archive_dir}/{table}/{name}")
        for table in entry.extended:
            for name in self._data_files(entry.staged(table)):
                self._move(f"{entry.staged(table)}/{name}", f"{table}/{prefix}{name}")
        self._move(entry.staged(""), f"{archive_dir}/_staged")
        self._move(_LAST, f"{archive_dir}/{_LAST}")
        self._move(_PENDING, _LAST)

    def _move(self, source: str, target: str) -> None:
        if self._exists(source):
            self._files.mkdirs(self._path(target).getParent())
            if not self._files.rename(self._path(source), self._path(target)):
                raise OSError(f"could not move {source} to {target} in {self._root}")

    def _data_files(self, folder: str) -> Iterator[str]:
        return list_visible_names(self._spark, f"{self._root}/{folder}")

    def _read(self, name: str) -> CommitEntry | None:
        if not self._exists(name):
            return None
        with closing(self._files.open(self._path(name))) as stream:
            return CommitEntry(**json.loads(stream.readAllBytes()))

    def _exists(self, name: str) -> bool:
        return self._files.exists(self._path(name))

    def _path(self, name: str):
        return self._new_path(f"{self._root}/{name}")
