"""Atomic commits for Spark output.

Plain Parquet and CSV folders are not transactional: an overwrite that fails midway has already
deleted the old rows. Each write therefore goes to a new folder and becomes visible only once a
small version manifest references it::

    <path>/data/<id>/part-*         immutable data files written by Spark
    <path>/versions/<number>.json   manifest of the current folders and committed loads

Manifests store folders relative to the parent of ``<path>`` where possible, so that a copied or
restored set of tables reads its own files.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import SparkSession

from devpulse.sources import files

logger = logging.getLogger(__name__)

_RELATIVE_PREFIX = "./"


class LoadId(NamedTuple):
    """Idempotency key that identifies a single write.

    A batch job uses a new ``writer`` for each run. A stream reuses its ``writer`` and stores the
    micro-batch id in ``number``.
    """

    writer: str
    number: int = 0


@dataclass(frozen=True)
class Version:
    """A version manifest. ``loads`` maps each writer to its latest load's number and folders."""

    number: int = 0
    folders: list[str] = field(default_factory=list)
    loads: dict[str, dict] = field(default_factory=dict)

    def rebased(self, old_prefix: str, new_prefix: str) -> Version:
        """Return a copy with ``old_prefix`` replaced by ``new_prefix`` in matching folder paths."""

        def rebase(folders: list[str]) -> list[str]:
            return [
                (
                    new_prefix + path[len(old_prefix) :]
                    if path.startswith(old_prefix)
                    else path
                )
                for path in folders
            ]

        loads = {
            writer: load | {"folders": rebase(load["folders"])}
            for writer, load in self.loads.items()
        }
        return Version(self.number, rebase(self.folders), loads)


class VersionedFolder:
    """A storage location whose contents change only when a new version is committed.

    An instance is pinned to the first version it reads and advances only on its own writes.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = files.qualify_path(spark, path)
        self._parent = f"{self.path.rpartition('/')[0]}/"

    @cached_property
    def version(self) -> Version:
        """The latest version, cached on first access."""
        latest_manifest = files.find_last_filename(
            self.spark, f"{self.path}/versions", ".json"
        )
        if latest_manifest is None:
            return self.initial_version()
        manifest_json = files.read_text(
            self.spark, f"{self.path}/versions/{latest_manifest}"
        )
        return Version(**json.loads(manifest_json)).rebased(
            _RELATIVE_PREFIX, self._parent
        )

    def initial_version(self) -> Version:
        """Return the version to use before the first commit."""
        return Version()

    def has(self, load: LoadId) -> bool:
        """Return whether ``load`` is already committed."""
        last_load = self.version.loads.get(load.writer)
        return last_load is not None and last_load["number"] >= load.number

    def new_folder(self) -> str:
        """Return a unique output path, which is invisible to readers until it is published."""
        return f"{self.path}/data/{uuid.uuid4().hex}"

    def publish(
        self,
        retained_folders: Sequence[str],
        new_folders: Sequence[str],
        loads: Iterable[LoadId] = (),
    ) -> None:
        """Atomically commit a version that lists the given folders and records ``loads``.

        Raises ``FileExistsError`` if a concurrent writer committed first.
        """
        new_loads = {
            load.writer: {"number": load.number, "folders": list(new_folders)}
            for load in loads
        }
        version = Version(
            self.version.number + 1,
            [*retained_folders, *new_folders],
            self.version.loads | new_loads,
        )
        manifest_json = json.dumps(
            vars(version.rebased(self._parent, _RELATIVE_PREFIX)), indent=1
        )
        files.create_text_atomically(
            self.spark,
            f"{self.path}/versions/{version.number:012d}.json",
            manifest_json,
        )
        self.version = version
        logger.info("Published version %d of %s", version.number, self.path)

    def superseded_folders(self) -> list[str]:
        """List data folders not referenced by this version, for a retention policy to expire.

        The result also includes the folders of writes that are still in progress.
        """
        data_root = f"{self.path}/data"
        referenced = {
            folder.removeprefix(f"{data_root}/").split("/")[0]
            for folder in self.version.folders
        }
        return [
            f"{data_root}/{name}"
            for name in files.list_names(self.spark, data_root)
            if name not in referenced
        ]
