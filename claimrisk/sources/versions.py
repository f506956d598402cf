"""Versioned output folders with atomic commits.

Each run writes to its own subfolder and then adds a small manifest that points to it::

    exclusions/
        _manifests/000001.json
        _manifests/000002.json      <- readers follow the highest number
        v000001-3f9c2a1b/
        v000002-77d0e4c5/

A rerun therefore replaces the output atomically, an interrupted run leaves the previous version current, and partial
output is never read. Nothing is overwritten or deleted; retention of old versions is up to the folder's owner.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import SparkSession

from claimrisk.runtime import files


@dataclass(frozen=True)
class Version:
    """One run's output: its subfolder and the metadata recorded by its writer."""

    root: str
    number: int
    name: str
    details: dict[str, Any] = field(default_factory=dict)

    def path(self, part: str) -> str:
        """Return the path of the named part of this version."""
        return f"{self.root}/{self.name}/{part}"


@dataclass(frozen=True)
class VersionedFolder:
    """An output folder with one writer at a time and any number of readers."""

    spark: SparkSession
    root: str

    def latest(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        manifests = [
            name
            for name in files.list_folder(self.spark, f"{self.root}/_manifests")
            if name.endswith(".json")
        ]
        if not manifests:
            return None
        return self._read(max(int(name.removesuffix(".json")) for name in manifests))

    def current(self) -> Version:
        """Return the latest committed version, or raise if there is none."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"nothing has been published in {self.root}")
        return version

    def draft(self) -> Version:
        """Return a draft of the next version, whose subfolder is invisible to readers until it is committed."""
        return self.draft_after(self.latest())

    def draft_after(self, previous: Version | None) -> Version:
        """Return a draft whose commit fails if another version has been committed since ``previous``."""
        number = previous.number + 1 if previous else 1
        return Version(self.root, number, f"v{number:06d}-{uuid.uuid4().hex[:8]}")

    def commit(self, draft: Version, **details: Any) -> Version:
        """Publish a fully written draft as the current version."""
        files.create_json(
            self.spark,
            self._manifest(draft.number),
            {"folder": draft.name, "details": details},
        )
        return Version(self.root, draft.number, draft.name, details)

    def _manifest(self, number: int) -> str:
        return f"{self.root}/_manifests/{number:06d}.json"

    def _read(self, number: int) -> Version:
        manifest = files.read_json(self.spark, self._manifest(number))
        return Version(self.root, number, manifest["folder"], manifest["details"])
