"""Versioned manifests that list the data directories of a dataset.

Spark can neither overwrite files that it is reading nor update a directory atomically. Every write
therefore goes to a new directory and is committed when a new manifest references it. A run that
stops before the commit has no effect, and readers of the previous version are never affected.
"""

import json
import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from emberline.errors import ConcurrentWriteError
from emberline.sources.location import Location

CommitMetadata = Mapping[str, int | str]

WRITE_COLUMN = "write"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Manifest:
    """One version of a dataset.

    `parts` maps labels, such as dates, to their data directories. `marks` holds metadata that must
    be committed atomically with the data, such as the last assigned id.
    """

    version: int = 0
    schema: StructType | None = None
    parts: Mapping[str, list[str]] = field(default_factory=dict)
    marks: CommitMetadata = field(default_factory=dict)


class Dataset:
    """Base class for tables and date-partitioned stores: a root directory of data and manifests.

    `kind` identifies the storage layout. It is saved in the manifest so that the files cannot be
    read with the wrong layout.
    """

    def __init__(self, spark: SparkSession, root: str, kind: str = "table"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.kind = kind

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.version() > 0

    def version(self) -> int:
        """Return the latest committed version, or 0 if there is none."""
        latest_name = Location(self.spark, f"{self.root}/_manifests").last_name(
            "*.json"
        )
        return int(latest_name.removesuffix(".json")) if latest_name else 0

    def stored_kind(self) -> str | None:
        """Return the `kind` in the latest manifest, or None if nothing has been committed."""
        version = self.version()
        return (
            json.loads(self._manifest_file(version).read_text())["kind"]
            if version
            else None
        )

    def schema(self) -> StructType:
        """Return the schema that the dataset was defined with."""
        return self._published().schema

    def marks(self) -> CommitMetadata:
        """Return the commit metadata of the current version."""
        return self._current().marks

    def superseded_folders(self) -> list[str]:
        """List data directories not referenced by the current version, for a retention job.

        The library never deletes them, since a reader or an in-progress write may still need them.
        """
        parts = self._current().parts.values()
        referenced_dirs = {path.split("/")[0] for paths in parts for path in paths}
        names = Location(self.spark, self.root).names()
        write_dirs = [name for name in names if name.startswith(f"{WRITE_COLUMN}=")]
        return [
            self._resolve(name) for name in write_dirs if name not in referenced_dirs
        ]

    def _resolve(self, path: str) -> str:
        """Resolve a data path. Managed paths are relative to the root so the dataset can move."""
        return f"{self.root}/{path}" if path.startswith(f"{WRITE_COLUMN}=") else path

    def _new_write(self, base: Manifest) -> str:
        return f"{WRITE_COLUMN}=v{base.version + 1}-{uuid4().hex[:12]}"

    def _published(self) -> Manifest:
        manifest = self._current()
        if manifest.schema is None:
            raise FileNotFoundError(f"nothing is stored at {self.root}")
        return manifest

    def _current(self) -> Manifest:
        version = self.version()
        if version == 0:
            return Manifest()
        payload = json.loads(self._manifest_file(version).read_text())
        if payload["kind"] != self.kind:
            raise ValueError(
                f"{self.root} holds a {payload['kind']}, not a {self.kind}"
            )
        schema = StructType.fromJson(payload["schema"])
        return Manifest(version, schema, payload["parts"], payload["marks"])

    def _publish(
        self,
        base: Manifest,
        schema: StructType,
        parts: Mapping[str, list[str]],
        marks: CommitMetadata | None = None,
    ) -> None:
        payload = {
            "kind": self.kind,
            "schema": schema.jsonValue(),
            "parts": parts,
            "marks": {**base.marks, **(marks or {})},
        }
        if not self._manifest_file(base.version + 1).create_text(
            json.dumps(payload, indent=1)
        ):
            raise ConcurrentWriteError(
                f"{self.root} changed after version {base.version}"
            )
        _log.info("Published version %d of %s", base.version + 1, self.root)

    def _manifest_file(self, version: int) -> Location:
        return Location(self.spark, f"{self.root}/_manifests/{version:010d}.json")
