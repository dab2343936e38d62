"""Storage for fitted models, under ``models/<name>`` in the warehouse with one directory per version."""

import uuid

from tiffin.sources.files import JsonLog
from tiffin.sources.warehouse import Warehouse


class ModelStore:
    """Versioned storage for one model. Scoring uses the latest published version, so it never reads a partial write."""

    def __init__(self, warehouse: Warehouse, name: str):
        self._folder = f"{warehouse.location}/models/{name}"
        self._releases = JsonLog(warehouse.spark, f"{self._folder}/releases")

    def new_path(self) -> str:
        """Return a unique directory path for a new version's artifacts."""
        return f"{self._folder}/fit-{uuid.uuid4().hex}"

    def publish(self, **metadata) -> None:
        """Publish a version as the current one. Its metadata must be small and JSON-serializable."""
        self._releases.append(metadata)

    def current(self) -> dict:
        """Return the metadata of the current version."""
        metadata = self._releases.latest()
        if metadata is None:
            raise LookupError(f"No model has been fitted in {self._folder}")
        return metadata
