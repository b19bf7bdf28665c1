"""Persistence for fitted models, so that other jobs can load them for scoring."""

from __future__ import annotations

from pyspark.ml.util import MLReadable, MLWritable

from devpulse.sources.versions import VersionedFolder


class ModelStore(VersionedFolder):
    """Versioned model storage under ``path``. A new model is published only once fully saved."""

    def replace(self, model: MLWritable) -> None:
        """Save ``model`` and publish it as the current version."""
        folder = self.new_folder()
        model.save(folder)
        self.publish([], [folder])

    def read(self, model_class: type[MLReadable]) -> MLReadable:
        """Load the current model as an instance of ``model_class``."""
        if not self.version.folders:
            raise FileNotFoundError(f"No model has been saved at {self.path}")
        return model_class.load(self.version.folders[0])
