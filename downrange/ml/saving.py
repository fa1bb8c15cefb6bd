"""Save and load a model together with its feature order and scaler parameters."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from downrange.ml.features import Scaler
from downrange.ml.knn import NeighborModel
from downrange.ml.margin import MarginModel
from downrange.ml.trees import TreeModel
from downrange.sources import filesystem
from downrange.sources.outputs import get_latest_version_path, new_version

Model = MarginModel | TreeModel | NeighborModel

_MODEL_TYPES = {model_type.__name__: model_type for model_type in Model.__args__}


@dataclass(frozen=True)
class Classifier:
    """A model bundled with the feature names and scaler needed to score raw examples."""

    model: Model
    features: Sequence[str]
    scaler: Scaler | None = None

    def predict(self, examples: DataFrame) -> DataFrame:
        """Apply the training scaler, if any, to ``examples`` and add the model's predictions."""
        return self.model.transform(
            self.scaler.transform(examples) if self.scaler else examples
        )

    def save(self, spark: SparkSession, root: str, tag: str | None = None) -> None:
        """Save the classifier as a new version under ``root``, replacing the current one."""
        params, rows = self.model.to_saved()
        metadata = {
            "type": type(self.model).__name__,
            "features": list(self.features),
            "scaler": self.scaler and asdict(self.scaler),
            "model": params,
            "has_rows": rows is not None,
        }
        with new_version(spark, root, tag) as version_dir:
            if rows is not None:
                rows.write.parquet(f"{version_dir}/rows")
            filesystem.write_text(
                spark, f"{version_dir}/model.json", json.dumps(metadata)
            )

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> Classifier:
        """Load the latest version of the classifier saved under ``root``."""
        version_dir = get_latest_version_path(spark, root)
        metadata = json.loads(filesystem.read_text(spark, f"{version_dir}/model.json"))
        rows = (
            spark.read.parquet(f"{version_dir}/rows") if metadata["has_rows"] else None
        )
        model = _MODEL_TYPES[metadata["type"]].from_saved(metadata["model"], rows)
        return cls(
            model,
            metadata["features"],
            metadata["scaler"] and Scaler(**metadata["scaler"]),
        )
