"""Model bundles, which package a fitted model with its decision threshold and evaluation metrics for scoring."""

import json
import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from keepsight.core import files
from keepsight.core.runtime import parallel_map
from keepsight.evaluation.decisions import SELECTION_METRIC
from keepsight.evaluation.documents import Document
from keepsight.modeling import fitting
from keepsight.modeling.splitting import KEY

_METADATA_FILE = "bundle.json"
_CURRENT_BUNDLES_FILE = "current.json"


@dataclass(frozen=True)
class ModelBundle:
    """A named model with its decision threshold and its validation and test metrics."""

    name: str
    model: PipelineModel
    threshold: float
    validation_metrics: Document
    test_metrics: Document | None = None
    threshold_selection_metric: str = SELECTION_METRIC

    def score(
        self, features: DataFrame, keep_columns: Sequence[str] = (KEY,)
    ) -> DataFrame:
        """Score batch or streaming features, returning `keep_columns` plus `score`, `threshold` and `prediction`."""
        scored = fitting.score(self.model, features, keep_columns, self.threshold)
        return scored.select(
            *keep_columns, "score", lit(self.threshold).alias("threshold"), "prediction"
        )

    def save(self, spark: SparkSession, models_folder: str) -> str:
        """Save the bundle under its name, overwriting any previous version, and return its path."""
        path = bundle_path(models_folder, self.name)
        self.model.write().overwrite().save(f"{path}/model")
        metadata = vars(self) | {"model": self.model.uid}
        files.write_text(
            spark, f"{path}/{_METADATA_FILE}", json.dumps(metadata, indent=2)
        )
        return path

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ModelBundle":
        """Load a bundle. Raises ValueError if an interrupted save left a new model with a stale threshold."""
        metadata = json.loads(files.read_text(spark, f"{path}/{_METADATA_FILE}"))
        model = PipelineModel.load(f"{path}/model")
        if model.uid != metadata["model"]:
            raise ValueError(
                f"The bundle at {path} was not saved completely. Train again."
            )
        return cls(**metadata | {"model": model})


def bundle_path(models_folder: str, model_name: str) -> str:
    """Return the path of the named model's bundle under `models_folder`."""
    folder_name = re.sub(r"\W+", "_", model_name.lower()).strip("_")
    if not folder_name:
        raise ValueError(
            f"A model's name needs a letter or a digit, but it is {model_name!r}."
        )
    return f"{models_folder}/{folder_name}"


def save_bundles(
    spark: SparkSession, bundles: Collection[ModelBundle], models_folder: str
) -> None:
    """Save a run's bundles, updating the manifest of current bundles only after every save succeeds."""
    parallel_map(spark, lambda bundle: bundle.save(spark, models_folder), bundles)
    manifest = {bundle.name: bundle.model.uid for bundle in bundles}
    files.write_text(
        spark,
        f"{models_folder}/{_CURRENT_BUNDLES_FILE}",
        json.dumps(manifest, indent=2),
    )


def load_bundles(spark: SparkSession, models_folder: str) -> list[ModelBundle]:
    """Load the latest run's bundles from `models_folder`, ignoring stale bundles from earlier runs.

    Raises FileNotFoundError if no run has completed, and ValueError if an interrupted run overwrote only some.
    """
    manifest = json.loads(
        files.read_text(
            spark,
            files.require_path(
                spark, f"{models_folder}/{_CURRENT_BUNDLES_FILE}", "List of bundles"
            ),
        )
    )
    bundles = parallel_map(
        spark,
        lambda name: ModelBundle.load(spark, bundle_path(models_folder, name)),
        manifest,
    )
    if any(bundle.model.uid != manifest.get(bundle.name) for bundle in bundles):
        raise ValueError(
            f"The bundles in {models_folder} were not saved completely. Train again."
        )
    return bundles
