"""A fitted lifetime model: a feature encoding and a regressor, saved and loaded together."""

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from spindlecast.ml.bags import BaggedModel, load_bags, save_bags, with_bag_predictions
from spindlecast.ml.encoding import INPUTS, FeatureEncoding, examples_of
from spindlecast.ml.regressors import Candidate, with_predictions
from spindlecast.schema import LABEL, PREDICTION
from spindlecast.sources.filesystem import Location
from spindlecast.sources.tables import claim_output_path

DEFAULT_CANDIDATE = Candidate("median_tree")

# Written last, so it also serves as the completion marker for a saved model.
_DESCRIPTION_FILE = "_description.json"


@dataclass(frozen=True)
class LifetimeModel:
    """Scores raw table rows without needing access to the training data.

    A model trained on ``hard_live_cost`` predicts total observed lifetime, which forecasts treat as
    days remaining. ``notes`` holds arbitrary training metadata, such as error metrics. In an
    ensemble, the regressor combines the predictions of the bagged models in ``bags``.
    """

    encoding: FeatureEncoding
    regressor: PipelineModel
    notes: dict = field(default_factory=dict)
    bags: dict[str, BaggedModel] = field(default_factory=dict)

    @classmethod
    def fit(
        cls,
        table: DataFrame,
        features: Sequence[str],
        candidate: Candidate = DEFAULT_CANDIDATE,
        label: str = LABEL,
    ) -> "LifetimeModel":
        """Fit a single regressor on all labelled rows of a table."""
        with examples_of(
            table, features, label=label, inputs=[candidate.input]
        ) as dataset:
            return cls(
                dataset.encoding, candidate.fit(dataset.rows), {"name": candidate.name}
            )

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        return _find_complete_copy(Location(spark, path)) is not None

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LifetimeModel":
        """Load the latest fully saved model, or raise ``FileNotFoundError``."""
        model_dir = _find_complete_copy(Location(spark, path))
        if model_dir is None:
            raise FileNotFoundError(f"no model is saved at {path}")
        metadata = json.loads((model_dir / _DESCRIPTION_FILE).read_text())
        return cls(
            FeatureEncoding.load(
                spark, f"{model_dir.path}/_encoding/codes", metadata["encoding"]
            ),
            PipelineModel.load(model_dir.path),
            metadata["notes"],
            load_bags(spark, f"{model_dir.path}/_bags"),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model, completely overwriting any existing model at ``path``.

        A full backup of the new model is written to a sibling directory before the old model is
        overwritten, so :meth:`load` finds one of the two even if the save is interrupted.
        """
        claim_output_path(spark, path)
        model_dir = Location(spark, path)
        if not self.is_saved(spark, path):
            self._write(spark, model_dir)
            return
        backup_dir = model_dir.sibling(
            f"{model_dir.name}.spare-{len(_list_backups(model_dir)):06d}-{uuid.uuid4().hex}"
        )
        self._write(spark, backup_dir)
        self._write(spark, model_dir)
        # If interrupted saves left stale backups, keep this newer one so it takes precedence.
        if len(_list_backups(model_dir)) == 1:
            (backup_dir / _DESCRIPTION_FILE).remove()
            backup_dir.remove()

    def predict(
        self,
        table: DataFrame,
        output_col: str = PREDICTION,
        include_members: bool = False,
    ) -> DataFrame:
        """Add an unclamped prediction column and, optionally, one column per bagged model."""
        stages = (
            stage for stage in self.regressor.stages if stage.hasParam("featuresCol")
        )
        inputs = INPUTS if self.bags else {stage.getFeaturesCol() for stage in stages}
        encoded_df = with_bag_predictions(
            self.encoding.transform(table, inputs), self.bags
        )
        scored_df = with_predictions(encoded_df, {output_col: self.regressor})
        return scored_df.drop(*INPUTS, *(() if include_members else self.bags))

    def _write(self, spark: SparkSession, model_dir: Location) -> None:
        self.regressor.write().overwrite().save(model_dir.path)
        save_bags(spark, self.bags, f"{model_dir.path}/_bags")
        metadata = {
            "features": self.encoding.features,
            "encoding": self.encoding.save(f"{model_dir.path}/_encoding/codes"),
            "notes": self.notes,
        }
        (model_dir / "_draft").write_text(json.dumps(metadata, indent=1))
        (model_dir / "_draft").move_to(model_dir / _DESCRIPTION_FILE)


def _list_backups(model_dir: Location) -> list[Location]:
    """List the backup directories next to a model directory, oldest first."""
    names = model_dir.sibling(".").names()
    return [
        model_dir.sibling(name)
        for name in names
        if name.startswith(f"{model_dir.name}.spare-")
    ]


def _find_complete_copy(model_dir: Location) -> Location | None:
    """Find a complete copy, preferring the newest backup as ``model_dir`` may be partly overwritten."""
    copies = [*reversed(_list_backups(model_dir)), model_dir]
    return next((copy for copy in copies if (copy / _DESCRIPTION_FILE).exists()), None)
