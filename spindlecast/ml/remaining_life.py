"""Train a model of remaining useful life (days until failure) rather than total observed lifetime."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from spindlecast.ml.model import LifetimeModel
from spindlecast.ml.regressors import Candidate
from spindlecast.operators.drive_days import DRIVE_DAY_KEY
from spindlecast.operators.features import remaining_life_table
from spindlecast.operators.preparation import is_train, with_split
from spindlecast.schema import ATTRIBUTES, get_reading_columns
from spindlecast.sources.workspace import checkpointed

# Each drive contributes many similar rows. Large leaves prevent overfitting to individual drives.
_DEFAULT_CANDIDATE = Candidate(
    "extra_trees", {"maxDepth": 5, "minWeightFractionPerNode": 0.01}
)


class RemainingLifeResult(NamedTuple):
    """The fitted model and its predictions for every healthy drive-day that precedes a failure."""

    model: LifetimeModel
    predictions: DataFrame


def train_remaining_life_model(
    telemetry_df: DataFrame, candidate: Candidate = _DEFAULT_CANDIDATE
) -> RemainingLifeResult:
    """Train on the drive-days of 80% of the failed drives, using same-day readings as features."""
    drive_days_df = with_split(checkpointed(remaining_life_table(telemetry_df)))
    feature_columns = [*ATTRIBUTES, *get_reading_columns(drive_days_df)]
    model = LifetimeModel.fit(
        drive_days_df.filter(is_train()), feature_columns, candidate, label="days_left"
    )
    scored_df = model.predict(drive_days_df, "prediction")
    return RemainingLifeResult(
        model, scored_df.select(*DRIVE_DAY_KEY, "days_left", "split", "prediction")
    )
