"""Random forest classifiers, trained on reviews, that predict alarm validity and subject."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stillwatch.learning.features import features
from stillwatch.learning.reviews import SUBJECTS
from stillwatch.operators.deliveries import FRAME_KEY
from stillwatch.runtime import materialize

_EXAMPLES_PER_TASK = 100_000


@dataclass(frozen=True)
class FrameClassifier:
    """Classifies frames into ``classes`` by their ``features``; ``label`` is the target column."""

    label: str
    classes: Sequence

    def train(self, frames: DataFrame, path: str) -> None:
        """Train on the labelled frames and save the model to the new directory ``path``.

        Examples are repartitioned and sorted by frame key, so training is deterministic. If there
        are no examples, the model assigns equal probability to all classes.
        """
        class_index = F.array_position(F.lit(list(self.classes)), F.col(self.label)) - 1
        examples = frames.withColumn("class", class_index).filter(F.col("class") >= 0)
        num_examples = examples.count()
        if num_examples:
            examples = examples.repartition(
                ceil(num_examples / _EXAMPLES_PER_TASK), *FRAME_KEY
            )
            examples = examples.sortWithinPartitions(*FRAME_KEY)
        else:
            zero_features = F.array_repeat(F.lit(0.0), len(features()))
            classes = frames.sparkSession.range(
                len(self.classes), numPartitions=1
            ).toDF("class")
            examples = classes.withColumn("features", zero_features)

        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(self.classes)}}
        training_df = examples.select(
            array_to_vector(F.col("features")).alias("vector"),
            F.col("class").cast("double").alias("class", metadata=label_metadata),
        )
        forest = RandomForestClassifier(
            featuresCol="vector",
            labelCol="class",
            numTrees=40,
            maxDepth=7,
            minInstancesPerNode=2,
            bootstrap=num_examples > 1,
            seed=1,
        )
        forest.fit(training_df).write().save(path)

    def apply(self, frames: DataFrame, path: str) -> DataFrame:
        """Add the saved model's ``predicted`` class and ``chances``, a class-to-probability map."""
        model = RandomForestClassificationModel.load(path)
        classes = F.lit(list(self.classes))
        scored = model.transform(
            frames.withColumn("vector", array_to_vector(F.col("features")))
        )
        return scored.select(
            *frames.columns,
            classes[F.col("prediction").cast("int")].alias("predicted"),
            F.map_from_arrays(classes, vector_to_array(F.col("probability"))).alias(
                "chances"
            ),
        )


MOTION_CLASSIFIER = FrameClassifier("verdict", (False, True))
SUBJECT_CLASSIFIER = FrameClassifier("label", SUBJECTS)


def is_held_out() -> Column:
    """Return whether a row's camera is in the held-out test set (one in four cameras)."""
    return F.col("camera_id") % 4 == 0


def train_and_predict(
    classifier: FrameClassifier,
    motion_features: DataFrame,
    labels: DataFrame,
    path: str,
) -> DataFrame:
    """Train on the cameras that are not ``held_out``, then classify the frames of all cameras."""
    frames = materialize(motion_features.join(labels, FRAME_KEY, "left"))
    frames = frames.withColumn("held_out", is_held_out())
    classifier.train(frames.filter(~F.col("held_out")), path)
    return classifier.apply(frames, path)
