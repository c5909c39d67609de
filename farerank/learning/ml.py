"""``pyspark.ml`` wrappers for the ranker and its metric, for use in a ``Pipeline`` or a ``CrossValidator``.

By default, ``CrossValidator`` assigns rows randomly, which would split a search across folds. Pass ``foldCol="fold"``
instead, with the folds from :func:`farerank.operators.sampling.assign_folds` converted to zero-based indices.
"""

from dataclasses import asdict, replace

from pyspark.ml import Estimator, Model
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farerank import columns as c
from farerank.learning.boosting import Candidate, train_rankers
from farerank.learning.params import RankerParams
from farerank.learning.ranker import Ranker
from farerank.learning.training_set import TrainingSet
from farerank.operators import metrics


class _StageWriter(MLWriter):
    """Saves a stage's parameters in Spark's standard metadata format, plus the trees if the stage is a model."""

    def __init__(self, stage: Params):
        super().__init__()
        self._stage = stage

    def saveImpl(self, path: str) -> None:
        param_map = {
            param.name: value for param, value in self._stage.extractParamMap().items()
        }
        json_params = {
            name: asdict(value) if isinstance(value, RankerParams) else value
            for name, value in param_map.items()
        }
        DefaultParamsWriter.saveMetadata(
            self._stage, path, self.sparkSession, paramMap=json_params
        )
        if isinstance(self._stage, BoostedRankerModel):
            self._stage.ranker.save(self.sparkSession, f"{path}/ranker")


class _StageReader(MLReader):
    """Loads a stage saved by :class:`_StageWriter`."""

    def __init__(self, kind: type):
        super().__init__()
        self._kind = kind

    def load(self, path: str) -> Params:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        if issubclass(self._kind, BoostedRankerModel):
            stage = self._kind(Ranker.load(self.sparkSession, f"{path}/ranker"))
        else:
            param_map = metadata["paramMap"]
            stage = self._kind(
                **param_map
                | {"rankerParams": RankerParams(**param_map["rankerParams"])}
            )
        return stage._resetUid(metadata["uid"])


class _PersistenceMixin(MLReadable, MLWritable):
    """Adds save and load support to a stage, either standalone or as part of a pipeline."""

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StageReader(cls)


class BoostedRankerModel(Model, _PersistenceMixin):
    """Adds a ``score`` column using a trained :class:`Ranker`."""

    def __init__(self, ranker: Ranker):
        super().__init__()
        self.ranker = ranker

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.ranker.transform(dataset)


class BoostedRanker(Estimator[BoostedRankerModel], _PersistenceMixin):
    """Trains a ranker on all rows of a DataFrame with ``Id``, ``ranker_id``, ``selected`` and numeric features.

    There is no validation set, so early stopping is disabled and all ``tree_limit`` trees are trained.
    """

    rankerParams = Param(Params._dummy(), "rankerParams", "how the ranker is trained")
    categoricalCols = Param(
        Params._dummy(),
        "categoricalCols",
        "the unordered features",
        TypeConverters.toListString,
    )

    def __init__(self, **params: object):
        super().__init__()
        self._setDefault(categoricalCols=[])
        self._set(**{"rankerParams": RankerParams()} | params)

    def _fit(self, dataset: DataFrame) -> BoostedRankerModel:
        params = replace(self.getOrDefault(self.rankerParams), patience=None)
        training_set = TrainingSet.build(
            dataset.withColumn(c.FOLD, F.lit(1)),
            params,
            self.getOrDefault(self.categoricalCols),
        )
        return BoostedRankerModel(*train_rankers(training_set, [Candidate(params)]))


class HitRateEvaluator(Evaluator, DefaultParamsReadable, DefaultParamsWritable):
    """Computes HitRate@3 from ``Id``, ``ranker_id``, ``selected`` and a score column. Larger is better."""

    scoreCol = Param(
        Params._dummy(),
        "scoreCol",
        "the column to rank by, highest first",
        TypeConverters.toString,
    )

    def __init__(self, **params: object):
        super().__init__()
        self._setDefault(scoreCol=c.SCORE)
        self._set(**params)

    def _evaluate(self, dataset: DataFrame) -> float:
        outcomes = metrics.compute_outcomes_from_scores(
            dataset, self.getOrDefault(self.scoreCol)
        )
        return metrics.hit_rate(outcomes).first().hit_rate
