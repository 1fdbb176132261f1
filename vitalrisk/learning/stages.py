"""`pyspark.ml` stages for fitting, tuning and saving the risk network in a `Pipeline`."""

from __future__ import annotations

import json

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasInputCols,
    HasLabelCol,
    HasMaxIter,
    HasPredictionCol,
    HasProbabilityCol,
    HasRegParam,
    HasSeed,
    HasStepSize,
)
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from vitalrisk.functions.probabilities import argmax_class
from vitalrisk.learning.model import RiskModel
from vitalrisk.learning.settings import TrainingSettings
from vitalrisk.learning.training import train
from vitalrisk.operators.records import usable_rows
from vitalrisk.operators.scoring import probability
from vitalrisk.operators.splitting import with_stratified_split
from vitalrisk.spec import CHECKUPS, TableSpec


class _ColumnParams(
    HasInputCols,
    HasProbabilityCol,
    HasPredictionCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Params shared by the estimator and the model."""


class RiskClassifier(
    Estimator, _ColumnParams, HasLabelCol, HasMaxIter, HasStepSize, HasRegParam, HasSeed
):
    """Standardises the `inputCols` and trains the network, holding out an eighth for validation.

    Rows with a missing feature or an unknown label are dropped. Column defaults match `CHECKUPS`.
    """

    keyCol = Param(
        Params._dummy(), "keyCol", "a unique key of the rows", TypeConverters.toString
    )
    numClasses = Param(
        Params._dummy(), "numClasses", "the number of classes", TypeConverters.toInt
    )
    balanced = Param(
        Params._dummy(),
        "balanced",
        "whether to weight the classes",
        TypeConverters.toBoolean,
    )

    def __init__(self, **params):
        super().__init__()
        defaults = TrainingSettings()
        self._setDefault(
            keyCol=CHECKUPS.key,
            inputCols=list(CHECKUPS.features),
            labelCol=CHECKUPS.label,
            numClasses=CHECKUPS.n_classes,
            balanced=defaults.class_weighted,
            maxIter=defaults.max_epochs,
            stepSize=defaults.learning_rate,
            regParam=defaults.l2,
            seed=defaults.seed,
        )
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> RiskClassifierModel:
        spec = TableSpec(
            key=self.getOrDefault(self.keyCol),
            features=tuple(self.getInputCols()),
            label=self.getLabelCol(),
            class_names=tuple(map(str, range(self.getOrDefault(self.numClasses)))),
        )
        settings = TrainingSettings(
            l2=self.getRegParam(),
            class_weighted=self.getOrDefault(self.balanced),
            learning_rate=self.getStepSize(),
            max_epochs=self.getMaxIter(),
            seed=self.getSeed(),
        )
        df = with_stratified_split(
            usable_rows(dataset, spec), spec, test=0, seed=settings.seed
        )
        return self._copyValues(RiskClassifierModel.of(train(df, spec, settings).model))


class RiskClassifierModel(Model, _ColumnParams):
    """Adds a class probability array column and a prediction column (double, as MLlib expects)."""

    documents = Param(
        Params._dummy(),
        "documents",
        "the scaler and the weights, as JSON",
        TypeConverters.toString,
    )

    def __init__(self):
        super().__init__()
        self._setDefault(inputCols=list(CHECKUPS.features))

    @classmethod
    def of(cls, model: RiskModel) -> RiskClassifierModel:
        """Wrap an existing `RiskModel` as a pipeline stage."""
        return cls()._set(
            documents=json.dumps([model.scaler.document(), model.network.document()])
        )

    @property
    def model(self) -> RiskModel:
        scaler, tensors = json.loads(self.getOrDefault(self.documents))
        n_features = len(self.getInputCols())
        n_classes = len(tensors["b3"])
        return RiskModel.from_documents(scaler, tensors, n_features, n_classes)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        prob_col = self.getProbabilityCol()
        scored_df = dataset.withColumn(
            prob_col, probability(self.model, self.getInputCols())
        )
        return scored_df.withColumn(
            self.getPredictionCol(), argmax_class(prob_col).cast("double")
        )
