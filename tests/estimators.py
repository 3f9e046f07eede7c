"""An MLlib regressor wrapped as a salary model, used as a baseline for the library's forests."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.sql import DataFrame

from skillharbor.functions.vocabulary import Vocabulary
from skillharbor.sources.store import Store

_FOLDER = "estimator"


@dataclass(frozen=True)
class EstimatorModel:
    """A fitted MLlib pipeline that predicts salary from ``seniority`` and ``skills``."""

    stages: PipelineModel

    @classmethod
    def fit(
        cls, offers: DataFrame, vocabulary: Vocabulary, regressor: Estimator
    ) -> EstimatorModel:
        vectorizer = CountVectorizerModel.from_vocabulary(
            vocabulary.skills, "skills", "skill_flags", binary=True
        )
        assembler = VectorAssembler(
            inputCols=["seniority", "skill_flags"], outputCol=regressor.getFeaturesCol()
        )
        estimator = (
            regressor.copy().setLabelCol("salary_mean").setPredictionCol("predicted")
        )
        return cls(Pipeline(stages=[vectorizer, assembler, estimator]).fit(offers))

    @classmethod
    def load(cls, store: Store) -> EstimatorModel:
        return cls(PipelineModel.load(store.location(_FOLDER)))

    def save(self, store: Store) -> None:
        self.stages.save(store.location(_FOLDER))

    def predict(self, df: DataFrame) -> DataFrame:
        return self.stages.transform(df).select(*df.columns, "predicted")
