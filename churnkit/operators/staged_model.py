"""The six-stage churn model as stock ``pyspark.ml`` stages.

indexer -> one-hot encoder -> assembler -> min-max scaler -> slot selector
-> logistic regression.  The selector is fitted by this package's chi-square
aggregation (exact for continuous slots, where MLlib's selector gives up) but
is stored as a stock ``VectorSlicer``, so a saved model loads with plain
Spark.  ``pipeline_terms`` turns a fitted pipeline into the table form that
``churnkit.operators.scoring`` applies as column expressions.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import MinMaxScaler, OneHotEncoder, StringIndexer, VectorAssembler, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.operators.features import chi_square_scores, selected_slot_ids
from churnkit.operators.training import Candidate

TERMS_SCHEMA = ("term_id int, term_kind string, column_name string, category_value string, "
                "category_index int, slot int, min_value double, max_value double, selected boolean, "
                "coefficient double")


class ChiSquareSlotSelector(Estimator):
    """Keeps the ``k`` vector slots with the smallest chi-square p-values against the label."""

    def __init__(self, inputCol: str = "scaledFeatures", outputCol: str = "selectedFeatures",
                 labelCol: str = "target", k: int = 10, bins: int | None = None):
        super().__init__()
        self.inputCol, self.outputCol, self.labelCol, self.k, self.bins = inputCol, outputCol, labelCol, k, bins

    def _fit(self, dataset: DataFrame) -> VectorSlicer:
        arrays = dataset.select(F.col(self.labelCol), vector_to_array(F.col(self.inputCol)).alias("_v"))
        slots = selected_slot_ids(chi_square_scores(arrays, "_v", self.labelCol, self.k, self.bins))
        return VectorSlicer(inputCol=self.inputCol, outputCol=self.outputCol, indices=slots)


def churn_pipeline(numeric: list[str], categorical: list[str], candidate: Candidate,
                   label: str = "target", k: int = 10, handle_invalid: str = "error",
                   chi_square_bins: int | None = None) -> Pipeline:
    """The unfitted six-stage pipeline.

    ``handle_invalid`` applies to the indexer and the assembler: 'error' (the
    default) stops on a null, NaN or unseen input, 'skip' drops such rows.
    """
    if handle_invalid not in ("error", "skip"):
        raise ValueError("handle_invalid must be 'error' or 'skip'")
    indexed = [f"{c}_Indexed" for c in categorical]
    coded = [f"{c}_Coded" for c in indexed]
    stages = [
        StringIndexer(inputCols=categorical, outputCols=indexed, stringOrderType="frequencyDesc",
                      handleInvalid=handle_invalid),
        OneHotEncoder(inputCols=indexed, outputCols=coded, dropLast=True),
        VectorAssembler(inputCols=numeric + coded, outputCol="features", handleInvalid=handle_invalid),
        MinMaxScaler(inputCol="features", outputCol="scaledFeatures"),
        ChiSquareSlotSelector("scaledFeatures", "selectedFeatures", label, k, chi_square_bins),
        LogisticRegression(featuresCol="selectedFeatures", labelCol=label, regParam=candidate.reg_param,
                           elasticNetParam=candidate.elastic_net_param, fitIntercept=candidate.fit_intercept,
                           maxIter=candidate.max_iter, tol=1e-8, standardization=True, family="binomial"),
    ]
    return Pipeline(stages=stages)


def save_pipeline(model: PipelineModel, path: str, overwrite: bool = False) -> None:
    """Save a fitted pipeline; fails if ``path`` exists unless ``overwrite``."""
    writer = model.write()
    (writer.overwrite() if overwrite else writer).save(path)


def load_pipeline(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def pipeline_terms(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """The fitted pipeline as model-term rows (vocabularies, ranges, selection, weights)."""
    indexer, _, assembler, scaler, slicer, lr = model.stages
    categorical = indexer.getInputCols()
    labels = indexer.labelsArray
    numeric = [c for c in assembler.getInputCols() if not c.endswith("_Indexed_Coded")]
    lo, hi = scaler.originalMin.toArray(), scaler.originalMax.toArray()
    chosen = list(slicer.getIndices())
    weights = {s: float(w) for s, w in zip(chosen, lr.coefficients.toArray())}
    rows, slot = [], 0
    for c in numeric:
        rows.append(["numeric", c, None, None, slot])
        slot += 1
    for c, vocab in zip(categorical, labels):
        for i, v in enumerate(vocab):
            last = i == len(vocab) - 1
            rows.append(["category", c, v, i, None if last else slot])
            slot += 0 if last else 1
    out = []
    for tid, (kind, c, v, idx, s) in enumerate(rows, start=1):
        sel = s is not None and s in weights
        out.append((tid, kind, c, v, idx, s, None if s is None else float(lo[s]),
                    None if s is None else float(hi[s]), sel, weights.get(s) if sel else None))
    out.append((len(rows) + 1, "intercept", None, None, None, None, None, None, True, float(lr.intercept)))
    return spark.createDataFrame(out, TERMS_SCHEMA)
