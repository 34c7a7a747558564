"""Learnt models with Spark ML: industry category and expected salary.
Training and scoring are distributed; models are saved for reuse.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import (HashingTF, IndexToString, OneHotEncoder, StringIndexer,
                                VectorAssembler)
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import industry_clean, split_words

log = logging.getLogger("talentscope")


def held_out(key: str, parts: int = 5) -> F.Column:
    """The evaluation slice: ids divisible by ``parts``."""
    return F.pmod(F.col(key), F.lit(parts)) == 0


# ------------------------------------------------------------ industry model

def industry_features(apps: DataFrame, industry: str = "industry",
                      rule: str = "rule_category") -> DataFrame:
    """Industry words (letters only) plus the keyword rule's category."""
    return apps.withColumns({
        "industry_words": F.coalesce(split_words(industry_clean(industry)),
                                     F.array().cast("array<string>")),
        rule: F.coalesce(F.col(rule), F.lit("none")),
    })


def train_industry_classifier(train: DataFrame, label: str = "category") -> PipelineModel:
    """Multinomial logistic regression on industry words and the rule's
    category; the fitted pipeline maps predictions back to category names."""
    label_index = StringIndexer(inputCol=label, outputCol="label", handleInvalid="skip")
    stages = [
        label_index,
        HashingTF(inputCol="industry_words", outputCol="words_vec", numFeatures=1 << 16),
        StringIndexer(inputCol="rule_category", outputCol="rule_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["rule_idx"], outputCols=["rule_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["words_vec", "rule_vec"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ]
    fitted = Pipeline(stages=stages).fit(train)
    labels = fitted.stages[0].labels
    to_name = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=labels)
    return PipelineModel(stages=[*fitted.stages[1:], to_name])


# -------------------------------------------------------------- salary model

def salary_features(apps: DataFrame, years: str = "years_experience",
                    fill_years: float = 0.0) -> DataFrame:
    y = F.least(F.greatest(F.coalesce(F.col(years).cast("double"), F.lit(fill_years)), F.lit(0.0)),
                F.lit(60.0))
    return apps.withColumns({"years": y, "years_sq": y * y})


def train_salary_model(train: DataFrame, role: str = "job_role", region: str = "region",
                       salary: str = "salary") -> PipelineModel:
    """Linear model of salary on one-hot role and region labels and a
    quadratic in years of experience, for any number of labels."""
    stages = [
        StringIndexer(inputCols=[role, region], outputCols=["role_idx", "region_idx"],
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=["role_idx", "region_idx"], outputCols=["role_vec", "region_vec"],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=["role_vec", "region_vec", "years", "years_sq"],
                        outputCol="features"),
    ]
    stages.append(LinearRegression(featuresCol="features", labelCol=salary,
                                   predictionCol="predicted_salary", solver="l-bfgs",
                                   regParam=0.0))
    return Pipeline(stages=stages).fit(train)


def r2(scored: DataFrame, label: str, prediction: str) -> float:
    return RegressionEvaluator(labelCol=label, predictionCol=prediction, metricName="r2").evaluate(
        scored)
