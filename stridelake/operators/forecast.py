"""Predict finish times from earlier seasons."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.functions.athletes import age_at_event
from stridelake.functions.performance import SECONDS_PER_HOUR
from stridelake.operators.joins import LookupJoin
from stridelake.operators.measures import finishes
from stridelake.schema import RESULT_KEY
from stridelake.sources.workspace import materialize

# Speeds outside this range are data entry errors. They are clamped so that they do not distort the fit.
PLAUSIBLE_KMH = (2.0, 22.0)
PLAUSIBLE_AGES = (10, 95)
TYPICAL_AGE = 42
TYPICAL_KM = 70

# Effects in fitting order. Each is shrunk toward zero as if it had this many extra results with zero residual.
SHRINKAGE = {"event_name": 5.0, "athlete_id": 0.3}

_INPUT_COLUMNS = (
    "event_name",
    "event_distance_km",
    "year_of_event",
    "athlete_year_of_birth",
    "athlete_gender",
)


@dataclass(frozen=True)
class SpeedModel:
    """Regression of log speed on distance, gender and age, plus per-event and per-athlete effects.

    The regression has only a few weights. The effects grow with the data and are stored as DataFrames, so a
    model can hold billions of them. Events and athletes not seen in training get an effect of zero.
    """

    weights: tuple[float, ...]
    effects: dict[str, DataFrame]

    @classmethod
    def fit(cls, train_df: DataFrame) -> "SpeedModel | None":
        """Fit to results that have a ``speed_kmh``, or return None if there are none. Scans `train_df` once per term."""
        weights = _fit_ridge_regression(train_df)
        if weights is None:
            return None
        model = cls(weights, {})
        for key, shrinkage in SHRINKAGE.items():
            residual = _observed_log_speed() - F.col("log_speed")
            effect = (F.sum(residual) / (F.count("*") + shrinkage)).alias("effect")
            effect_df = (
                model._with_log_speed(train_df.where(F.col(key) != ""))
                .groupBy(key)
                .agg(effect)
            )
            model = cls(weights, {**model.effects, key: materialize(effect_df)})
        return model

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_seconds``, using only features known before the race starts."""
        speed = _clamp_speed(F.exp("log_speed"))
        seconds = F.col("event_distance_km").cast("double") * SECONDS_PER_HOUR / speed
        return (
            self._with_log_speed(df)
            .withColumn("predicted_seconds", seconds)
            .drop("log_speed")
        )

    def _with_log_speed(self, df: DataFrame) -> DataFrame:
        scored = df.withColumn(
            "log_speed",
            sum(
                weight * feature
                for weight, feature in zip(self.weights, _regression_features())
            ),
        )
        for key, effect_df in self.effects.items():
            scored = LookupJoin(df, [key])(scored, effect_df)
            scored = scored.withColumn(
                "log_speed", F.col("log_speed") + F.zeroifnull("effect")
            ).drop("effect")
        return scored


def backtest(timed_results: DataFrame, first_predicted_year: int) -> DataFrame:
    """Train on the years before `first_predicted_year` and return actual and predicted times for the rest."""
    results = materialize(
        finishes(
            timed_results,
            *RESULT_KEY,
            *_INPUT_COLUMNS,
            "finish_seconds",
            measure="speed_kmh",
        )
    )
    is_test = F.col("year_of_event") >= first_predicted_year
    model = SpeedModel.fit(results.where(~is_test))
    test_df = results.where(is_test)
    predicted = (
        model.predict(test_df)
        if model
        else test_df.withColumn("predicted_seconds", F.lit(None).cast("double"))
    )
    return predicted.select(*RESULT_KEY, "finish_seconds", "predicted_seconds")


def _fit_ridge_regression(train_df: DataFrame) -> tuple[float, ...] | None:
    """Fit a ridge regression. One aggregation builds the normal equations, whose size is independent of the data."""
    features = _regression_features()
    num_features = len(features)
    design = train_df.select(
        *(
            column.alias(f"x{i}")
            for i, column in enumerate([*features, _observed_log_speed()])
        )
    )
    products = design.selectExpr(
        *(
            f"sum(x{i} * x{j})"
            for i in range(num_features)
            for j in range(num_features + 1)
        )
    ).first()
    if products[0] is None:
        return None
    equations = np.array(products).reshape(num_features, num_features + 1)
    l2_penalty = np.diag([0.0] + [1.0] * (num_features - 1))
    return tuple(
        np.linalg.solve(
            equations[:, :num_features] + l2_penalty, equations[:, num_features]
        ).tolist()
    )


def _regression_features() -> list[Column]:
    age = age_at_event()
    scaled_age = F.when(
        age.between(*PLAUSIBLE_AGES), (age - TYPICAL_AGE) / 10
    ).otherwise(0.0)
    log_distance = F.log(F.col("event_distance_km").cast("double") / TYPICAL_KM)
    is_woman = F.col("athlete_gender").eqNullSafe("W").cast("double")
    return [F.lit(1.0), log_distance, is_woman, scaled_age, scaled_age * scaled_age]


def _observed_log_speed() -> Column:
    return F.log(_clamp_speed(F.col("speed_kmh")))


def _clamp_speed(speed_kmh: Column) -> Column:
    min_speed, max_speed = PLAUSIBLE_KMH
    return F.greatest(F.least(speed_kmh, F.lit(max_speed)), F.lit(min_speed))
