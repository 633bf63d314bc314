"""Feature standardization using statistics fitted on training data."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from wayrank.functions.sql import exprs


@dataclass(frozen=True)
class Scaler:
    """A standard scaler holding the mean and population standard deviation of each feature, in order."""

    means: Sequence[float]
    deviations: Sequence[float]

    @classmethod
    def fit(cls, df: DataFrame, array_sql: str) -> "Scaler":
        """Fit on the elements of an array expression in one pass. Constant features get a standard deviation of 1."""
        moments = sorted(
            df.selectExpr(
                f"posexplode(CAST({array_sql} AS array<double>)) AS (input, x)"
            )
            .groupBy("input")
            .agg(
                *exprs(
                    "if(min(x) = max(x), min(x), avg(x))",
                    "if(min(x) = max(x), 1, stddev_pop(x))",
                )
            )
            .collect()
        )
        return cls(
            [mean for _, mean, _ in moments],
            [stddev or 1.0 for _, _, stddev in moments],
        )

    @classmethod
    def fit_columns(cls, df: DataFrame, columns: Sequence[str]) -> "Scaler":
        """Fit on numeric columns. Return an identity scaler if the input is empty."""
        scaler = cls.fit(df, f"array({', '.join(columns)})")
        return (
            scaler if scaler.means else cls([0.0] * len(columns), [1.0] * len(columns))
        )

    def scaled(self, inputs: Sequence[str]) -> list[str]:
        """Return one SQL expression per input that standardizes it."""
        return [
            f"({name} - double('{mean!r}')) / double('{stddev!r}')"
            for name, mean, stddev in zip(
                inputs, self.means, self.deviations, strict=True
            )
        ]
