"""Fixed-size quantile sketches."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, percentile_approx

# The relative rank error is at most 1/5000. With 500 evenly spaced quantiles,
# the maximum CDF error is 1/1000 + 1/5000.
SKETCH_ACCURACY = 5_000
SKETCH_POINTS = 500


def quantile_sketch(
    value: Column, n_points: int = SKETCH_POINTS, accuracy: int = SKETCH_ACCURACY
) -> Column:
    """Aggregate values into ``n_points`` equally weighted approximate quantiles."""
    levels = ", ".join(f"{(point + 0.5) / n_points}D" for point in range(n_points))
    return percentile_approx(value.cast("double"), expr(f"array({levels})"), accuracy)
