"""Safe arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(num, den, scale: float = 1.0) -> Column:
    """``num * scale / den`` as double; NULL when ``den`` is 0 or NULL."""
    num = F.col(num) if isinstance(num, str) else num
    den = F.col(den) if isinstance(den, str) else den
    return F.try_divide(num.cast("double") * F.lit(float(scale)), den.cast("double"))
