"""riffle: bacteria monitoring analytics on Spark.

The library turns raw water-quality lab results (nested activity records, as
a monitoring data service returns them) into cleaned E. coli samples and the
trailing 30-day, five-sample geometric mean per monitoring site that
recreational water-quality standards are judged against.

Every public operator is a ``DataFrame -> DataFrame`` function that composes
with ``DataFrame.transform``; the jobs in :mod:`riffle.plans` chain them and
write tables.
"""

from riffle.constants import (
    ECOLI,
    ENTEROCOCCUS,
    STANDARD_MPN,
    WINDOW_DAYS,
    WINDOW_SAMPLES,
)

__all__ = ["ECOLI", "ENTEROCOCCUS", "STANDARD_MPN", "WINDOW_DAYS", "WINDOW_SAMPLES"]
