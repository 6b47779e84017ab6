"""Finding keys with more rows than one task should take.

Rows of one key can be brought together once and then compared, numbered and added up without another
shuffle, unless a key has so many that its task outlasts all others. Such keys are worth a plan of their own.

Counting every key would shuffle as many counts as there are keys. Rows are therefore counted by a hash of
the key with a fixed number of values, which finds every crowded key and at times some that only share its hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 16
# Rows of one key that a task may get.
MOST_ROWS = 200_000


def crowded(df: DataFrame, key: str) -> Column:
    """A condition on ``key``, never null, that holds for every key with more than ``MOST_ROWS`` rows in ``df``.

    It counts the rows of ``df`` at once. Without crowded keys it is constantly false, so Spark drops the plan for them.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(BUCKETS))
    counts = df.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n"))
    full = [r.bucket for r in counts.where(F.col("n") > MOST_ROWS).collect()]
    return bucket.isin(full) if full else F.lit(False)
