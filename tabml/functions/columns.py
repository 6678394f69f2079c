"""Column expressions: identifiers, safe division, label cleaning, hashing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote(name: str) -> str:
    """Back-quote a column name so spaces and hyphens survive SQL parsing."""
    return "`" + name.replace("`", "``") + "`"


def c(name: str) -> Column:
    """Column by exact name, whatever characters it holds."""
    return F.col(quote(name))


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, null when ``den`` is 0 or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def trimmed_lower(col: Column) -> Column:
    """Lower-case text with surrounding white space (spaces, tabs, line ends) removed."""
    return F.lower(F.regexp_replace(col, r"^\s+|\s+$", ""))


def keyed_hash(key: Column, seed: int) -> Column:
    """The first 8 hex digits of the MD5 of ``'<seed>:<key>'``, as an unsigned integer.

    It depends only on the seed and the key -- never on partitioning, row
    order or the Python process.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def keyed_bucket(key: Column, seed: int, buckets: int = 10000) -> Column:
    """Stable bucket in ``[0, buckets)`` from :func:`keyed_hash`."""
    return F.pmod(keyed_hash(key, seed), F.lit(buckets))


def keyed_split(key: Column, seed: int, train_share: float = 0.8, buckets: int = 10000) -> Column:
    """``'train'`` when the key's bucket falls below ``train_share``, else ``'test'``."""
    cut = int(round(train_share * buckets))
    return F.when(keyed_bucket(key, seed, buckets) < cut, F.lit("train")).otherwise(F.lit("test"))


def vector_element(col: Column | str, index: int = 0, digits: int | None = 15) -> Column:
    """Element ``index`` of an MLlib vector column, optionally rounded half away from zero."""
    from pyspark.ml.functions import vector_to_array

    value = vector_to_array(col if isinstance(col, Column) else F.col(col))[index]
    return F.round(value, digits) if digits is not None else value


def all_of(conditions: list[Column]) -> Column:
    """Conjunction of conditions; true for an empty list."""
    out = F.lit(True)
    for cond in conditions:
        out = out & cond
    return out


ROWS_PER_TASK = 1_000_000


def tasks_for(df) -> int:
    """A number of partitions that uses every core and leaves none with more than about ROWS_PER_TASK rows of ``df``.

    What one task holds then stays the same however large the table grows.
    """
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // ROWS_PER_TASK))


def spread(df, parallelism: int | None = None):
    """Round-robin ``df`` over the cluster when it has fewer partitions than cores, or than ``parallelism``.

    Large inputs already arrive in many partitions and pass through untouched;
    a small file read as one or two tasks is spread out before CPU-heavy work
    (parsing, model fitting and scoring).  Spark sorts rows before a
    round-robin exchange, so a retried task gets the same rows.
    """
    target = parallelism or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
