"""Join helpers that handle data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    equal_null,
    getbit,
    isnull,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tabulary.functions import ColumnOrName, as_column, quoted

NUM_SALT_BUCKETS = 16

# Maximum number of 64-bit words in the ``prefilter_by_bitmap`` bitmap, regardless of key count.
BITMAP_FILTER_WORDS = 1 << 20

# Maximum size of the IN list in ``build_pushdown_filter``. Larger key sets use a min/max range.
LISTED_KEYS = 512


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join using null-safe key equality.

    Each side gets its own shuffle, even if ``right`` was just grouped by the join keys. Adaptive
    query execution (AQE) needs this plan shape to split a skewed partition of ``left``.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    condition = [equal_null(key, alias) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def join_skewed(
    rows: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join skewed ``rows`` to a ``summary`` with one row per key, such as an office's header.

    The summary is broadcast if it fits the session's broadcast threshold. Otherwise the join is
    salted with a hash of the ``by`` columns, which keeps partitioning deterministic across task
    retries. AQE splits the salted partitions further if needed.
    """
    # Check before salting, because Spark's size estimate would ignore the replication below.
    if _fits_broadcast(summary):
        return join_null_safe(rows, broadcast(summary.drop("salts_used")), keys, how)
    replicated = summary.selectExpr(
        "*", f"explode(sequence(0, {NUM_SALT_BUCKETS - 1})) AS _salt"
    )
    if "salts_used" in summary.columns:
        replicated = replicated.filter("getbit(salts_used, _salt) = 1").drop(
            "salts_used"
        )
    salted = rows.withColumn("_salt", _salt(by))
    return join_null_safe(salted, replicated, [*keys, "_salt"], how).drop("_salt")


def hashable_columns(rows: DataFrame) -> list[str]:
    """Return the columns that Spark can hash, for salting rows with no natural key."""
    return [quoted(name) for name, dtype in rows.dtypes if "map<" not in dtype]


def salts_used(by: Sequence[str]) -> Column:
    """Aggregate a key's salts into a bitmask. ``join_skewed`` replicates only to those buckets."""
    return bit_or(call_function("shiftleft", lit(1), _salt(by))).alias("salts_used")


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    by: Sequence[str],
    *aggs: Column,
    having: str = "true",
) -> DataFrame:
    """Add group aggregates to each row, keeping only the groups that satisfy ``having``.

    Equivalent to a window aggregation, but avoids processing each group in a single task.
    """
    summary = rows.groupBy(*keys).agg(salts_used(by), *aggs).filter(having)
    return join_skewed(rows, summary, keys, by)


def prefilter_by_bitmap(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Drop most rows whose ``key`` is not in ``keys_df``, without shuffling ``rows``.

    Keys are hashed into a fixed-size broadcast bitmap. False positives are possible, so an exact
    join must follow. Skipped if ``keys_df`` is small enough for that join to broadcast it.
    """
    if _fits_broadcast(keys_df):
        return rows
    hashed = xxhash64(key)
    word = pmod(shiftright(hashed, 6), BITMAP_FILTER_WORDS)
    bit = pmod(hashed, 64).cast("int")
    mask = call_function("shiftleft", lit(1).cast("bigint"), bit)
    bitmap = keys_df.groupBy(word.alias("_word")).agg(bit_or(mask).alias("_bits"))
    is_set = (word == col("_word")) & (getbit("_bits", bit) > 0)
    return rows.join(broadcast(bitmap), is_set, "left_semi")


def build_pushdown_filter(keys_df: DataFrame, key: str) -> Column:
    """Build a predicate that matches every ``key`` in ``keys_df``, including null.

    Unlike a join, it can be pushed down to a Parquet scan to skip row groups. It may also match
    other keys, so an exact join must follow.
    """
    keys = [row[0] for row in keys_df.select(key).distinct().take(LISTED_KEYS + 1)]
    if len(keys) > LISTED_KEYS:
        return col(key).between(*keys_df.agg(F.min(key), F.max(key)).first()) | isnull(
            key
        )
    in_filter = col(key).isin([value for value in keys if value is not None])
    return in_filter | isnull(key) if None in keys else in_filter


def estimated_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate for ``rows``. The estimate ignores filters."""
    return int(rows._jdf.queryExecution().analyzed().stats().sizeInBytes())


def lookup_label(
    rows: DataFrame, code: ColumnOrName, vocabulary: DataFrame, name: str
) -> DataFrame:
    """Add column ``name`` with the label for ``code`` in a (code, label) vocabulary, or null."""
    lookup = vocabulary.selectExpr("code AS _code", f"label AS {name}")
    return rows.join(lookup, as_column(code) == col("_code"), "left").drop("_code")


def recode(
    rows: DataFrame, column: str, vocabulary: DataFrame, otherwise: Column | None = None
) -> DataFrame:
    """Replace codes with labels. Unmatched codes are kept, or set to ``otherwise`` if given."""
    recoded = coalesce("_label", column if otherwise is None else otherwise)
    return (
        lookup_label(rows, column, vocabulary, "_label")
        .withColumn(column, recoded)
        .drop("_label")
    )


def _salt(by: Sequence[str]) -> Column:
    return pmod(F.hash(*by), NUM_SALT_BUCKETS)


def _fits_broadcast(rows: DataFrame) -> bool:
    return (
        estimated_bytes(rows) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )
