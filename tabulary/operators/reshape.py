"""Union, pivot and unpivot DataFrames with an explicit set of columns."""

import json
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, from_json, inline, lit, named_struct, when

from tabulary.functions import ColumnOrName
from tabulary.operators.revisions import first_by


def make_struct(**fields: ColumnOrName) -> Column:
    """Build a struct with the given field names."""
    pairs = ((lit(name), value) for name, value in fields.items())
    return named_struct(*chain.from_iterable(pairs))


def nested_literal(value: object, data_type: str) -> Column:
    """Build a typed literal from nested lists and dicts, which ``lit`` does not support."""
    return from_json(lit(json.dumps(value)), data_type)


def project(rows: DataFrame, *kept: str, **computed: ColumnOrName) -> DataFrame:
    """Select the ``kept`` columns, then the ``computed`` columns aliased to their keyword names."""
    return rows.select(*kept, *computed.values()).toDF(*kept, *computed)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def pivot_first(
    rows: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    columns: Sequence[str],
    value_col: str,
    order_by: Sequence[ColumnOrName],
) -> DataFrame:
    """Pivot to one row per key, taking the first non-null value for each of ``columns``.

    Uses a single aggregation, whereas ``pivot`` would shuffle twice.
    """
    name, value = col(pivot_col), col(value_col)
    return rows.groupBy(*keys).agg(
        *(
            first_by(when(name == column, value), *order_by).alias(column)
            for column in columns
        )
    )


def unpivot_groups(
    rows: DataFrame, keys: Sequence[str], groups: Sequence[Mapping[str, ColumnOrName]]
) -> DataFrame:
    """Unpivot without a shuffle, emitting one row for each column group in ``groups``."""
    return rows.select(
        *keys, inline(array(*(make_struct(**group) for group in groups)))
    )
