"""Generic cleaning and projection operators for dirty customer sources."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType

from creditmart.functions.text import strip_one_trailing, to_double


def any_missing(df: DataFrame, subset: Sequence[str] | None = None) -> Column:
    """True when any of the columns is NULL (or NaN for floating columns), as ``dropna`` sees it."""
    names = list(subset) if subset else df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    checks = []
    for name in names:
        c = F.col(name)
        if isinstance(types[name], (DoubleType, FloatType)):
            checks.append(c.isNull() | F.isnan(c))
        else:
            checks.append(c.isNull())
    return reduce(lambda a, b: a | b, checks, F.lit(False))


def is_sentinel(values: Mapping[str, Sequence[str]]) -> Column:
    """True when any listed column holds one of its placeholder values (NULL is not a match)."""
    checks = [F.coalesce(F.col(c).cast("string").isin(list(v)), F.lit(False)) for c, v in values.items()]
    return reduce(lambda a, b: a | b, checks, F.lit(False))


def strip_trailing_marker(df: DataFrame, marker: str = "_") -> DataFrame:
    """Remove one trailing ``marker`` from every text column; other columns are untouched."""
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return df.withColumns({c: strip_one_trailing(F.col(c), marker) for c in text}) if text else df


def enforce_schema(df: DataFrame, types: Mapping[str, DataType | str]) -> DataFrame:
    """Cast the listed columns in one projection; values that do not convert become NULL."""
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items() if c in df.columns})


def cast_all_except(df: DataFrame, dtype: DataType | str, keep: Sequence[str]) -> DataFrame:
    """Cast every column not in ``keep`` to ``dtype`` (NULL where it does not convert).

    Text becomes a double only if it is a plain decimal number, so ``35d`` is NULL.
    """
    def cast(name: str) -> Column:
        if dtype in ("double", DoubleType()) and isinstance(df.schema[name].dataType, StringType):
            return to_double(F.col(name))
        return F.col(name).try_cast(dtype)

    keep_set = set(keep)
    return df.select(*[F.col(c) if c in keep_set else cast(c).alias(c) for c in df.columns])


def select_by_prefix(df: DataFrame, prefix: str = "fe_", keys: Sequence[str] = ()) -> DataFrame:
    """Key columns, then every column starting with ``prefix`` in schema order."""
    return df.select(*keys, *[c for c in df.columns if c.startswith(prefix) and c not in keys])
