"""Keep one row per key with a deterministic survivor.

``dropDuplicates`` keeps an arbitrary row.  :func:`keep_first` instead keeps
the row that sorts first under an explicit order: the ``latest`` columns
descending, then every remaining column ascending with NULLs first.

It is written as one aggregation, ``min(struct(order..., row...))`` per key,
so Spark pre-aggregates on the map side before the shuffle: a key that holds
a large share of all rows (a guest account, the NULL key, a burst of exact
repeats) is reduced inside every map task instead of landing whole in one
reducer, as a ``row_number()`` window would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def descending_text(c: Column) -> Column:
    """An array that sorts in the reverse order of the text ``c``.

    Each character becomes its negated code point and a terminating 1 makes a
    prefix sort after its extensions, so ascending order of the arrays is
    descending order of the texts (binary, i.e. code-point, order).
    """
    codes = F.transform(F.sequence(F.lit(1), F.greatest(F.length(c), F.lit(1))),
                        lambda i: -F.ascii(F.substring(c, i, 1)))
    codes = F.when(F.length(c) == 0, F.array().cast("array<int>")).otherwise(codes)
    return F.concat(codes, F.array(F.lit(1)))


def descending(df: DataFrame, name: str) -> list[Column]:
    """Ascending sort keys that order column ``name`` descending, NULLs last.

    Strings use :func:`descending_text`, which costs an array per row; when
    the column has few distinct values (file names, batch ids) prefer ranking
    them once in a small table and passing the rank as an ``order`` key.
    """
    c = F.col(name)
    dtype = df.schema[name].dataType
    keys = [c.isNull()]
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        keys.append(-F.unix_micros(c.cast("timestamp")))
    elif isinstance(dtype, T.DateType):
        keys.append(-F.unix_date(c))
    elif isinstance(dtype, T.NumericType):
        keys.append(-c)
    elif isinstance(dtype, T.StringType):
        keys.append(descending_text(c))
    else:
        raise TypeError(f"cannot order {name} of type {dtype} descending")
    return keys


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column] = (),
               rest: Sequence[str] | None = None, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct ``keys`` (NULL keys form one group).

    The survivor has the smallest ``order`` values (ascending sort keys, in
    order), then the smallest ``rest`` values (default: all non-key columns
    in column order), NULLs first.  Returns ``columns`` (default: all of
    ``df``'s columns) of the survivor.
    """
    keys = list(keys)
    columns = list(columns or df.columns)
    if rest is None:
        rest = [c for c in columns if c not in keys]
    carried = list(rest) + [c for c in columns if c not in keys and c not in rest]
    fields = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    fields += [F.col(c).alias(f"_c{i}") for i, c in enumerate(carried)]
    best = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("_best"))
    position = {c: i for i, c in enumerate(carried)}
    return best.select(*[F.col(c) if c in keys else F.col(f"_best._c{position[c]}").alias(c)
                         for c in columns])
