"""Money measures.

The operation order is part of the result: ``ceil`` on doubles turns a
rounding error into a whole unit (7% of 100.0 is 7.000000000000001, so the
discount is 8), so the expressions keep exactly this order and never pre-divide
rates.  Any NULL operand gives NULL; nothing is filled with zero.  A double holds
no single units beyond 2**53, so larger whole amounts are NULL as well: one absurd
price then stops no sum.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.repair import ColumnOrName, _col


def _whole_units(amount: Column) -> Column:
    return F.when(F.abs(amount) <= F.lit(float(1 << 53)), F.ceil(amount))


def gross_amount(quantity: ColumnOrName, unit_price: ColumnOrName) -> Column:
    """``quantity * unit_price`` as a double."""
    return _col(quantity) * _col(unit_price)


def discount_amount(gross: ColumnOrName, percent: ColumnOrName) -> Column:
    """``ceil(gross * (percent / 100.0))`` as a bigint."""
    return _whole_units(_col(gross) * (_col(percent) / F.lit(100.0)))


def net_amount(gross: ColumnOrName, discount: ColumnOrName, tax: ColumnOrName) -> Column:
    """``(gross - discount) + tax`` as a double; tax is included."""
    return (_col(gross) - _col(discount)) + _col(tax)


def converted_amount(amount: ColumnOrName, rate: ColumnOrName,
                     target_rate: float | None = None) -> Column:
    """Whole units after conversion: ``ceil(amount * rate / target_rate)``.

    Rates are expressed in a common base currency; with no ``target_rate`` the
    result is in the base currency, ``ceil(amount * rate)``.
    """
    scaled = _col(amount) * _col(rate)
    if target_rate is not None:
        scaled = scaled / F.lit(float(target_rate))
    return _whole_units(scaled)


def normalized_code(c: ColumnOrName) -> Column:
    """Currency text as a lookup key: trimmed and upper-cased."""
    return F.upper(F.trim(_col(c)))
