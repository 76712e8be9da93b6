"""Seeded pseudo-random draws that depend only on (seed, tag, row key).

``rand(seed)`` changes with the partition count; a hash of the row key does
not, so generated tables are identical however the work is split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2**53)


def _key(seed: int, tag: str, keys: Sequence[Column]) -> list[Column]:
    return [F.lit(int(seed)), F.lit(tag), *keys]


def draw_long(seed: int, tag: str, *keys: Column) -> Column:
    """A 64-bit hash of seed, tag and keys."""
    return F.xxhash64(*_key(seed, tag, keys))


def draw_uniform(seed: int, tag: str, *keys: Column) -> Column:
    """A double uniform on [0, 1)."""
    return F.shiftrightunsigned(draw_long(seed, tag, *keys), 11).cast("double") / F.lit(_TWO_53)


def draw_index(seed: int, tag: str, n: int | Column, *keys: Column) -> Column:
    """An integer uniform on [0, n)."""
    n_col = n if isinstance(n, Column) else F.lit(int(n)).cast("long")
    return F.floor(draw_uniform(seed, tag, *keys) * n_col).cast("long")


def draw_between(seed: int, tag: str, lo: int, hi: int, *keys: Column) -> Column:
    """An integer uniform on [lo, hi] inclusive."""
    return (F.lit(int(lo)) + draw_index(seed, tag, hi - lo + 1, *keys)).cast("long")


def pick(values: Sequence[str], seed: int, tag: str, *keys: Column) -> Column:
    """One of ``values``, uniformly."""
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (draw_index(seed, tag, len(values), *keys) + 1).cast("int"))


def pick_weighted(choices: Sequence[tuple[str | int, int]], seed: int, tag: str, *keys: Column) -> Column:
    """One of the choices with probability proportional to its integer weight."""
    total = sum(w for _, w in choices)
    slot = draw_index(seed, tag, total, *keys)
    expr = None
    upper = 0
    for value, weight in choices[:-1]:
        upper += weight
        expr = (F.when(slot < upper, F.lit(value)) if expr is None else expr.when(slot < upper, F.lit(value)))
    last = F.lit(choices[-1][0])
    return last if expr is None else expr.otherwise(last)


def uuid_text(seed: int, tag: str, *keys: Column) -> Column:
    """A lower-case version-4-shaped UUID string derived from seed, tag and keys."""
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(tag), *[k.cast("string") for k in keys]))
    variant = F.substring(F.lit("89ab"), (F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4) + 1, 1)
    return F.concat(
        F.substring(h, 1, 8), F.lit("-"),
        F.substring(h, 9, 4), F.lit("-4"),
        F.substring(h, 14, 3), F.lit("-"),
        variant, F.substring(h, 18, 3), F.lit("-"),
        F.substring(h, 21, 12),
    )
