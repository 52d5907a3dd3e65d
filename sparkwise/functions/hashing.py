"""Seeded pseudo-random draws that depend only on a seed and a row's key.

``rand(seed)`` depends on how rows are partitioned, so a reshuffle changes the draw. Hashing the seed
together with the key gives the same value for a row wherever and whenever it is computed, and adding
rows never changes an existing row's draw.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MASK_53 = (1 << 53) - 1


def uniform(seed: int, *keys: Column | str, stream: int = 0) -> Column:
    """A double in [0, 1) determined by ``seed``, ``stream`` and the key columns."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(F.lit(int(seed)), F.lit(int(stream)), *cols)
    return h.bitwiseAND(F.lit(_MASK_53)).cast("double") / float(1 << 53)


def normal(seed: int, *keys: Column | str, stream: int = 0) -> Column:
    """A standard normal draw from two hashed uniforms (Box-Muller)."""
    u1 = uniform(seed, *keys, stream=2 * stream + 1)
    u2 = uniform(seed, *keys, stream=2 * stream + 2)
    # 1 - u keeps the logarithm's argument in (0, 1].
    return F.sqrt(-2.0 * F.log(1.0 - u1)) * F.cos(2.0 * 3.141592653589793 * u2)
