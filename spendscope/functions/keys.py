"""Code pairs, supplier profiles and the combined keys built from them."""

from __future__ import annotations

import itertools

from pyspark.sql import Column
from pyspark.sql import functions as F

# A "combo" is the (product or service code, industry code) pair of an action.
COMBO = ["product_or_service_code", "naics_code"]

# A supplier profile is (business size, women-owned, veteran-owned).
PROFILE = ["co_bus_size_determination_code", "women_owned_flag", "veteran_owned_flag"]

# The four set-aside flags of the obligations roll-up.
FLAGS = PROFILE + ["eight_a_flag"]

# The eight profiles in matrix order: size O before S, then women YES before
# NO, then veteran YES before NO, the last varying fastest.
PROFILES = [
    (size, women, veteran)
    for size, women, veteran in itertools.product(["O", "S"], ["YES", "NO"], ["YES", "NO"])
]

# Set-aside options and the raw value each one requires when it is switched on.
SET_ASIDE_TESTS = {
    "sb": ("co_bus_size_determination_code", "S"),
    "wo": ("women_owned_flag", "YES"),
    "vo": ("veteran_owned_flag", "YES"),
    "eighta": ("eight_a_flag", "YES"),
}


def has_combo() -> Column:
    """Both codes present; rows without them are in no footprint."""
    return F.col("product_or_service_code").isNotNull() & F.col("naics_code").isNotNull()


def combo_key(psc: str | Column = "product_or_service_code", naics: str | Column = "naics_code") -> Column:
    """``psc_naics`` label; NULL when either code is NULL (``concat``, not ``concat_ws``)."""
    return F.concat(_col(psc), F.lit("_"), _col(naics))


def add_key(*parts: str | Column) -> Column:
    """Join codes and profile values with ``_``; NULL if any part is NULL."""
    cols: list[Column] = []
    for i, part in enumerate(parts):
        if i:
            cols.append(F.lit("_"))
        cols.append(_col(part))
    return F.concat(*cols)


def defaulted_flags() -> dict[str, Column]:
    """Missing size becomes ``O``; missing women and veteran flags become ``NO``.

    "Missing" is NULL or the empty string; every other value is kept exactly,
    so a lower-case ``s`` stays ``s`` and lands in no profile.
    """
    defaults = {
        "co_bus_size_determination_code": "O",
        "women_owned_flag": "NO",
        "veteran_owned_flag": "NO",
    }
    return {c: F.coalesce(F.nullif(F.col(c), F.lit("")), F.lit(v)) for c, v in defaults.items()}


def profile_rows(names: tuple[str, str, str] = ("size", "women", "veteran")) -> Column:
    """An array of the eight profiles as structs, for ``inline`` on each row.

    Exploding a fixed eight-element literal adds the profiles to a row without
    a join, so the pool never needs a cross join.
    """
    return F.array(
        *[
            F.struct(F.lit(s).alias(names[0]), F.lit(w).alias(names[1]), F.lit(v).alias(names[2]))
            for s, w, v in PROFILES
        ]
    )


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c
