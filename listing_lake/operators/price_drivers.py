"""What each attribute of a home adds to its asking price."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COUNTED = ["floors", "rooms", "road_width"]
# Share of a term's own variation below which the other terms explain it in full.
LEAST_OWN_VARIATION = 1e-11


def _unique_fit(products: np.ndarray, targets: np.ndarray) -> list[float | None]:
    """Least-squares factors from sums of products; None where other factors would fit as well."""
    scale = np.sqrt(np.diag(products))
    varies = scale > 0
    found: list[float | None] = [None] * len(scale)
    if not varies.any():
        return found
    scale = scale[varies]
    values, vectors = np.linalg.eigh(products[np.ix_(varies, varies)] / np.outer(scale, scale))
    free = values < LEAST_OWN_VARIATION
    fixed = vectors[:, ~free]
    factors = fixed @ ((fixed.T @ (targets[varies] / scale)) / values[~free]) / scale
    unique = np.abs(vectors[:, free]).max(axis=1, initial=0) < 1e-6
    for place, factor, one in zip(np.flatnonzero(varies).tolist(), factors.tolist(), unique.tolist()):
        found[place] = factor if one else None
    return found


def price_drivers(listings: DataFrame) -> DataFrame:
    """How the logarithm of price grows with the logarithm of area and with each
    floor, bedroom and metre of road width, the others and the district held equal.

    Ordinary least squares over all listings with an area and a price above 0 (and
    finite), with a level of its own per district, NULL included.  An attribute that is
    not given (-1 or NULL) counts as 0 and has a level of its own too.  One row per
    attribute: ``listings`` that give it, and its ``coefficient``, NULL where the
    listings don't determine it.

    Levels of districts drop out when every term is measured from its district's
    mean, so one aggregation per district suffices, combined before its shuffle.
    What reaches the driver is one row of sums.
    """
    finite = [F.col(name).between(5e-324, 1.7976931348623157e308) for name in ("area", "price")]
    terms = {"price": F.ln("price"), "area": F.ln("area")}
    for name in COUNTED:
        given = F.coalesce(F.col(name) != -1, F.lit(False))
        terms[name] = F.when(given, F.col(name).cast("double")).otherwise(0.0)
        terms[f"no_{name}"] = F.when(given, 0.0).otherwise(1.0)
    rows = listings.where(finite[0] & finite[1]).select("district", *[term.alias(name) for name, term in terms.items()])

    pairs = list(combinations_with_replacement(terms, 2))
    per_district = rows.groupBy("district").agg(
        F.count(F.lit(1)).alias("listings"), *[F.sum(f"no_{name}").alias(f"without_{name}") for name in COUNTED],
        *[(F.covar_pop(a, b) * F.count(F.lit(1))).alias(f"{a}*{b}") for a, b in pairs])
    sums = per_district.agg(*[F.coalesce(F.sum(f"`{name}`"), F.lit(0)).alias(name) for name in per_district.columns[1:]]).first()

    products = np.zeros((len(terms), len(terms)))
    order = list(terms)
    for a, b in pairs:
        products[order.index(a), order.index(b)] = products[order.index(b), order.index(a)] = sums[f"{a}*{b}"]
    factors = dict(zip(order[1:], _unique_fit(products[1:, 1:], products[1:, 0])))
    given = {"area": sums["listings"], **{name: sums["listings"] - int(sums[f"without_{name}"]) for name in COUNTED}}
    return listings.sparkSession.createDataFrame(
        [(name, count, factors[name]) for name, count in given.items()], "attribute string, listings long, coefficient double")
