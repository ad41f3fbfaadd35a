"""Price tiers, body classes and routing rules as column expressions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five market tiers in declared order, with their lower price bound in dollars.
MARKET_TIERS = ("Budget", "Affordable", "Mid-Range", "Premium", "Exotic")
MARKET_TIER_FLOORS = (0, 15000, 30000, 50000, 100000)

# The four tiers that get a price model; Exotic is reported but not modelled.
MODELLED_TIERS = ("Budget", "Affordable", "Mid-Range", "Premium")

# Body classes, first matching rule wins; each rule lists case-sensitive substrings.
BODY_RULES = (
    ("SUV", ("SUV", "Multi-Purpose")),
    ("Sedan", ("Sedan", "Saloon")),
    ("Pickup", ("Pickup",)),
    ("Hatchback", ("Hatchback", "Liftback", "Notchback")),
    ("Coupe", ("Coupe",)),
    ("Convertible", ("Convertible", "Cabriolet")),
    ("Van", ("Van", "Minivan", "Cargo")),
    ("Wagon", ("Wagon",)),
    ("SUV", ("Crossover", "CUV")),
)
BODY_OTHER = "Other"

# Price buckets of the audit, left-closed, with upper bounds in dollars.
PRICE_BUCKETS = (("<10k", 10000), ("10-20k", 20000), ("20-30k", 30000),
                 ("30-45k", 45000), ("45-100k", 100000), ("100k+", None))

# Makes used by the routing rules.
GERMAN_LUXURY = ("BMW", "MERCEDES-BENZ")
GERMAN_PREMIUM = ("BMW", "MERCEDES-BENZ", "AUDI")
EXOTIC_MAKES = ("PORSCHE", "BENTLEY", "ROLLS-ROYCE", "FERRARI", "LAMBORGHINI")


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def affordability_tier(price: Column | str) -> Column:
    """Cleaning tier: Affordable < 30,000 <= Mid-Range <= 45,000 < Luxury; null is Unknown."""
    p = _col(price)
    return (F.when(p.isNull(), "Unknown").when(p < 30000, "Affordable")
            .when(p <= 45000, "Mid-Range").otherwise("Luxury"))


def market_tier(price: Column | str) -> Column:
    """Five-level market tier by price; null price gives null."""
    p = _col(price)
    chain = F.when(p.isNull(), F.lit(None).cast("string"))
    for name, floor in reversed(list(zip(MARKET_TIERS[1:], MARKET_TIER_FLOORS[1:]))):
        chain = chain.when(p >= floor, name)
    return chain.otherwise(MARKET_TIERS[0])


def tier_ordinal(tier: Column | str) -> Column:
    """1-based position of a market tier in declared order."""
    t = _col(tier)
    chain = F.when(t == MARKET_TIERS[0], 1)
    for i, name in enumerate(MARKET_TIERS[1:], start=2):
        chain = chain.when(t == name, i)
    return chain.cast("int")


def simplify_body(body: Column | str) -> Column:
    """Simplified body class by substring rules; anything unmatched, null included, is Other."""
    b = _col(body)
    chain = None
    for label, needles in BODY_RULES:
        cond = reduce(lambda a, n: a | b.contains(n), needles[1:], b.contains(needles[0]))
        chain = F.when(cond, label) if chain is None else chain.when(cond, label)
    return F.coalesce(chain.otherwise(BODY_OTHER), F.lit(BODY_OTHER))


def route_tier(year: Column | str, make_norm: Column | str, miles: Column | str) -> Column:
    """Tier whose model should price a vehicle of unknown price; first rule wins.

    A comparison with null is false, so missing year or miles skip those rules.
    """
    y, m, mi = _col(year), _col(make_norm), _col(miles)
    yes = lambda c: F.coalesce(c, F.lit(False))
    return (F.when(yes(m.isin(*GERMAN_LUXURY) & (y >= 2022)), "Mid-Range")
            .when(yes((m == "PORSCHE") & (y >= 2023)), "Premium")
            .when(yes(mi > 100000) | yes((y < 2015) & (mi > 80000)), "Budget")
            .when(yes(m.isin(*EXOTIC_MAKES)), "Premium")
            .when(yes(m.isin(*GERMAN_PREMIUM) & (y >= 2020)), "Mid-Range")
            .otherwise("Affordable"))


def price_bucket(price: Column | str) -> Column:
    """Audit price bucket label; null price gives null."""
    p = _col(price)
    chain = F.when(p.isNull(), F.lit(None).cast("string"))
    for label, upper in PRICE_BUCKETS:
        chain = chain.when(p < upper, label) if upper is not None else chain.otherwise(label)
    return chain
