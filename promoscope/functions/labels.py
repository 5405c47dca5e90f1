"""Canonical labels of the campaign's categorical columns, as column expressions.

Raw text arrives with case and white-space variants and a few alternative spellings.
Matching trims, lower-cases and looks the text up in an alias map; unknown text maps
to null. Everything stays inside Spark's code-generated expressions.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical levels in ascending order. 'Surburban' is the canonical (sic) spelling.
ZIP_LEVELS = ["Rural", "Surburban", "Urban"]
CHANNEL_LEVELS = ["Multichannel", "Phone", "Web"]
OFFER_LEVELS = ["Buy One Get One", "Discount", "No Offer"]

# Lower-cased accepted spellings and the canonical label each maps to.
ZIP_ALIASES = {
    "urban": "Urban",
    "surburban": "Surburban",
    "suburban": "Surburban",
    "rural": "Rural",
}
CHANNEL_ALIASES = {
    "web": "Web",
    "phone": "Phone",
    "multichannel": "Multichannel",
    "multi-channel": "Multichannel",
}
OFFER_ALIASES = {
    "buy one get one": "Buy One Get One",
    "bogo": "Buy One Get One",
    "discount": "Discount",
    "no offer": "No Offer",
}

ALIASES = {"zip_code": ZIP_ALIASES, "channel": CHANNEL_ALIASES, "offer": OFFER_ALIASES}
LEVELS = {"zip_code": ZIP_LEVELS, "channel": CHANNEL_LEVELS, "offer": OFFER_LEVELS}

# The nine treatments (offer, channel) in ascending order of their joint label.
TREATMENTS = [(o, c) for o in OFFER_LEVELS for c in CHANNEL_LEVELS]
TREATMENT_SEP = " | "
TREATMENT_LABELS = [f"{o}{TREATMENT_SEP}{c}" for o, c in TREATMENTS]


def _map_literal(mapping: dict) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def canonical(col: Column | str, kind: str) -> Column:
    """Canonical label of a raw text column, null when null or unknown."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_element_at(_map_literal(ALIASES[kind]), F.lower(F.trim(c)))


def treatment_label(offer: Column | str = "offer", channel: Column | str = "channel") -> Column:
    """Joint treatment label 'offer | channel'; null when either part is null."""
    o = F.col(offer) if isinstance(offer, str) else offer
    ch = F.col(channel) if isinstance(channel, str) else channel
    return F.concat(o, F.lit(TREATMENT_SEP), ch)


def split_treatment(label: Column | str = "treatment") -> tuple[Column, Column]:
    """Offer and channel parts of a joint label, split at the first separator."""
    t = F.col(label) if isinstance(label, str) else label
    pos = F.instr(t, TREATMENT_SEP)
    offer = F.when(pos > 0, t.substr(F.lit(1), pos - F.lit(1)))
    channel = F.when(pos > 0, t.substr(pos + F.lit(len(TREATMENT_SEP)), F.lit(1 << 30)))
    return offer, channel


def level_slug(level: str) -> str:
    """Lower-case identifier form of a level, for column names."""
    return {"Buy One Get One": "bogo", "No Offer": "none"}.get(level, level.lower())
