"""Canonical spellings of the categorical fields."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.text import has_value, collapse_whitespace, title_case

Vocabulary = Mapping[str, Sequence[str]]

# Each canonical label, mapped to the synonyms and typos that point-of-sale (POS) systems send for it.
STATUSES: Vocabulary = {"Completed": (), "Returned": (), "Canceled": ("cancelled",)}
STORE_TYPES: Vocabulary = {
    "Shopping Center": (),
    "City Center": (),
    "Outlet": (),
    "Luxury Mall": (),
}
PAYMENT_METHODS: Vocabulary = {
    "Bargeld": (),
    "Kreditkarte": (),
    "Gutschein": (),
    "EC-Karte": ("ec karte",),
    "Mobile Zahlung": ("mobil zahlung",),
}
LOYALTY_TIERS: Vocabulary = {
    "Bronze": (),
    "Silber": ("silver",),
    "Gold": (),
    "Platin": ("platinum",),
}


def canonical_label(text: Column, vocabulary: Vocabulary) -> Column:
    """Map the cleaned text to its canonical label, ignoring case. Unmatched values are returned in title case."""
    labels = {
        spelling.lower(): label
        for label, synonyms in vocabulary.items()
        for spelling in (label, *synonyms)
    }
    label_map = F.create_map(
        *(F.lit(item) for entry in labels.items() for item in entry)
    )
    normalized = collapse_whitespace(text)
    canonical = F.coalesce(
        F.try_element_at(label_map, F.lower(normalized)), title_case(normalized)
    )
    return F.when(text.isin(*vocabulary), text).when(has_value(text), canonical)
