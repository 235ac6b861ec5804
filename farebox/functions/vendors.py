"""Ride-hail licence ids, company names and per-trip flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Licence id -> company, lower case as used in store paths.
LISTED_VENDORS = {"HV0002": "juno", "HV0003": "uber", "HV0004": "via", "HV0005": "lyft"}

# Licence id -> company, capitalised as shown in reports.
COMPANY_DISPLAY_NAMES = {"HV0002": "Juno", "HV0003": "Uber", "HV0004": "Via", "HV0005": "Lyft"}


def _map_lookup(mapping: dict[str, str], key: Column) -> Column:
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), key)


def is_listed_vendor(vendor_id: Column | str = "vendor_id") -> Column:
    """True only for the four known licence ids, compared exactly (case and spaces matter)."""
    c = F.col(vendor_id) if isinstance(vendor_id, str) else vendor_id
    return c.isin(*LISTED_VENDORS)


def company_of(vendor_id: Column | str = "vendor_id") -> Column:
    """Lower-case company of a licence id; null for unlisted ids."""
    c = F.col(vendor_id) if isinstance(vendor_id, str) else vendor_id
    return _map_lookup(LISTED_VENDORS, c)


def company_display_name(vendor_id: Column | str = "vendor_id") -> Column:
    """Capitalised company of a licence id; null for unlisted ids."""
    c = F.col(vendor_id) if isinstance(vendor_id, str) else vendor_id
    return _map_lookup(COMPANY_DISPLAY_NAMES, c)


def vendor_name(vendor_id: str = "vendor_id") -> Column:
    """Capitalised company of a licence id; ``Unknown Vendor (<id>)`` for unlisted ids."""
    return F.coalesce(company_display_name(vendor_id), F.concat(F.lit("Unknown Vendor ("), F.col(vendor_id), F.lit(")")))


def is_shared(request_flag: str = "shared_request_flag", match_flag: str = "shared_match_flag") -> Column:
    """A shared ride: either flag is exactly ``Y``. Null is never ``Y``, so the result is never null."""
    return F.coalesce(F.col(request_flag) == "Y", F.lit(False)) | F.coalesce(
        F.col(match_flag) == "Y", F.lit(False)
    )


def tip_class(tips: Column | str = "tips") -> Column:
    """``tipped`` for tips > 0, ``untipped`` for tips = 0; null for negative or null tips."""
    c = F.col(tips) if isinstance(tips, str) else tips
    return F.when(c > 0, F.lit("tipped")).when(c == 0, F.lit("untipped"))
