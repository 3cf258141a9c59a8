"""The two rule sets ("profiles") the warehouse can cleanse with.

``batch`` follows the nightly full-refresh procedures; ``event`` follows the
file-arrival loader. They differ in how unknown codes are labelled, how much
whitespace is trimmed, column names and the type of a derived price.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Profile:
    name: str
    # True: rows without a customer id are dropped before deduplication.
    drop_null_customer_ids: bool
    # "spaces" trims U+0020 only; "whitespace" trims every Unicode white space.
    trim: str
    marital_status_codes: dict = field(default_factory=dict)
    customer_gender_codes: dict = field(default_factory=dict)
    customer_default: str = "n/a"
    erp_gender_codes: dict = field(default_factory=dict)
    erp_gender_default: str = "n/a"
    product_line_codes: dict = field(default_factory=dict)
    product_line_default: str = "n/a"
    # "integer": derived price is the truncated quotient; "double": exact quotient.
    price_division: str = "integer"
    business_names: bool = False


# Code maps: trimmed, upper-cased source code -> label.
MARITAL_STATUS = {"S": "Single", "M": "Married"}
CRM_GENDER = {"F": "Female", "M": "Male"}
ERP_GENDER = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
PRODUCT_LINES_BATCH = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
PRODUCT_LINES_EVENT = {"M": "Mountain", "R": "Road"}
# Country aliases: trimmed value -> country name; blank or NULL -> "n/a".
COUNTRY_ALIASES = {"DE": "Germany", "US": "United States", "USA": "United States"}
NOT_AVAILABLE = "n/a"

BATCH = Profile(
    name="batch",
    drop_null_customer_ids=True,
    trim="spaces",
    marital_status_codes=MARITAL_STATUS,
    customer_gender_codes=CRM_GENDER,
    customer_default=NOT_AVAILABLE,
    erp_gender_codes=ERP_GENDER,
    erp_gender_default=NOT_AVAILABLE,
    product_line_codes=PRODUCT_LINES_BATCH,
    product_line_default=NOT_AVAILABLE,
    price_division="integer",
    business_names=False,
)

EVENT = Profile(
    name="event",
    drop_null_customer_ids=False,
    trim="whitespace",
    marital_status_codes=MARITAL_STATUS,
    customer_gender_codes=CRM_GENDER,
    customer_default="Unknown",
    erp_gender_codes=ERP_GENDER,
    erp_gender_default=NOT_AVAILABLE,
    product_line_codes=PRODUCT_LINES_EVENT,
    product_line_default="Other",
    price_division="double",
    business_names=True,
)

PROFILES = {"batch": BATCH, "event": EVENT}


def get_profile(profile: "str | Profile") -> Profile:
    if isinstance(profile, Profile):
        return profile
    return PROFILES[profile]
