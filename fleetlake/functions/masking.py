"""Role-based masking of identifying vehicle columns.

Only the admin role sees VIN and registration number.  Every other role,
and a missing or empty one, sees a fixed mask even where the stored value is
NULL.  The role is compared ignoring case and surrounding white space.  The
role is a literal, so Catalyst folds the test away and a masked read costs
nothing at scale.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ADMIN_ROLE = "accountadmin"
# Masks shown to non-admin readers: twelve asterisks for the VIN, six for
# the registration number.
VIN_MASK = "************"
REGISTRATION_MASK = "******"


def is_admin(role: str | None) -> bool:
    return role is not None and role.strip().lower() == ADMIN_ROLE


def mask_vin(value: Column, role: str | None) -> Column:
    return value if is_admin(role) else F.lit(VIN_MASK)


def mask_registration(value: Column, role: str | None) -> Column:
    return value if is_admin(role) else F.lit(REGISTRATION_MASK)


def masked(df: DataFrame, role: str | None) -> DataFrame:
    """Apply the masking policies to any table that carries the columns.

    Apply it before any view or filter so that they see masked values.
    """
    policies = {}
    if "vin" in df.columns:
        policies["vin"] = mask_vin(F.col("vin"), role)
    if "registration_no" in df.columns:
        policies["registration_no"] = mask_registration(F.col("registration_no"), role)
    return df.withColumns(policies) if policies else df
