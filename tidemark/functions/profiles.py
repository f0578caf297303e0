"""Fields of profile texts, which are comma-separated ``Name=value`` parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.text import lower_text


def profile_field(profile: Column, name: str) -> Column:
    """The text after ``name=`` in the first part that starts so after leading spaces, else null."""
    start = f"{name}="
    found = F.get(F.filter(F.split(profile, ","), lambda part: F.ltrim(part).startswith(start)), F.lit(0))
    return F.substring(F.ltrim(found), len(start) + 1, 1 << 30)


def email_domain(profile: Column) -> Column:
    """The domain of a profile's email address in lower case, empty without one; null for a null profile."""
    email = profile_field(profile, "Email")
    domain = F.when(email.contains("@"), F.trim(lower_text(F.substring_index(email, "@", -1)))).otherwise("")
    return F.when(profile.isNotNull(), domain)
