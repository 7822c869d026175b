"""Customer identity resolution and hash keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderwell.functions.text import blank_to_null


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def customer_identity(username="buyer_username", phone="phone_number", order_id="order_id") -> Column:
    """Trimmed username, else ``phone_`` + trimmed phone, else ``guest_`` + order id.

    NULL only when all three are missing.
    """
    return F.coalesce(
        blank_to_null(username),
        F.concat(F.lit("phone_"), blank_to_null(phone)),
        F.concat(F.lit("guest_"), _col(order_id)),
    )


def is_guest(username="buyer_username") -> Column:
    """True when the username is missing or blank (phone and order-id identities)."""
    return blank_to_null(username).isNull()


def hash_key(*parts: Column | str, null_as: str = "") -> Column:
    """Lower-case hex MD5 of the parts joined by ``|``, NULL parts read as ``null_as``."""
    return F.md5(F.concat_ws("|", *[F.coalesce(_col(p), F.lit(null_as)) for p in parts]))
