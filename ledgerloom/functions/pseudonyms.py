"""Stable pseudonyms for people, computed in the JVM from a secret."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import folded

BLOCK = 64


def pseudonym(identity: Column, secret: str) -> Column:
    """A pseudonym that is the same for identities equal after trimming and
    lower-casing, and that can't be found from an identity without ``secret``.
    Null stays null.

    It is ``p-`` and the HMAC-SHA-256 of the identity, in hexadecimal. The plan
    of a query holds two keys made from the secret, so plans and event logs of
    such a job belong with the secret, not with the data.
    """
    if not secret:
        raise ValueError("the secret must not be empty")
    # A digest keeps a long secret within one block and the secret itself out of the plan.
    key = hashlib.sha256(secret.encode()).digest().ljust(BLOCK, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    first = F.unhex(F.sha2(F.concat(inner, folded(identity).cast("binary")), 256))
    return F.concat(F.lit("p-"), F.sha2(F.concat(outer, first), 256))
