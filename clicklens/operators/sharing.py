"""A copy of the weblog detail without client addresses.

Addresses and sessions are replaced by keyed hashes (HMAC-SHA256).  There are
only some four billion IPv4 addresses, so a plain hash could be undone by
hashing all of them; without the secret the keyed hash cannot.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASH_BLOCK_BYTES = 64

# Columns that can hold names or search terms.
LEFT_OUT = ["http_referer", "ref_query"]


def _padded_keys(secret: bytes) -> tuple[bytes, bytes]:
    """The secret as HMAC's inner and outer key blocks."""
    key = hashlib.sha256(secret).digest() if len(secret) > HASH_BLOCK_BYTES else secret
    key = key.ljust(HASH_BLOCK_BYTES, b"\0")
    return bytes(b ^ 0x36 for b in key), bytes(b ^ 0x5C for b in key)


def keyed_hash(text: Column, inner: Column, outer: Column) -> Column:
    """HMAC-SHA256 of a text in lower-case hex; NULL stays NULL."""
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(text, "UTF-8")), 256))), 256)


def shareable_detail(detail: DataFrame, secret: bytes) -> DataFrame:
    """The detail with ``client`` and ``visit`` in place of address and session.

    Equal texts get equal stand-ins, under the same secret in every run.  The
    secret reaches the tasks as a value of a one-row table, so neither the
    result nor the plan text that Spark logs holds it.
    """
    if not secret:
        raise ValueError("the secret is empty")
    keys = detail.sparkSession.createDataFrame([tuple(map(bytearray, _padded_keys(secret)))], "i BINARY, o BINARY")
    inner, outer = keys.select("i").scalar(), keys.select("o").scalar()
    stand_ins = {
        "remote_addr": keyed_hash(F.concat(F.lit("client "), F.col("remote_addr")), inner, outer).alias("client"),
        "remote_user": keyed_hash(F.concat(F.lit("visit "), F.col("remote_user")), inner, outer).alias("visit"),
    }
    return detail.select(*[stand_ins.get(c, F.col(c)) for c in detail.columns if c not in LEFT_OUT])
