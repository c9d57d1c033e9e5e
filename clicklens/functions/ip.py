"""IPv4 addresses as unsigned 32-bit numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four dot-separated decimal octets; leading zeros are allowed.
_DOTTED_QUAD = r"^0*[0-9]{1,3}\.0*[0-9]{1,3}\.0*[0-9]{1,3}\.0*[0-9]{1,3}$"


def ip_number(ip: Column) -> Column:
    """The address as a BIGINT in [0, 2^32), NULL unless a valid dotted quad.

    One regular expression checks the shape; the octets come from a split,
    so each row is matched once.
    """
    parts = F.split(ip, r"\.")
    octets = [F.get(parts, i).try_cast("decimal(38,0)").cast("bigint") for i in range(4)]
    valid = F.coalesce(ip.rlike(_DOTTED_QUAD), F.lit(False))
    for o in octets:
        valid = valid & (o <= 255)
    number = octets[0] * 16777216 + octets[1] * 65536 + octets[2] * 256 + octets[3]
    return F.when(valid, number)
