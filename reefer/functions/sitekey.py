"""Plant keys from site coordinates and back.

A plant key is the URL-safe base64 text, without padding, of the latitude
and longitude packed as two big-endian IEEE doubles (16 bytes, 22
characters).  Both directions stay inside the JVM: the double's bit pattern
comes from ``java.lang.Double`` through ``reflect``.  Call them on distinct
sites and join the result back; the reflective call is not code-generated.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reefer.functions.columns import col


def _double_hex(x) -> Column:
    bits = F.reflect(F.lit("java.lang.Double"), F.lit("doubleToLongBits"), col(x).cast("double"))
    return F.lpad(F.hex(bits.cast("bigint")), 16, "0")


def encode_site(lat, lon) -> Column:
    """URL-safe unpadded base64 of (lat, lon) as big-endian doubles; NULL if either is NULL."""
    raw = F.base64(F.unhex(F.concat(_double_hex(lat), _double_hex(lon))))
    return F.regexp_replace(F.translate(raw, "+/", "-_"), "[=\\r\\n]", "")


def _hex_double(h) -> Column:
    bits = F.conv(h, 16, -10).cast("bigint")
    return F.reflect(F.lit("java.lang.Double"), F.lit("longBitsToDouble"), bits).cast("double")


def decode_site(key) -> tuple[Column, Column]:
    """(latitude, longitude) from a plant key; NULLs unless it decodes to exactly 16 bytes."""
    k = col(key)
    padded = F.rpad(k, ((F.length(k) + 3) / 4).cast("int") * 4, "=")
    std = F.translate(padded, "-_", "+/")
    valid = k.rlike("^[A-Za-z0-9_-]*$") & (F.length(k) % 4 != 1)
    raw = F.when(valid, F.try_to_binary(std, F.lit("base64")))
    hx = F.hex(raw)
    ok = F.length(hx) == 32
    lat = F.when(ok, _hex_double(F.substring(hx, 1, 16)))
    lon = F.when(ok, _hex_double(F.substring(hx, 17, 16)))
    return lat, lon
