"""A minimal writer of SAS transport (XPORT version 5) files, used to make test inputs for the SAS reader."""

from __future__ import annotations

import math
import struct


def _ibm(value: float | None) -> bytes:
    """An IEEE double as an 8-byte IBM hexadecimal float; None or NaN as the SAS missing value."""
    if value is None or (isinstance(value, float) and math.isnan(value)):
        return b"." + b"\x00" * 7
    if value == 0:
        return b"\x00" * 8
    sign = 0x80 if value < 0 else 0
    v = abs(value)
    exp = math.floor(math.log(v, 16)) + 1
    while 16 ** (exp - 1) > v:
        exp -= 1
    while 16 ** exp <= v:
        exp += 1
    mantissa = int(round(v / 16 ** exp * 2 ** 56))
    if mantissa >= 2 ** 56:
        mantissa >>= 4
        exp += 1
    return bytes([sign | (exp + 64)]) + mantissa.to_bytes(7, "big")


def _pad(data: bytes) -> bytes:
    return data + b" " * ((-len(data)) % 80)


def _rec(text: str) -> bytes:
    return text.encode("ascii").ljust(80)


def write_xport(path: str, columns: list[tuple[str, str, int]], rows: list[tuple], name: str = "ARRIVALS") -> None:
    """Write ``rows`` with ``columns`` given as (name, 'num' or 'char', byte length)."""
    stamp = "01JAN16:00:00:00"
    out = [_rec("HEADER RECORD*******LIBRARY HEADER RECORD!!!!!!!000000000000000000000000000000"),
           _rec("SAS     SAS     SASLIB  9.1     Linux" + " " * 27 + stamp), _rec(stamp),
           _rec("HEADER RECORD*******MEMBER  HEADER RECORD!!!!!!!000000000000000001600000000140"),
           _rec("HEADER RECORD*******DSCRPTR HEADER RECORD!!!!!!!000000000000000000000000000000"),
           _rec("SAS     " + name.ljust(8) + "SASDATA 9.1     Linux   " + " " * 24 + stamp),
           _rec(stamp + " " * 16 + " " * 40 + "DATA    "),
           _rec(f"HEADER RECORD*******NAMESTR HEADER RECORD!!!!!!!000000{len(columns):04d}00000000000000000000")]
    names, pos = b"", 0
    for i, (col, kind, length) in enumerate(columns):
        names += struct.pack(">hhhh8s40s8shhh2s8shhl52s", 1 if kind == "num" else 2, 0, length, i + 1,
                             col.encode().ljust(8), b" " * 40, b" " * 8, 0, 0, 0, b"  ", b" " * 8, 0, 0, pos,
                             b"\x00" * 52)
        pos += length
    body = b"".join(out) + _pad(names)
    body += _rec("HEADER RECORD*******OBS     HEADER RECORD!!!!!!!000000000000000000000000000000")
    data = b""
    for row in rows:
        for (col, kind, length), value in zip(columns, row):
            data += _ibm(value) if kind == "num" else (value or "").encode("latin-1").ljust(length)[:length]
    with open(path, "wb") as fh:
        fh.write(body + _pad(data))
