"""Reading stored members of ZIP files by byte ranges, without extracting them."""

from __future__ import annotations

import struct
from typing import NamedTuple

END, END64, LOCATOR64 = b"PK\x05\x06", b"PK\x06\x06", b"PK\x06\x07"
ENTRY, LOCAL = b"PK\x01\x02", b"PK\x03\x04"
FULL16, FULL32 = 0xFFFF, 0xFFFFFFFF


class Member(NamedTuple):
    name: str
    stored: bool
    size: int
    header: int


def read_at(file, start: int, size: int) -> bytes:
    file.seek(start)
    data = file.read(size)
    if len(data) != size:
        raise ValueError(f"the file ends before {start + size} bytes")
    return data


def _directory(file) -> tuple[int, int]:
    """Position and size of the central directory."""
    total = file.size()
    tail_at = max(0, total - 22 - FULL16)
    tail = read_at(file, tail_at, total - tail_at)
    at = tail.rfind(END)
    # A comment may hold the signature; the record's own comment must end the file.
    while at >= 0 and at + 22 + int.from_bytes(tail[at + 20:at + 22], "little") != len(tail):
        at = tail.rfind(END, 0, at)
    if at < 0:
        raise ValueError("not a ZIP file")
    entries, size, start = struct.unpack_from("<HII", tail, at + 10)
    if entries == FULL16 or size == FULL32 or start == FULL32:
        signature, _, record = struct.unpack("<4sIQ", read_at(file, tail_at + at - 20, 16))
        if signature != LOCATOR64:
            raise ValueError("the ZIP64 directory is missing")
        record = read_at(file, record, 56)
        if record[:4] != END64:
            raise ValueError("the ZIP64 directory is damaged")
        size, start = struct.unpack_from("<QQ", record, 40)
    return start, size


def members(file) -> dict[str, Member]:
    """The members that the central directory of an open file lists, by name."""
    start, size = _directory(file)
    data, at, found = read_at(file, start, size), 0, {}
    while at < size:
        if data[at:at + 4] != ENTRY:
            raise ValueError("the ZIP directory is damaged")
        method, packed, full = struct.unpack_from("<H8xII", data, at + 10)
        names, extras, comments = struct.unpack_from("<HHH", data, at + 28)
        header = int.from_bytes(data[at + 42:at + 46], "little")
        name = data[at + 46:at + 46 + names].decode()
        extra, end = at + 46 + names, at + 46 + names + extras
        while extra + 4 <= end:
            kind, length = struct.unpack_from("<HH", data, extra)
            if kind == 1:  # 64-bit values, only of the fields that are full
                wide = iter(struct.unpack_from(f"<{length // 8}Q", data, extra + 4))
                full = next(wide) if full == FULL32 else full
                packed = next(wide) if packed == FULL32 else packed
                header = next(wide) if header == FULL32 else header
            extra += 4 + length
        found[name] = Member(name, method == 0, packed, header)
        at = end + comments
    return found


def data_start(file, member: Member) -> int:
    """Where the bytes of a stored member begin in the file."""
    if not member.stored:
        raise ValueError(f"{member.name} is compressed and can't be read by ranges")
    head = read_at(file, member.header, 30)
    if head[:4] != LOCAL:
        raise ValueError(f"the header of {member.name} is damaged")
    return member.header + 30 + sum(struct.unpack_from("<HH", head, 26))
