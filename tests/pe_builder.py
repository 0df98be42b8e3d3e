"""Builds small Portable Executable images (headers and tables only, no code) for tests.

Layout: a 64-byte DOS header pointing at the PE header at 0x80, the COFF and optional headers,
the section table, then one data section at file offset 0x400 (RVA 0x1000) holding the import
and export tables. Extra sections are empty. Every image is made up for the tests.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass, field

DATA_RVA = 0x1000
DATA_OFFSET = 0x400


@dataclass
class Library:
    name: str
    symbols: list = field(default_factory=list)  # str for by-name, int for by-ordinal
    lookup_table: bool = True


@dataclass
class Exports:
    names: list = field(default_factory=list)  # (name, slot index)
    functions: list = field(default_factory=list)  # addresses (0 for an empty slot)


def build(
    machine: int = 0x14C,
    characteristics: int = 0x0102,
    subsystem: int = 2,
    pe_plus: bool = False,
    libraries: list[Library] | None = None,
    exports: Exports | None = None,
    extra_sections: list[str] | None = None,
) -> bytes:
    libraries = libraries or []
    width = 8 if pe_plus else 4
    flag = 1 << (width * 8 - 1)
    data = bytearray()

    def rva() -> int:
        return DATA_RVA + len(data)

    def put(b: bytes) -> int:
        at = rva()
        data.extend(b)
        return at

    def align() -> None:
        while len(data) % 8:
            data.append(0)

    # Imports: descriptors first (reserved), then tables and strings.
    import_rva = 0
    if libraries:
        import_rva = rva()
        data.extend(b"\x00" * 20 * (len(libraries) + 1))
        descriptors = []
        for lib in libraries:
            name_rva = put(lib.name.encode() + b"\x00")
            align()
            entries = []
            for sym in lib.symbols:
                if isinstance(sym, int):
                    entries.append(flag | sym)
                else:
                    hint = put(struct.pack("<H", 0) + sym.encode() + b"\x00")
                    align()
                    entries.append(hint)
            fmt = "<Q" if pe_plus else "<I"
            table = b"".join(struct.pack(fmt, e) for e in entries) + b"\x00" * width
            ilt = put(table) if lib.lookup_table else 0
            iat = put(table)
            descriptors.append((ilt, name_rva, iat))
        for i, (ilt, name_rva, iat) in enumerate(descriptors):
            off = import_rva - DATA_RVA + 20 * i
            data[off : off + 20] = struct.pack("<IIIII", ilt, 0, 0, name_rva, iat)

    export_rva = 0
    if exports is not None:
        align()
        export_rva = rva()
        data.extend(b"\x00" * 40)
        functions_rva = put(b"".join(struct.pack("<I", a) for a in exports.functions))
        name_rvas = [put(n.encode() + b"\x00") for n, _ in exports.names]
        align()
        names_rva = put(b"".join(struct.pack("<I", r) for r in name_rvas))
        ordinals_rva = put(b"".join(struct.pack("<H", s) for _, s in exports.names))
        off = export_rva - DATA_RVA
        data[off + 16 : off + 40] = struct.pack(
            "<IIIIII", 1, len(exports.functions), len(exports.names), functions_rva, names_rva,
            ordinals_rva,
        )

    sections = [(b".rdata", DATA_RVA, len(data), DATA_OFFSET, len(data))]
    va = DATA_RVA + ((len(data) + 0xFFF) // 0x1000) * 0x1000
    for name in extra_sections or []:
        sections.append((name.encode(), va, 0x100, 0, 0))
        va += 0x1000

    opt_size = 240 if pe_plus else 224
    h = 0x80
    image = bytearray(DATA_OFFSET + len(data))
    image[0:2] = b"MZ"
    image[0x3C:0x40] = struct.pack("<I", h)
    image[h : h + 4] = b"PE\x00\x00"
    image[h + 4 : h + 24] = struct.pack("<HHIIIHH", machine, len(sections), 0, 0, 0, opt_size, characteristics)
    o = h + 24
    image[o : o + 2] = struct.pack("<H", 0x20B if pe_plus else 0x10B)
    image[o + 68 : o + 70] = struct.pack("<H", subsystem)
    dirs = o + (112 if pe_plus else 96)
    image[dirs - 4 : dirs] = struct.pack("<I", 16)
    image[dirs : dirs + 8] = struct.pack("<II", export_rva, 40 if export_rva else 0)
    image[dirs + 8 : dirs + 16] = struct.pack("<II", import_rva, 20 * (len(libraries) + 1) if import_rva else 0)
    pos = o + opt_size
    assert pos + 40 * len(sections) <= DATA_OFFSET, "too many sections for the header area"
    for name, sva, vsize, rptr, rsize in sections:
        image[pos : pos + 40] = struct.pack("<8sIIII", name, vsize, sva, rsize, rptr) + b"\x00" * 16
        pos += 40
    image[DATA_OFFSET:] = data
    return bytes(image)
