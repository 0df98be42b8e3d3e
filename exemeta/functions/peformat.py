"""Bounds-checked reader for the header fields of Windows Portable Executable images.

This is the per-object helper behind :func:`exemeta.functions.pe.decode_pe`. It reads only the
structures the metadata columns need (signatures, COFF and optional headers, the section table,
the import and export directories) and never executes or maps the image. Every offset is checked
against the buffer, and import tables that overlap are counted together, so time and memory stay in
proportion to the content. Damaged or hostile input yields a partial result or a ``parse_error``
status, never an exception or a hang.

An object need not be at hand as a whole. :class:`Parts` stands in for its bytes and gets each block when
the decoder first looks at it.

All derived features (architecture, file type, the driver test, counts) are Spark expressions
over the struct this module fills; the code here only turns bytes into raw fields.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Callable, Iterator

import numpy as np

EMPTY = "empty"
PARSE_ERROR = "parse_error"
OK = "ok"

# Optional header magic values: PE32 and PE32+ (the latter has 64-bit lookup entries).
MAGIC_PE32 = 0x10B
MAGIC_PE32_PLUS = 0x20B

# struct formats (plain strings, so the module can be shipped to executors by value).
_U16 = "<H"
_U32 = "<I"
_U64 = "<Q"
_SECTION = "<8sIIII12xI"  # name, virtual size, virtual address, raw size, raw pointer, flags
_EXECUTABLE = 0x20000000
_DESCRIPTOR = "<IIIII"  # lookup table, time stamp, forwarder chain, name, address table
_EXPORT_DIR = "<IIIIII"  # from +16: base, functions, names, address/name/ordinal table RVAs

# A name of up to this many bytes is always read. Longer names may take as many bytes together as the
# image and _LONG_NAMES, each place in the content counting once. Only long names that are tails of each
# other can take more; the rest of them then counts as unreadable.
_SHORT_NAME = 255
_LONG_NAMES = 64 << 20

# An image has at most a quarter as many import entries as bytes, unless its tables overlap. Symbols are
# listed up to that and this many more, and import lists digested up to so many bytes.
_SHARED_SYMBOLS = 1_000_000
_MOST_DIGESTED = 4 << 30


class Parts(bytearray):
    """An object's bytes, fetched block by block as they are needed.

    ``read(start, length)`` gets a range of the object. Blocks not fetched yet are zeros that take no memory.
    """

    BLOCK = 1 << 16

    def __init__(self, size: int, read: Callable[[int, int], bytes]):
        super().__init__(size)
        self.read, self.received, self.missing = read, 0, bytearray(b"\x01") * -(-size // self.BLOCK)

    def need(self, start: int, end: int) -> None:
        """Fetch the missing blocks of a range, neighbours in one request."""
        first, last = max(start, 0) // self.BLOCK, -(-min(end, len(self)) // self.BLOCK)
        while (first := self.missing.find(1, first, last)) >= 0:
            past = self.missing.find(0, first, last)
            past = last if past < 0 else past
            at = first * self.BLOCK
            length = min(past * self.BLOCK, len(self)) - at
            got = self.read(at, length)
            self.received += len(got)
            if len(got) != length:
                raise OSError(f"{len(got)} of {length} bytes at {at}")
            self[at : at + length] = got
            self.missing[first:past] = bytes(past - first)
            first = past


def _need(data: bytes | Parts, start: int, length: int) -> None:
    if isinstance(data, Parts):
        data.need(start, start + length)


def header_status(data: bytes | Parts) -> tuple[str, int]:
    """Return (status, PE header offset) using only the signature and header-extent rules."""
    n = len(data)
    if n == 0:
        return EMPTY, -1
    _need(data, 0, 0x40)
    if n < 0x40 or data[0:2] != b"MZ":
        return PARSE_ERROR, -1
    h = struct.unpack_from(_U32, data, 0x3C)[0]
    if h + 24 > n:
        return PARSE_ERROR, -1
    _need(data, h, 24)
    if data[h : h + 4] != b"PE\x00\x00":
        return PARSE_ERROR, -1
    size_opt = struct.unpack_from(_U16, data, h + 20)[0]
    if h + 24 + size_opt > n:
        return PARSE_ERROR, -1
    _need(data, h, 24 + size_opt)
    return OK, h


def _section_table(data: bytes | Parts, h: int) -> list[tuple]:
    """The section table's entries that lie wholly inside the content."""
    count = struct.unpack_from(_U16, data, h + 6)[0]
    start = h + 24 + struct.unpack_from(_U16, data, h + 20)[0]
    _need(data, start, 40 * count)
    return [struct.unpack_from(_SECTION, data, at) for at in range(start, len(data) - 39, 40)[:count]]


def section_entropies(data: bytes | None) -> list[dict] | None:
    """Per section: its place from 1, name, stored bytes, their entropy in bits a byte, and if it is code.

    Bytes between neighbouring section ends are counted once, however many sections overlap there.
    """
    if data is None:
        return None
    status, h = header_status(data)
    table = _section_table(data, h) if status == OK else []
    if not table:
        return []
    starts = np.minimum([s[4] for s in table], len(data))
    ends = np.minimum(starts + np.array([s[3] for s in table]), len(data))
    bounds = np.unique([*starts, *ends])
    part = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)) * 256
    part += np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]]
    counts = np.zeros((len(bounds), 256), np.int64)
    counts[1:] = np.bincount(part, minlength=256 * (len(bounds) - 1)).reshape(-1, 256)
    np.cumsum(counts, axis=0, out=counts)
    found = []
    for i, (section, start, end) in enumerate(zip(table, starts.tolist(), ends.tolist())):
        times = counts[np.searchsorted(bounds, end)] - counts[np.searchsorted(bounds, start)]
        share = times[times > 0] / max(end - start, 1)
        found.append({
            "position": i + 1, "section_name": _text(section[0].rstrip(b"\x00")), "stored_bytes": end - start,
            "entropy": abs(float((share * np.log2(share)).sum())), "executable": bool(section[5] & _EXECUTABLE),
        })
    return found


class _Image:
    """Section-aware view of one image's bytes for RVA to file offset translation."""

    __slots__ = ("data", "encoding", "long_left", "n", "names", "need", "ordinal", "sections", "symbols_left")

    def __init__(self, data: bytes | Parts, sections: list[tuple[int, int, int, int]], encoding: str, ordinal: str):
        self.data = data
        self.encoding = encoding
        self.ordinal = ordinal
        self.n = len(data)
        self.names: dict[int, str | None] = {}
        self.long_left = self.n + _LONG_NAMES
        self.symbols_left = self.n // 4 + _SHARED_SYMBOLS
        self.need = data.need if isinstance(data, Parts) else None
        self.sections = sections

    def offset(self, rva: int) -> int:
        """File offset of an RVA, or -1 when it maps outside the buffer."""
        for va, vsize, rsize, rptr in self.sections:
            if va <= rva < va + max(vsize, rsize):
                off = rva - va + rptr
                return off if 0 <= off < self.n else -1
        return rva if 0 <= rva < self.n else -1

    def u32(self, off: int) -> int | None:
        return struct.unpack_from(_U32, self.data, off)[0] if 0 <= off and off + 4 <= self.n else None

    def name(self, off: int) -> str | None:
        """The string at an offset, up to its NUL or the end of the content; None if there is none.

        Each place is read once, however many entries point to it.
        """
        if off not in self.names:
            raw = self._string(off) if 0 <= off < self.n else None
            self.names[off] = None if raw is None else _text(raw, self.encoding)
        return self.names[off]

    def _string(self, off: int) -> bytes | None:
        end = self._nul(off, min(self.n, off + _SHORT_NAME + 1))
        if end < 0 and off + _SHORT_NAME + 1 < self.n:
            end = self._nul(off, min(self.n, off + max(self.long_left, 0)))
            if end < 0 and off + self.long_left < self.n:
                self.long_left = 0
                return None
            self.long_left -= (self.n if end < 0 else end) - off
        return bytes(self.data[off : self.n if end < 0 else end])

    def _nul(self, start: int, end: int) -> int:
        """The first NUL of a range, or -1; fetches no block beyond it."""
        if self.need is None:
            return self.data.find(b"\x00", start, end)
        while start < end:
            stop = min(end, (start // Parts.BLOCK + 1) * Parts.BLOCK)
            self.need(start, stop)
            found = self.data.find(b"\x00", start, stop)
            if found >= 0:
                return found
            start = stop
        return -1


def _text(raw: bytes, encoding: str = "utf-8") -> str:
    return raw.decode(encoding, errors="replace")


def _count_tables(img: _Image, starts: set[int], width: int, entry_format: str, flag: int) -> dict[int, tuple[int, int]]:
    """Entries and ordinals from each table's start to its zero entry.

    Tables are read from the last to the first, and each stops where a later one begins, so no entry
    is read twice however many tables share it.
    """
    data, n = img.data, img.n
    counts: dict[int, tuple[int, int]] = {}
    for start in sorted(starts, reverse=True):
        entries = ordinals = 0
        at = start
        while at + width <= n:
            if at in counts:
                entries += counts[at][0]
                ordinals += counts[at][1]
                break
            if img.need:
                img.need(at, at + width)
            value = struct.unpack_from(entry_format, data, at)[0]
            if value == 0:
                break
            entries += 1
            ordinals += bool(value & flag)
            at += width
        counts[start] = (entries, ordinals)
    return counts


def _symbols(img: _Image, table: int, width: int, entry_format: str, flag: int) -> Iterator[str | None]:
    """Symbols of one table in order; an image whose tables overlap many times gets no more than fit."""
    while 0 <= table and table + width <= img.n and img.symbols_left > 0:
        if img.need:
            img.need(table, table + width)
        value = struct.unpack_from(entry_format, img.data, table)[0]
        if value == 0:
            break
        img.symbols_left -= 1
        yield img.ordinal % (value & 0xFFFF) if value & flag else img.name(img.offset((value & 0x7FFFFFFF) + 2))
        table += width


def _entry_layout(pe_plus: bool) -> tuple[int, str, int]:
    """Width, format and ordinal flag of lookup table entries."""
    return (8, _U64, 1 << 63) if pe_plus else (4, _U32, 1 << 31)


def _descriptors(img: _Image, dir_rva: int) -> Iterator[tuple[str | None, int]]:
    """Library name and table offset of the import descriptors up to the all-zero one."""
    pos = img.offset(dir_rva) if dir_rva else -1
    while 0 <= pos and pos + 20 <= img.n:
        if img.need:
            img.need(pos, pos + 20)
        fields = struct.unpack_from(_DESCRIPTOR, img.data, pos)
        pos += 20
        if not any(fields):
            break
        lookup, _, _, name_rva, address = fields
        table = img.offset(lookup) if lookup else -1
        if table < 0:
            table = img.offset(address) if address else -1
        yield img.name(img.offset(name_rva)) if name_rva else None, table


def _counted(img: _Image, found: list[tuple[str | None, int]], pe_plus: bool) -> list[dict]:
    """Libraries with the entries and ordinals of their tables."""
    counts = _count_tables(img, {t for _, t in found if t >= 0}, *_entry_layout(pe_plus))
    counts[-1] = (0, 0)
    return [{"library": library, "entries": counts[t][0], "ordinals": counts[t][1]} for library, t in found]


def _delay_imports(img: _Image, dir_rva: int, pe_plus: bool, image_base: int) -> list[dict]:
    """Delay-load descriptors up to the all-zero one, with the entries of their name tables.

    The old form of a descriptor holds addresses that include the image base.
    """
    found = []
    pos = img.offset(dir_rva) if dir_rva else -1
    while 0 <= pos and pos + 32 <= img.n:
        if img.need:
            img.need(pos, pos + 32)
        fields = struct.unpack_from("<8I", img.data, pos)
        pos += 32
        if not any(fields):
            break
        shift = 0 if fields[0] & 1 else image_base
        name, table = (img.offset(fields[i] - shift) if fields[i] else -1 for i in (1, 4))
        found.append((img.name(name), table))
    return _counted(img, found, pe_plus)


def _bound_libraries(img: _Image, dir_rva: int) -> list[str | None]:
    """Module names of the bound-import directory; names lie relative to its start."""
    base = pos = img.offset(dir_rva) if dir_rva else -1
    found = []
    while 0 <= pos and pos + 8 <= img.n:
        if img.need:
            img.need(pos, pos + 8)
        stamp, name, forwarders = struct.unpack_from("<IHH", img.data, pos)
        if not (stamp or name or forwarders):
            break
        found.append(img.name(base + name))
        pos += 8 * (1 + forwarders)
    return found


def _count_forwarded(img: _Image, dir_rva: int, dir_size: int) -> int:
    """Export address slots that point into the export directory, where the name of the real export lies."""
    base = img.offset(dir_rva) if dir_rva else -1
    if base < 0 or base + 40 > img.n:
        return 0
    count, table = (struct.unpack_from(_U32, img.data, base + at)[0] for at in (20, 28))
    at = img.offset(table) if table else -1
    count = min(count, (img.n - at) // 4) if at >= 0 else 0
    _need(img.data, at, 4 * count)
    slots = np.frombuffer(bytes(img.data[at : at + 4 * count]), "<u4")
    return int(((slots >= dir_rva) & (slots < dir_rva + dir_size)).sum())


def _count_exports(img: _Image, dir_rva: int) -> int:
    """Named exports plus unnamed function slots with a non-zero address."""
    base = img.offset(dir_rva)
    if base < 0 or base + 40 > img.n:
        return 0
    _need(img.data, base, 40)
    _, functions, names, functions_rva, names_rva, ordinals_rva = struct.unpack_from(_EXPORT_DIR, img.data, base + 16)
    n = img.n
    # Only entries that the name table has inside the content count, whatever the header claims.
    names_off = img.offset(names_rva) if names_rva else -1
    names = min(names, (n - names_off) // 4) if names_off >= 0 else 0
    named_slots = set()
    ord_off = img.offset(ordinals_rva) if ordinals_rva else -1
    if ord_off >= 0:
        count = min(names, (n - ord_off) // 2)
        _need(img.data, ord_off, 2 * count)
        named_slots.update(struct.unpack_from(_U16, img.data, ord_off + 2 * i)[0] for i in range(count))
    unnamed = 0
    fn_off = img.offset(functions_rva) if functions_rva else -1
    if fn_off >= 0:
        count = min(functions, (n - fn_off) // 4)
        _need(img.data, fn_off, 4 * count)
        for i in range(count):
            if i not in named_slots and struct.unpack_from(_U32, img.data, fn_off + 4 * i)[0] != 0:
                unnamed += 1
    return names + unnamed


def _opened(data: bytes | Parts, h: int, encoding: str, ordinal: str) -> tuple[_Image, dict, Callable[[int], tuple[int, int]]]:
    """The image with its header fields and a function giving each directory's RVA and size."""
    machine = struct.unpack_from(_U16, data, h + 4)[0]
    num_sections = struct.unpack_from(_U16, data, h + 6)[0]
    size_opt, characteristics = struct.unpack_from("<HH", data, h + 20)
    o = h + 24
    opt_end = o + size_opt
    magic = struct.unpack_from(_U16, data, o)[0] if size_opt >= 2 else None
    dirs_at = o + (112 if magic == MAGIC_PE32_PLUS else 96)
    dir_count = struct.unpack_from(_U32, data, dirs_at - 4)[0] if dirs_at <= opt_end else 0

    def directory(index: int) -> tuple[int, int]:
        at = dirs_at + 8 * index
        if index >= dir_count or at + 8 > opt_end:
            return 0, 0
        return struct.unpack_from("<II", data, at)

    table = _section_table(data, h)
    header = {
        "machine": machine,
        "magic": magic,
        "characteristics": characteristics,
        "subsystem": struct.unpack_from(_U16, data, o + 68)[0] if size_opt >= 70 else None,
        "num_sections": num_sections,
        "section_names": [_text(section[0].rstrip(b"\x00")) for section in table],
    }
    sections = [(va, vsize, rsize, rptr) for _, vsize, va, rsize, rptr, _ in table]
    return _Image(data, sections, encoding, ordinal), header, directory


def export_symbols(data: bytes | None) -> list[str]:
    """What an image exports: the names of its name table, and each filled address slot as ``#`` and its ordinal."""
    status, h = header_status(data) if data is not None else (EMPTY, -1)
    if status != OK:
        return []
    img, _, directory = _opened(data, h, "utf-8", "#%d")
    base = img.offset(directory(0)[0]) if directory(0)[0] else -1
    if base < 0 or base + 40 > img.n:
        return []
    first, functions, names, functions_rva, names_rva, _ = struct.unpack_from(_EXPORT_DIR, data, base + 16)

    def table(rva: int, count: int) -> list[int]:
        at = img.offset(rva) if rva else -1
        count = min(count, (img.n - at) // 4) if at >= 0 else 0
        return np.frombuffer(data, "<u4", count, at).tolist() if count else []

    found = [img.name(img.offset(rva)) for rva in table(names_rva, names)]
    return [name for name in found if name is not None] + [
        f"#{first + i}" for i, address in enumerate(table(functions_rva, functions)) if address]


def decode(data: bytes | Parts | None, with_symbols: bool = False, linkage: bool = False) -> dict | None:
    """Decode one object's bytes into raw header fields; ``None`` content gives ``None``.

    The result always carries ``status``. For ``ok`` images it also has machine, magic,
    characteristics, subsystem, num_sections, section_names, imports (one entry per
    descriptor: library plus entry and ordinal counts, or the symbol list when
    ``with_symbols``) and num_exports. With ``linkage`` it adds delay_imports (as imports),
    bound_libraries and num_forwarded.
    """
    if data is None:
        return None
    status, h = header_status(data)
    if status != OK:
        return {"status": status}
    img, header, directory = _opened(data, h, "utf-8", "#%d")
    pe_plus = header["magic"] == MAGIC_PE32_PLUS
    found = _descriptors(img, directory(1)[0])
    if with_symbols:
        return {"status": OK, "imports": [
            {"library": library, "symbols": list(_symbols(img, table, *_entry_layout(pe_plus)))} for library, table in list(found)]}
    export_rva, export_size = directory(0)
    decoded = {
        "status": OK, **header, "imports": _counted(img, list(found), pe_plus),
        "num_exports": _count_exports(img, export_rva) if export_rva else 0,
    }
    if linkage:
        base = struct.unpack_from(*((_U64, data, h + 48) if pe_plus else (_U32, data, h + 52)))[0] if directory(13)[0] else 0
        decoded |= {
            "delay_imports": _delay_imports(img, directory(13)[0], pe_plus, base),
            "bound_libraries": _bound_libraries(img, directory(11)[0]),
            "num_forwarded": _count_forwarded(img, export_rva, export_size),
        }
    return decoded


def import_hash(data: bytes | None) -> str | None:
    """MD5 digest of the import list, ``library.symbol`` in table order; None if nothing is imported.

    Names count byte by byte with ASCII letters lower-cased, and an unreadable name as empty. The
    library goes without its final ``.dll``, ``.sys`` or ``.ocx``. A crafted image whose overlapping tables
    make the list too long to digest has none, rather than the digest of a part.
    """
    status, h = header_status(data) if data is not None else (EMPTY, -1)
    if status != OK:
        return None
    # Latin-1 has a character for every byte, so no two names become one.
    img, header, directory = _opened(data, h, "latin-1", "ord%d")
    digest, length = hashlib.md5(usedforsecurity=False), 0
    for name, table in _descriptors(img, directory(1)[0]):
        library = (name or "").encode("latin-1").lower()
        if library.endswith((b".dll", b".sys", b".ocx")):
            library = library[:-4]
        for symbol in _symbols(img, table, *_entry_layout(header["magic"] == MAGIC_PE32_PLUS)):
            entry = b"," * (length > 0) + library + b"." + (symbol or "").encode("latin-1").lower()
            digest.update(entry)
            length += len(entry)
            if length > _MOST_DIGESTED:
                return None
    return digest.hexdigest() if length and img.symbols_left > 0 else None
