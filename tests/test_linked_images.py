"""Linked images, header-only reads and import resolution, against a second, plain reader of the format.

``linkage`` below reads whole images by the published layout and shares no code with the decoder. All built images
are made up for the tests.
"""

from __future__ import annotations

import os
import struct

import pytest

from exemeta import jobs
from exemeta.functions import peformat
from exemeta.operators import images
from exemeta.session import new_work_dir
from exemeta.sources.headers import analyze_headers
from tests import brute
from tests.conftest import as_multiset
from tests.pe_builder import Exports, Library, build


def u(data, at, size=4):
    return int.from_bytes(data[at:at + size], "little")


class Linked:
    """A well-formed image, mapped to memory the way a loader does it."""

    def __init__(self, data):
        h = u(data, 60)
        self.machine, sections, options = u(data, h + 4, 2), u(data, h + 6, 2), u(data, h + 20, 2)
        self.flags, self.subsystem = u(data, h + 22, 2), u(data, h + 92, 2)
        self.wide = u(data, h + 24, 2) == 0x20B
        self.base = u(data, h + 48, 8) if self.wide else u(data, h + 52)
        at = h + 24 + (112 if self.wide else 96)
        self.directories = [(u(data, at + 8 * i), u(data, at + 8 * i + 4)) for i in range(16)]
        table = [data[h + 24 + options + 40 * i:][:40] for i in range(sections)]
        self.names = [s[:8].rstrip(b"\0").decode() for s in table]
        self.memory = bytearray(max(u(s, 12) + max(u(s, 8), u(s, 16)) for s in table))
        self.memory[:u(data, h + 84)] = data[:u(data, h + 84)]
        for s in table:
            raw = data[u(s, 20):u(s, 20) + u(s, 16)]
            self.memory[u(s, 12):u(s, 12) + len(raw)] = raw

    def text(self, rva):
        return self.memory[rva:self.memory.index(0, rva)].decode()

    def rows(self, rva, size):
        while rva and any(self.memory[rva:rva + size]):
            yield rva
            rva += size

    def entries(self, rva):
        return sum(1 for _ in self.rows(rva, 8 if self.wide else 4))


def linkage(data):
    image = Linked(data)
    descriptors = [(u(image.memory, d), u(image.memory, d + 12), u(image.memory, d + 16)) for d in image.rows(image.directories[1][0], 20)]
    libraries = [image.text(name) for _, name, _ in descriptors]
    kernel = {"ntoskrnl.exe", "hal.dll", "ndis.sys", "bootvid.dll", "kdcom.dll"}
    driver = bool({x.lower() for x in libraries} & kernel) or (
        bool(libraries) and image.subsystem in (1, 8) and bool({"page", "paged"} & {n.lower() for n in image.names}))
    delayed = []
    for d in image.rows(image.directories[13][0], 32):
        shift = 0 if u(image.memory, d) & 1 else image.base
        delayed.append((image.text(u(image.memory, d + 4) - shift), image.entries(u(image.memory, d + 16) - shift)))
    bound, at = [], image.directories[11][0]
    while at and any(image.memory[at:at + 8]):
        bound.append(image.text(image.directories[11][0] + u(image.memory, at + 4, 2)))
        at += 8 + 8 * u(image.memory, at + 6, 2)
    start, size = image.directories[0]
    exports = forwarded = 0
    if start:
        slots = [u(image.memory, u(image.memory, start + 28) + 4 * i) for i in range(u(image.memory, start + 20))]
        named = [u(image.memory, u(image.memory, start + 36) + 2 * i, 2) for i in range(u(image.memory, start + 24))]
        exports = len(named) + sum(1 for i, s in enumerate(slots) if s and i not in named)
        forwarded = sum(start <= s < start + size for s in slots)
    return ("ok", "dll" if image.flags & 0x2000 else "exe" if image.flags & 2 and not driver else None,
            "x32" if image.machine == 0x14C else "x64", sum(image.entries(look or address) for look, _, address in descriptors),
            exports, libraries, [n for n, _ in delayed], sum(n for _, n in delayed), bound, forwarded)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_linked_images_match_a_memory_map(spark, tables, scale):
    folder = tables(scale)
    got = {r["image_id"]: tuple(r)[1:] for r in jobs.decode_real_images(spark, folder).collect()}
    contents = {r["image_id"]: r["content"] for r in brute.read(folder, "linked_images")}
    assert got == {i: linkage(data) for i, data in contents.items()}
    assert any(r[6] for r in got.values()) and any(r[8] for r in got.values()) and any(r[9] for r in got.values())


def test_content_that_is_no_image_has_null_fields(spark):
    rows = spark.createDataFrame([(1, b""), (2, b"MZ"), (3, build())], "image_id long, content binary")
    got = sorted(tuple(r) for r in images.decode_linked_images(rows).collect())
    assert got[:2] == [(1, "empty", *[None] * 9), (2, "parse_error", *[None] * 9)]
    assert got[2] == (3, "ok", "exe", "x32", 0, 0, [], [], 0, [], 0)


def crowded_driver():
    """80 descriptors share one long name, and the last library makes the image a driver."""
    libraries = [Library("x" * 20_000 + ".dll", ["a"])] + [Library("k.dll", [f"f{i}"]) for i in range(79)] + [Library("ntoskrnl.exe", ["z"])]
    image = bytearray(build(libraries=libraries))
    first = u(image, 0x400 + 12)
    for i in range(1, 80):
        struct.pack_into("<I", image, 0x400 + 20 * i + 12, first)
    return bytes(image)


def test_shared_long_names_hide_no_driver(spark):
    image = crowded_driver()
    decoded = peformat.decode(image)
    assert [i["library"] for i in decoded["imports"]] == ["x" * 20_000 + ".dll"] * 80 + ["ntoskrnl.exe"]
    rows = spark.createDataFrame([("0/a", image)], "path string, content binary")
    assert images.driver_images(rows).count() == 1
    other = image.replace(b"\0z\0", b"\0y\0")
    assert peformat.import_hash(image) != peformat.import_hash(other)


def test_header_reads_match_whole_objects(spark, tables):
    """A store written as files gives the same rows as the table, for far fewer bytes of a large file."""
    folder = tables("sf0.01")
    root = new_work_dir(spark, "bucket").removeprefix("file:")
    rows = [r for r in brute.read(folder, "store_objects") if brute.label(r["path"]) is not None][:150]
    large = build(libraries=[Library("k.dll", ["a", 3])], exports=Exports([("f", 0)], [1])) + bytes(5_000_000)
    rows += [{"path": "0/made/large", "content": large}, {"path": "1/made/noise", "content": b"x" * 200_000}]
    for r in rows:
        place = os.path.join(root, r["path"])
        os.makedirs(os.path.dirname(place), exist_ok=True)
        with open(place, "wb") as out:
            out.write(r["content"])
    os.symlink("/proc/self/mem", os.path.join(root, "0/made/unreadable"))
    asked = [(r["path"],) for r in rows] * 2 + [("0/made/none",), ("0/made",), ("0/made//large",), ("0/made/unreadable",), (None,)]
    got = {r["path"]: tuple(r)[1:] for r in analyze_headers(spark.createDataFrame(asked, "path string"), root).collect()}
    for r in rows:
        image = brute.Image(r["path"], r["content"])
        values = (image.file_type, image.architecture, image.num_imports, image.d["num_exports"]) if image.ok else (None,) * 4
        assert got[r["path"]][:-1] == (image.label, image.status, image.size, *values)
        assert got[r["path"]][-1] <= image.size
    assert got["0/made/large"][-1] == got["1/made/noise"][-1] == 65536
    for key, status in {"0/made/none": "not_found", "0/made": "not_found", "0/made//large": "not_found", "0/made/unreadable": "fetch_error"}.items():
        assert got[key] == (0, status, *[None] * 5, 0)
    assert len(got) == len(rows) + 4


def test_names_across_blocks_are_read_whole():
    image = bytearray(build(libraries=[Library("n" * 40 + ".dll", ["a"])]))
    struct.pack_into("<I", image, 0x80 + 24 + 224 + 16, 200_000)  # the data section's stored size
    struct.pack_into("<I", image, 0x80 + 24 + 224 + 8, 200_000)
    image += bytes(200_000)
    at = 65536 - 10
    image[at:at + 45] = b"m" * 40 + b".dll\0"
    struct.pack_into("<I", image, 0x400 + 12, at - 0x400 + 0x1000)
    data = bytes(image)
    parts = peformat.Parts(len(data), lambda start, n: data[start:start + n])
    assert peformat.decode(parts) == peformat.decode(data)
    assert parts.received == 2 * 65536


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_resolve_imports_matches_plain_sets(spark, tables, scale):
    folder = tables(scale)
    found, exports, imports = {}, {}, []
    for r in brute.read(folder, "store_objects"):
        decoded = peformat.decode(r["content"], with_symbols=True)
        if decoded["status"] == "ok":
            name = brute.lower_ascii(r["path"].rsplit("/", 1)[-1])
            found[name] = found.get(name, 0) + 1
            exports.setdefault(name, set()).update(peformat.export_symbols(r["content"]))
            imports.append((r["path"], decoded["imports"]))
    want = []
    for path, descriptors in imports:
        symbols = {}
        for d in descriptors:
            symbols.setdefault(brute.lower_ascii(d["library"]), set()).update(d["symbols"])
        want += [(path, lib, found[lib], len(s - {None}), len(s - {None} - exports[lib])) for lib, s in symbols.items() if lib in found]
    assert as_multiset(jobs.resolve_imports(spark, folder).collect()) == as_multiset(want)


def test_exported_names_and_ordinals(spark):
    image = build(exports=Exports([("alpha", 0), ("beta", 2)], [0x1010, 0x1020, 0x1030, 0]))
    assert peformat.export_symbols(image) == ["alpha", "beta", "#1", "#2", "#3"]
    assert peformat.export_symbols(b"") == []
