"""The header decoder on built images, damaged input and real Windows launchers."""

from __future__ import annotations

import os
import struct
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from exemeta.functions import pe as P
from exemeta.functions.peformat import decode, header_status
from exemeta.operators import images
from tests.pe_builder import Exports, Library, build


def _entries(d):
    return sum(i["entries"] for i in d["imports"])


def test_empty_and_junk():
    assert decode(b"") == {"status": "empty"}
    assert decode(b"hello world, not an image")["status"] == "parse_error"
    assert decode(None) is None


def test_dll_with_imports_and_exports():
    image = build(
        characteristics=0x2102,
        libraries=[
            Library("KERNEL32.dll", ["CreateFileW", "ReadFile", 17]),
            Library("user32.dll", ["MessageBoxW"]),
        ],
        exports=Exports(
            names=[("alpha", 0), ("beta", 1), ("beta_alias", 1)],
            functions=[0x1010, 0x1020, 0, 0x1030, 0x1040],
        ),
    )
    d = decode(image)
    assert d["status"] == "ok"
    assert d["machine"] == 0x14C and d["magic"] == 0x10B
    assert [i["library"] for i in d["imports"]] == ["KERNEL32.dll", "user32.dll"]
    assert _entries(d) == 4
    assert d["imports"][0]["ordinals"] == 1
    # Three names, plus unnamed non-zero slots 3 and 4 (slot 2 is empty).
    assert d["num_exports"] == 5
    assert d["section_names"] == [".rdata"]


def test_pe32_plus_ordinals_use_bit_63():
    image = build(
        machine=0x8664,
        pe_plus=True,
        libraries=[Library("ws2_32.dll", [3, 4, "select"])],
    )
    d = decode(image)
    assert d["magic"] == 0x20B
    assert d["imports"][0] == {"library": "ws2_32.dll", "entries": 3, "ordinals": 2}
    symbols = decode(image, with_symbols=True)["imports"][0]["symbols"]
    assert symbols == ["#3", "#4", "select"]


def test_missing_lookup_table_falls_back_to_address_table():
    image = build(libraries=[Library("a.dll", ["x", "y"], lookup_table=False)])
    assert _entries(decode(image)) == 2


def test_no_directories_give_zero_counts():
    d = decode(build())
    assert d["status"] == "ok" and d["imports"] == [] and d["num_exports"] == 0


def test_driver_sections_are_read():
    d = decode(build(subsystem=1, extra_sections=["PAGE", "INIT"]))
    assert d["section_names"] == [".rdata", "PAGE", "INIT"]
    assert d["subsystem"] == 1


def test_header_offset_out_of_range():
    image = bytearray(build())
    image[0x3C:0x40] = struct.pack("<I", 0xFFFFFFFF)
    assert decode(bytes(image))["status"] == "parse_error"


def test_truncation_never_raises_and_follows_the_header_rule():
    image = build(libraries=[Library("k.dll", ["a", "b", 5])], exports=Exports([("f", 0)], [0x1000]))
    for cut in range(len(image)):
        d = decode(image[:cut])
        status, _ = header_status(image[:cut])
        assert d["status"] == status
        # The file and optional headers end at 0x80 + 24 + 224.
        assert (status == "ok") == (cut >= 0x80 + 24 + 224)


@settings(max_examples=300, deadline=None)
@given(st.binary(max_size=64), st.integers(min_value=0, max_value=2000))
def test_random_mutations_never_raise(patch, at):
    image = bytearray(build(libraries=[Library("k.dll", ["a", 1])], exports=Exports([("f", 0)], [1])))
    at = min(at, len(image))
    image[at : at + len(patch)] = patch
    d = decode(bytes(image))
    assert d["status"] in ("ok", "parse_error", "empty")


# Real launchers shipped inside pip: size, machine, import libraries and imported symbols.
LAUNCHERS = {
    "t32.exe": (97792, 0x14C, 2, 85),
    "w32.exe": (91648, 0x14C, 3, 93),
    "t64.exe": (108032, 0x8664, 2, 86),
    "w64.exe": (101888, 0x8664, 3, 94),
    "t64-arm.exe": (182784, 0xAA64, 2, 86),
    "w64-arm.exe": (168448, 0xAA64, 3, 92),
}


@pytest.mark.parametrize("name", sorted(LAUNCHERS))
def test_real_launchers(name):
    pip = pytest.importorskip("pip")
    path = os.path.join(os.path.dirname(pip.__file__), "_vendor", "distlib", name)
    size, machine, libraries, imports = LAUNCHERS[name]
    if not os.path.exists(path) or os.path.getsize(path) != size:
        pytest.skip(f"{name} is not the expected launcher")
    with open(path, "rb") as f:
        d = decode(f.read())
    assert d["status"] == "ok"
    assert d["machine"] == machine
    assert len(d["imports"]) == libraries
    assert _entries(d) == imports
    assert d["num_exports"] == 0
    assert d["characteristics"] & 0x2 and not d["characteristics"] & 0x2000


def _overlapping_tables(size: int) -> tuple[bytes, int, int]:
    """An image made up for the test: half of it descriptors, each with a table that runs to the end.

    Returns the image, its descriptors and the entries of all tables together.
    """
    image = bytearray(build(libraries=[Library("k.dll", ["a"])]))
    base, n = 0x400, size // 40
    data = bytearray(b"\x01\x00\x00\x80" * (size // 4))  # ordinal 1, over and over
    tables = 20 * (n + 1)
    for i in range(n):
        struct.pack_into("<IIIII", data, 20 * i, 0x1000 + tables + 4 * i, 0, 0, 0, 0)
    data[20 * n : tables] = b"\x00" * 20
    image[base:] = data
    section = 0x80 + 24 + 224
    struct.pack_into("<II", image, section + 8, len(data), 0x1000)
    struct.pack_into("<I", image, section + 16, len(data))
    struct.pack_into("<II", image, 0x80 + 24 + 96 + 8, 0x1000, tables)
    entries = (len(data) - tables) // 4
    return bytes(image), n, sum(entries - i for i in range(n))


@pytest.mark.parametrize("size", [40_000, 1_000_000])
def test_overlapping_import_tables_take_linear_time(size):
    image, descriptors, entries = _overlapping_tables(size)
    began = time.monotonic()
    d = decode(image)
    decode(image, with_symbols=True)
    assert time.monotonic() - began < 20
    assert len(d["imports"]) == descriptors
    assert _entries(d) == entries == sum(i["ordinals"] for i in d["imports"])


def test_long_names_stay_whole():
    name = "long" * 5000 + ".dll"
    image = build(libraries=[Library(name, ["s" * 9000])])
    assert decode(image)["imports"][0]["library"] == name
    assert decode(image, with_symbols=True)["imports"][0]["symbols"] == ["s" * 9000]


def test_claimed_exports_beyond_the_name_table_do_not_count():
    image = bytearray(build(exports=Exports([("f", 0)], [0x1000])))
    struct.pack_into("<I", image, 0x400 + 24, 0xFFFFFFFF)
    # What follows the name table's start is one pointer and one 2-byte ordinal.
    assert decode(bytes(image))["num_exports"] == 1


def test_unreadable_library_name_is_no_driver(spark):
    image = bytearray(build(libraries=[Library("k.dll", ["a"]), Library("other.dll", ["b"])]))
    struct.pack_into("<I", image, 0x400 + 12, 0x7FFFFFFF)
    crowded, _, entries = _overlapping_tables(1_000_000)
    assert entries > 2**31
    rows = spark.createDataFrame([("0/a.exe", bytes(image)), ("0/b.exe", crowded)], "path string, content binary")
    pe = rows.select("path", P.decode_pe("content").alias("pe"))
    got = pe.select("path", P.file_type(F.col("pe")), P.is_driver(F.col("pe")), P.num_imports(F.col("pe")),
                    F.size(P.library_names(F.col("pe")))).orderBy("path").collect()
    assert tuple(got[0]) == ("0/a.exe", "exe", False, 2, 1)
    assert tuple(got[1])[:4] == ("0/b.exe", "exe", False, None)
    top = images.top_libraries_per_class(rows).collect()
    assert [(r["library"], r["share"]) for r in top] == [("other.dll", 0.5)]
