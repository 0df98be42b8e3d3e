"""Decoding Portable Executable bytes and deriving the ledger's metadata as Spark columns.

Only :func:`decode_pe` and :func:`decode_pe_symbols` run Python: one Arrow-batched UDF each, turning
a ``content`` column into a struct of raw header fields. Everything else here is a native
expression over that struct (architecture, file type, the driver test, import and export
counts), so it stays inside whole-stage code generation. :func:`header_status` repeats the
signature and header-extent checks natively, so jobs that need only the status never start
a Python worker.
"""

from __future__ import annotations

import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from exemeta import schema as S
from exemeta.functions import peformat
from exemeta.functions.paths import lower_ascii

# Ship the decoder with the UDF itself, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(peformat)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Machine value of Intel 386 images, the only one stored as `x32`.
MACHINE_I386 = 0x14C
# File header characteristics bits.
CHARACTERISTIC_EXECUTABLE = 0x0002
CHARACTERISTIC_DLL = 0x2000
# Libraries whose import marks an image as a kernel driver.
DRIVER_LIBRARIES = ["ntoskrnl.exe", "hal.dll", "ndis.sys", "bootvid.dll", "kdcom.dll"]
# Section names that mark a driver, together with a native subsystem value.
DRIVER_SECTIONS = ["page", "paged"]
DRIVER_SUBSYSTEMS = [1, 8]

IMPORT_TYPE = T.StructType(
    [
        T.StructField("library", T.StringType()),
        T.StructField("entries", T.IntegerType()),
        T.StructField("ordinals", T.IntegerType()),
    ]
)

PE_TYPE = T.StructType(
    [
        T.StructField("status", T.StringType()),
        T.StructField("machine", T.IntegerType()),
        T.StructField("magic", T.IntegerType()),
        T.StructField("characteristics", T.IntegerType()),
        T.StructField("subsystem", T.IntegerType()),
        T.StructField("num_sections", T.IntegerType()),
        T.StructField("section_names", T.ArrayType(T.StringType())),
        T.StructField("imports", T.ArrayType(IMPORT_TYPE)),
        T.StructField("num_exports", T.IntegerType()),
    ]
)

LINKAGE_TYPE = T.StructType(
    [
        *PE_TYPE.fields,
        T.StructField("delay_imports", T.ArrayType(IMPORT_TYPE)),
        T.StructField("bound_libraries", T.ArrayType(T.StringType())),
        T.StructField("num_forwarded", T.IntegerType()),
    ]
)

SYMBOLS_TYPE = T.StructType(
    [
        T.StructField("status", T.StringType()),
        T.StructField(
            "imports",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("library", T.StringType()),
                        T.StructField("symbols", T.ArrayType(T.StringType())),
                    ]
                )
            ),
        ),
    ]
)

_ARROW_IMPORT = pa.struct(
    [("library", pa.string()), ("entries", pa.int32()), ("ordinals", pa.int32())]
)
ARROW_PE = pa.struct(
    [
        ("status", pa.string()),
        ("machine", pa.int32()),
        ("magic", pa.int32()),
        ("characteristics", pa.int32()),
        ("subsystem", pa.int32()),
        ("num_sections", pa.int32()),
        ("section_names", pa.list_(pa.string())),
        ("imports", pa.list_(_ARROW_IMPORT)),
        ("num_exports", pa.int32()),
    ]
)
_ARROW_LINKAGE = pa.struct(
    [*ARROW_PE, ("delay_imports", pa.list_(_ARROW_IMPORT)), ("bound_libraries", pa.list_(pa.string())),
     ("num_forwarded", pa.int32())]
)
_ARROW_SYMBOLS = pa.struct(
    [
        ("status", pa.string()),
        (
            "imports",
            pa.list_(pa.struct([("library", pa.string()), ("symbols", pa.list_(pa.string()))])),
        ),
    ]
)


def _decode_rows(content: pa.Array) -> pa.Array:
    return pa.array([peformat.decode(b) for b in content.to_pylist()], type=ARROW_PE)


def _decode_linkage_rows(content: pa.Array) -> pa.Array:
    return pa.array([peformat.decode(b.as_py(), linkage=True) for b in content], type=_ARROW_LINKAGE)


def _decode_symbol_rows(content: pa.Array) -> pa.Array:
    return pa.array(
        [peformat.decode(b, with_symbols=True) for b in content.to_pylist()], type=_ARROW_SYMBOLS
    )


SECTIONS_TYPE = T.ArrayType(
    T.StructType(
        [
            T.StructField("position", T.IntegerType()),
            T.StructField("section_name", T.StringType()),
            T.StructField("stored_bytes", T.LongType()),
            T.StructField("entropy", T.DoubleType()),
            T.StructField("executable", T.BooleanType()),
        ]
    )
)
_ARROW_SECTIONS = pa.list_(pa.struct([
    ("position", pa.int32()), ("section_name", pa.string()), ("stored_bytes", pa.int64()),
    ("entropy", pa.float64()), ("executable", pa.bool_()),
]))


def _section_rows(content: pa.Array) -> pa.Array:
    return pa.array([peformat.section_entropies(b.as_py()) for b in content], type=_ARROW_SECTIONS)


# Both decoders are declared non-deterministic only so that Spark runs them once per object: a
# filter on a decoded field would otherwise be pushed below the projection that decodes, and
# the filter and the projection would each run the decoder. Their output depends only on the
# bytes.
_decode_batch = F.arrow_udf(_decode_rows, PE_TYPE).asNondeterministic()
_decode_linkage_batch = F.arrow_udf(_decode_linkage_rows, LINKAGE_TYPE).asNondeterministic()
_decode_symbols_batch = F.arrow_udf(_decode_symbol_rows, SYMBOLS_TYPE).asNondeterministic()


_sections_batch = F.arrow_udf(_section_rows, SECTIONS_TYPE).asNondeterministic()


def _import_hash_rows(content: pa.Array) -> pa.Array:
    return pa.array([peformat.import_hash(b.as_py()) for b in content], type=pa.string())


_import_hash_batch = F.arrow_udf(_import_hash_rows, T.StringType()).asNondeterministic()


def _export_rows(content: pa.Array) -> pa.Array:
    return pa.array([peformat.export_symbols(b.as_py()) for b in content], type=pa.list_(pa.string()))


_exports_batch = F.arrow_udf(_export_rows, T.ArrayType(T.StringType())).asNondeterministic()


def decode_exports(content: Column | str = "content") -> Column:
    """Array of an image's exported names, and its ordinals as ``#`` and the number; empty unless it is an image."""
    return _exports_batch(F.col(content) if isinstance(content, str) else content)


def import_hash(content: Column | str = "content") -> Column:
    """Digest of the symbols an image imports, equal for rebuilt variants; NULL if it imports none."""
    return _import_hash_batch(F.col(content) if isinstance(content, str) else content)


def section_entropies(content: Column | str = "content") -> Column:
    """Array of the image's sections with their stored bytes and entropy; empty unless it is an image."""
    return _sections_batch(F.col(content) if isinstance(content, str) else content)


def decode_pe(content: Column | str = "content") -> Column:
    """Struct of raw header fields (see ``PE_TYPE``); NULL for NULL content."""
    return _decode_batch(F.col(content) if isinstance(content, str) else content)


def decode_linkage(content: Column | str = "content") -> Column:
    """:func:`decode_pe`'s struct with delay-load imports, bound libraries and forwarded exports (``LINKAGE_TYPE``)."""
    return _decode_linkage_batch(F.col(content) if isinstance(content, str) else content)


def decode_pe_symbols(content: Column | str = "content") -> Column:
    """Struct with status and, per import descriptor, the library and its symbol names.

    An import by ordinal appears as ``#`` followed by the decimal ordinal.
    """
    return _decode_symbols_batch(F.col(content) if isinstance(content, str) else content)


# ---------------------------------------------------------------------------------------------
# Native header checks
# ---------------------------------------------------------------------------------------------


def _byte_hex(content: Column, offset: Column) -> Column:
    return F.hex(content.substr(offset + 1, F.lit(1)))


def _u_le(content: Column, offset: Column, width: int) -> Column:
    """Unsigned little-endian integer of ``width`` bytes at a 0-based int offset."""
    digits = F.concat(*[_byte_hex(content, offset + i) for i in reversed(range(width))])
    return F.conv(digits, 16, 10).cast("long")


def header_status(content: Column | str = "content") -> Column:
    """``empty``, ``parse_error`` or ``ok`` by the signature and header-extent rules; NULL for NULL.

    ``ok`` needs ``MZ`` at 0, a u32 offset ``h`` at 0x3C, ``PE\\0\\0`` at ``h``, and the file
    header and the declared optional header inside the content.
    """
    c = F.col(content) if isinstance(content, str) else content
    n = F.length(c).cast("long")
    h = _u_le(c, F.lit(0x3C), 4)
    h_int = h.try_cast("int")
    size_opt = _u_le(c, h_int + 20, 2)
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(n == 0, F.lit(S.EMPTY))
        .when((n < 0x40) | (c.substr(1, 2) != F.lit(b"MZ")), F.lit(S.PARSE_ERROR))
        .when(h + 24 > n, F.lit(S.PARSE_ERROR))
        .when(c.substr(h_int + 1, F.lit(4)) != F.lit(b"PE\x00\x00"), F.lit(S.PARSE_ERROR))
        .when(h + 24 + size_opt > n, F.lit(S.PARSE_ERROR))
        .otherwise(F.lit(S.OK))
    )


# ---------------------------------------------------------------------------------------------
# Features over the decoded struct; all NULL unless the struct's status is ok
# ---------------------------------------------------------------------------------------------


def _ok(pe: Column) -> Column:
    return pe["status"] == F.lit(S.OK)


def architecture(pe: Column) -> Column:
    """``x32`` for I386 images, ``x64`` for every other machine value."""
    return F.when(_ok(pe), F.when(pe["machine"] == MACHINE_I386, "x32").otherwise("x64"))


def num_libraries(pe: Column) -> Column:
    """Import descriptors before the terminating all-zero one."""
    return F.when(_ok(pe), F.size(pe["imports"]))


def num_imports(pe: Column) -> Column:
    """Imported symbols, by name and by ordinal, summed over all descriptors.

    Descriptors that share one table can claim more symbols than an int holds; the count is then NULL.
    """
    total = F.aggregate(pe["imports"], F.lit(0).cast("long"), lambda acc, lib: acc + lib["entries"])
    return F.when(_ok(pe), total.try_cast("int"))


def num_exports(pe: Column) -> Column:
    """Named exports plus unnamed slots with a non-zero address; 0 without a directory."""
    return F.when(_ok(pe), pe["num_exports"])


def has_ordinal_import(pe: Column) -> Column:
    """True when any descriptor has an entry imported by ordinal."""
    return F.when(_ok(pe), F.exists(pe["imports"], lambda lib: lib["ordinals"] > 0))


def library_names(pe: Column) -> Column:
    """Imported library names with ASCII letters lower-cased, one per descriptor with a readable name."""
    named = F.filter(pe["imports"], lambda lib: lib["library"].isNotNull())
    return F.when(_ok(pe), F.transform(named, lambda lib: lower_ascii(lib["library"])))


def driver_by_import(pe: Column) -> Column:
    """Imports one of the kernel libraries (case ignored)."""
    names = F.array(*[F.lit(x) for x in DRIVER_LIBRARIES])
    return F.when(
        _ok(pe),
        F.exists(pe["imports"], lambda lib: F.array_contains(names, F.lower(F.coalesce(lib["library"], F.lit(""))))),
    )


def driver_by_section(pe: Column) -> Column:
    """Has imports, a ``page`` or ``paged`` section (case ignored) and a native subsystem."""
    return F.when(
        _ok(pe),
        (F.size(pe["imports"]) > 0)
        & F.exists(pe["section_names"], lambda s: F.lower(s).isin(*DRIVER_SECTIONS))
        & F.coalesce(pe["subsystem"].isin(*DRIVER_SUBSYSTEMS), F.lit(False)),
    )


def is_driver(pe: Column) -> Column:
    """Kernel driver test: has imports and either a driver import or a driver section."""
    return F.when(
        _ok(pe),
        (F.size(pe["imports"]) > 0) & (driver_by_import(pe) | driver_by_section(pe)),
    )


def is_dll(pe: Column) -> Column:
    return F.when(_ok(pe), (pe["characteristics"].bitwiseAND(CHARACTERISTIC_DLL)) != 0)


def is_exe(pe: Column) -> Column:
    """Executable bit set, and neither a DLL nor a driver."""
    return F.when(
        _ok(pe),
        ((pe["characteristics"].bitwiseAND(CHARACTERISTIC_EXECUTABLE)) != 0)
        & ~is_dll(pe)
        & ~is_driver(pe),
    )


def file_type(pe: Column) -> Column:
    """``dll`` if the DLL bit is set, else ``exe`` for a non-driver executable, else NULL."""
    return F.when(is_dll(pe), F.lit("dll")).when(is_exe(pe), F.lit("exe"))
