"""Column expressions over object keys: class labels, base names and extensions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CLEAN_PREFIX = "0/"
MALICIOUS_PREFIX = "1/"

# The last extension of a key's base name, ignoring the base name's leading dots. `\z` (not `$`)
# so that a key ending in a newline is not trimmed by the regex engine.
_EXTENSION_PATTERN = r"(?:\A|/)\.*[^/.][^/]*\.([^/.]*)\z"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"

# Characters stripped from both ends of a manifest line.
LINE_WHITESPACE = " \t\r\n"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def class_label(path: Column | str = "path") -> Column:
    """0 for keys under ``0/``, 1 under ``1/``, NULL otherwise; compared on exact bytes."""
    p = _col(path)
    return (
        F.when(p.startswith(CLEAN_PREFIX), F.lit(0))
        .when(p.startswith(MALICIOUS_PREFIX), F.lit(1))
        .cast("int")
    )


def has_class(path: Column | str = "path") -> Column:
    """True for keys under either class prefix; usable as a pushed-down scan filter."""
    p = _col(path)
    return p.startswith(CLEAN_PREFIX) | p.startswith(MALICIOUS_PREFIX)


def base_name(path: Column | str = "path") -> Column:
    """The part of a key after its last ``/``."""
    return F.substring_index(_col(path), "/", -1)


def lower_ascii(text: Column | str) -> Column:
    """Lower-case ASCII letters only, leaving every other character as it is."""
    return F.translate(_col(text), _UPPER, _LOWER)


def file_name_key(path: Column | str = "path") -> Column:
    """A key's base name with ASCII letters lower-cased, the form imports refer to files by."""
    return lower_ascii(base_name(path))


def file_extension(path: Column | str = "path") -> Column:
    """Last extension of the base name, lower-cased, without the dot; ``''`` when there is none."""
    return F.lower(F.regexp_extract(_col(path), _EXTENSION_PATTERN, 1))


def trim_line(line: Column | str) -> Column:
    """Strip spaces, tabs, CR and LF from both ends; NULL when nothing remains."""
    trimmed = F.btrim(_col(line), F.lit(LINE_WHITESPACE))
    return F.when(F.length(trimmed) > 0, trimmed)
