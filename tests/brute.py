"""Plain-Python versions of the decode-based reports, written independently of the Spark code.

They read the Parquet tables with pyarrow, decode each object with the header decoder and apply
the rules directly, one object at a time. Tests compare the Spark jobs with them.
"""

from __future__ import annotations

import math
import os
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from exemeta.functions.peformat import decode

DRIVER_LIBS = {"ntoskrnl.exe", "hal.dll", "ndis.sys", "bootvid.dll", "kdcom.dll"}
EXT = re.compile(r"(?:\A|/)\.*[^/.][^/]*\.([^/.]*)\Z")


def read(folder: str, table: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist()


def label(path: str):
    return 0 if path.startswith("0/") else 1 if path.startswith("1/") else None


def lower_ascii(s):
    return None if s is None else "".join(c.lower() if "A" <= c <= "Z" else c for c in s)


def extension(path: str) -> str:
    m = EXT.search(path)
    return m.group(1).lower() if m else ""


class Image:
    """One decoded object with its derived metadata."""

    def __init__(self, path: str, content: bytes):
        self.path = path
        self.label = label(path)
        self.size = len(content)
        self.d = decode(content)
        self.status = self.d["status"]

    @property
    def ok(self) -> bool:
        return self.status == "ok"

    @property
    def libraries(self):
        return [lower_ascii(i["library"]) for i in self.d["imports"]]

    @property
    def by_import(self) -> bool:
        return any((i["library"] or "").lower() in DRIVER_LIBS for i in self.d["imports"])

    @property
    def by_section(self) -> bool:
        return (
            len(self.d["imports"]) > 0
            and any(s.lower() in ("page", "paged") for s in self.d["section_names"])
            and self.d["subsystem"] in (1, 8)
        )

    @property
    def is_driver(self) -> bool:
        return len(self.d["imports"]) > 0 and (self.by_import or self.by_section)

    @property
    def file_type(self):
        ch = self.d["characteristics"]
        if ch & 0x2000:
            return "dll"
        if ch & 0x2 and not self.is_driver:
            return "exe"
        return None

    @property
    def architecture(self):
        return "x32" if self.d["machine"] == 0x14C else "x64"

    @property
    def num_imports(self) -> int:
        return sum(i["entries"] for i in self.d["imports"])


def images(folder: str) -> list[Image]:
    return [Image(r["path"], r["content"]) for r in read(folder, "store_objects")]


def class_ok(folder: str) -> list[Image]:
    return [i for i in images(folder) if i.ok and i.label is not None]


def analyze_collection(folder: str) -> list[tuple]:
    store = {i.path: i for i in images(folder)}
    out = []
    for path in sorted({r["path"] for r in read(folder, "object_listing")}):
        lab = label(path)
        if lab is None:
            continue
        img = store.get(path)
        if img is None:
            out.append((path, lab, "not_found", None, None, None, None, None))
        elif not img.ok:
            out.append((path, lab, img.status, img.size, None, None, None, None))
        else:
            out.append(
                (path, lab, "ok", img.size, img.file_type, img.architecture, img.num_imports,
                 img.d["num_exports"])
            )
    return out


def architecture_by_machine(folder):
    c = Counter((i.label, i.d["machine"]) for i in class_ok(folder))
    return [(lab, m, "x32" if m == 0x14C else "x64", n) for (lab, m), n in c.items()]


def driver_images(folder):
    return [
        (i.path, i.label, i.by_import, i.by_section, i.file_type)
        for i in class_ok(folder)
        if i.is_driver
    ]


def section_name_frequency(folder):
    imgs = class_ok(folder)
    totals = Counter(i.label for i in imgs)
    c = Counter((i.label, n) for i in imgs for n in set(i.d["section_names"]))
    return [(lab, n, k, k / totals[lab]) for (lab, n), k in c.items()]


def ordinal_import_share(folder):
    imgs = class_ok(folder)
    out = []
    for lab in sorted({i.label for i in imgs}):
        group = [i for i in imgs if i.label == lab]
        w = sum(1 for i in group if any(x["ordinals"] > 0 for x in i.d["imports"]))
        out.append((lab, len(group), w, w / len(group)))
    return out


def import_library_usage(folder):
    images_per, symbols = Counter(), Counter()
    for i in class_ok(folder):
        for lib in set(i.libraries):
            images_per[(i.label, lib)] += 1
        for x in i.d["imports"]:
            symbols[(i.label, lower_ascii(x["library"]))] += x["entries"]
    return [(lab, lib, n, symbols[(lab, lib)]) for (lab, lib), n in images_per.items()]


def top_libraries_per_class(folder, k=10):
    usage = import_library_usage(folder)
    totals = Counter(i.label for i in class_ok(folder))
    out = []
    for lab in sorted(totals):
        rows = sorted((r for r in usage if r[0] == lab), key=lambda r: (-r[2], r[1].encode()))
        for rank, r in enumerate(rows[:k], 1):
            out.append((lab, rank, r[1], r[2], r[2] / totals[lab]))
    return out


def import_count_histogram(folder):
    def bucket(n):
        return "0" if n == 0 else "1-9" if n < 10 else "10-99" if n < 100 else "100-999" if n < 1000 else "1000+"

    c = Counter((i.label, bucket(i.num_imports)) for i in class_ok(folder))
    return [(lab, b, n) for (lab, b), n in c.items()]


def import_profile_groups(folder):
    c = defaultdict(lambda: [0, 0, 0])
    for i in class_ok(folder):
        key = tuple(sorted(set(i.libraries), key=lambda s: s.encode()))
        c[key][0] += 1
        c[key][1 + i.label] += 1
    return [(list(k), *v) for k, v in c.items()]


def export_heavy_files(folder, k=100):
    imgs = [i for i in images(folder) if i.ok]
    imgs.sort(key=lambda i: (-i.d["num_exports"], i.path.encode()))
    return [(r, i.path, i.label, i.d["num_exports"], i.file_type) for r, i in enumerate(imgs[:k], 1)]


def extension_type_mismatch(folder):
    out = []
    for i in images(folder):
        if not i.ok:
            continue
        ext = extension(i.path)
        if (ext == "exe" and i.file_type != "exe") or (ext == "dll" and i.file_type != "dll"):
            out.append((i.path, i.label, ext, i.file_type))
    return out


def dependency_edges(folder):
    c = Counter()
    for i in images(folder):
        if not i.ok:
            continue
        name = lower_ascii(i.path.rsplit("/", 1)[-1])
        for lib in set(i.libraries):
            if lib is not None:
                c[(name, lib)] += 1
    return [(n, lib, k) for (n, lib), k in c.items()]


def dependency_closure(folder):
    graph = defaultdict(set)
    for n, lib, _ in dependency_edges(folder):
        graph[n].add(lib)
    out = []
    for start in graph:
        dist, frontier, d = {}, {start}, 0
        while frontier:
            d += 1
            nxt = set()
            for node in frontier:
                for m in graph.get(node, ()):
                    if m not in dist:
                        dist[m] = d
                        nxt.add(m)
            frontier = nxt
        out.append((start, len(dist), max(dist.values())))
    return out


def clean_importing_malicious_names(folder):
    names = Counter(
        lower_ascii(r["path"].rsplit("/", 1)[-1]) for r in read(folder, "store_objects")
        if r["path"].startswith("1/")
    )
    out = []
    for i in class_ok(folder):
        if i.label != 0:
            continue
        for lib in set(i.libraries):
            if lib in names:
                out.append((i.path, lib, names[lib]))
    return out


def status_breakdown(folder):
    rows = analyze_collection(folder)
    c = defaultdict(lambda: [0, 0])
    for r in rows:
        c[(r[1], r[2])][0] += 1
        c[(r[1], r[2])][1] += r[3] or 0
    return [(lab, st, n, b) for (lab, st), (n, b) in c.items()]


def decode_headers(folder):
    out = []
    for i in images(folder):
        if not i.ok:
            out.append((i.path, i.status) + (None,) * 10)
            continue
        d = i.d
        out.append(
            (i.path, "ok", d["machine"], d["magic"], d["characteristics"], d["subsystem"],
             d["num_sections"], d["section_names"], len(d["imports"]), i.num_imports,
             d["num_exports"], i.is_driver)
        )
    return out


def exact_distinct_symbols(folder):
    out = {}
    for i in class_ok(folder):
        s = out.setdefault(i.label, [0, set()])
        s[0] += 1
    for r in read(folder, "store_objects"):
        lab = label(r["path"])
        if lab is None:
            continue
        d = decode(r["content"], with_symbols=True)
        if d["status"] != "ok":
            continue
        for x in d["imports"]:
            for s in x["symbols"]:
                if s is not None:
                    out[lab][1].add((lower_ascii(x["library"]), s))
    return {lab: (n, len(pairs)) for lab, (n, pairs) in out.items()}


def quantile_rank_ok(sizes: list[int], value: int, q: float) -> bool:
    """True when ``value`` occurs at a rank within 1% of n from ceil(q * n)."""
    s = sorted(sizes)
    n = len(s)
    target = math.ceil(q * n)
    ranks = [r for r, v in enumerate(s, 1) if v == value]
    return any(abs(r - target) <= 0.01 * n for r in ranks)


def ledger_value_mismatch(folder):
    store = {i.path: i for i in images(folder)}
    out = []
    for r in read(folder, "file_metadata"):
        img = store.get(r["path"])
        if img is None or r["size"] != img.size:
            continue
        cur = (
            (img.file_type, img.architecture, img.num_imports, img.d["num_exports"])
            if img.ok else (None, None, None, None)
        )
        names = ["file_type", "architecture", "num_imports", "num_exports"]
        diff = [n for n, a, b in zip(names, (r[n] for n in names), cur) if a != b]
        if diff:
            out.append((r["id"], r["path"], diff, *cur))
    return out
