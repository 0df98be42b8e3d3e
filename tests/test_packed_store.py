"""The packed copy of the store: parts against a plain loop, and lookups that read only their parts."""

from __future__ import annotations

import datetime as dt
import random

from exemeta import schema as S
from exemeta.session import new_work_dir
from exemeta.sources.packed import find_packed, pack_store

WHEN = dt.datetime(2024, 1, 1)


def _store(spark, contents: dict[str, bytes]):
    rows = [(path, content, WHEN) for path, content in contents.items()]
    random.Random(3).shuffle(rows)
    return spark.createDataFrame(rows, S.STORE_SCHEMA).repartition(5)


def _expected(contents: dict[str, bytes], part_bytes: int) -> dict[int, list[str]]:
    parts, before = {}, 0
    for path in sorted(contents, key=str.encode):
        parts.setdefault(1 + before // part_bytes, []).append(path)
        before += len(contents[path])
    return parts


def test_parts_hold_neighbours_and_lookups_read_only_theirs(spark):
    draw = random.Random(5)
    names = ["0/é", "0/z", "0/￿", "0/\U0001f600", "1/ a", "1/A"] + [f"{n % 2}/{n:03d}.exe" for n in range(300)]
    contents = {name: draw.randbytes(draw.randrange(60)) for name in names}
    contents["0/100.exe"] = draw.randbytes(5000)
    place = new_work_dir(spark, "packed")
    found = {r["part"]: r for r in pack_store(_store(spark, contents), place, part_bytes=1000).collect()}

    expected = _expected(contents, 1000)
    assert max(expected) > len(expected) > 5
    assert {p: (r["first_path"], r["last_path"], r["objects"], r["bytes"]) for p, r in found.items()} == {
        p: (held[0], held[-1], len(held), sum(len(contents[h]) for h in held)) for p, held in expected.items()}
    everything = spark.read.parquet(f"{place}/objects").collect()
    assert sorted((r["path"], bytes(r["content"]), r["modified"], r["part"]) for r in everything) == sorted(
        (path, contents[path], WHEN, part) for part, held in expected.items() for path in held)

    wanted = [expected[1][0], expected[max(expected)][-1], "0/050.exe.missing"]
    rows = find_packed(spark, place, wanted)
    assert {r["path"]: bytes(r["content"]) for r in rows.collect()} == {w: contents[w] for w in wanted[:2]}
    read = {int(f.split("part=")[1].split("/")[0]) for f in rows.inputFiles()}
    assert read == {p for p, held in expected.items()
                    if any(held[0].encode() <= w.encode() <= held[-1].encode() for w in wanted)}


def test_packing_an_empty_store_and_looking_nothing_up(spark):
    place = new_work_dir(spark, "packed")
    assert pack_store(spark.createDataFrame([], S.STORE_SCHEMA), place).collect() == []
    assert find_packed(spark, place, ["0/a"]).collect() == []
    assert find_packed(spark, place, []).collect() == []
