"""Scalar column expressions: paths, timestamps, MIME detection, ids."""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from folio.functions import (
    base_name, child_path, folder_key,
    parent_path, parse_timestamp, path_depth, relative_path,
)

UTC = dt.timezone.utc


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first().r


PATHS = [
    # path, depth, relative, base name of relative, parent of relative
    ("", 0, "", "", None),
    ("Clients", 0, "Clients", "Clients", None),
    ("Clients/Acme", 1, "", "", None),
    ("Clients/Acme/Tax", 2, "Tax", "Tax", None),
    ("Clients/Acme/Tax/2024/", 4, "Tax/2024", "2024", "Tax"),
    ("/Clients/Acme/x", 3, "Clients/Acme/x", "x", "Clients/Acme"),
    ("Clients/Acme/a%_b/é", 3, "a%_b/é", "é", "a%_b"),
]


@pytest.mark.parametrize("path,depth,rel,base,parent", PATHS)
def test_path_parts(spark, path, depth, rel, base, parent):
    row = spark.createDataFrame([(path,)], "p string").select(
        path_depth("p").alias("d"), relative_path("p").alias("r")
    ).select("d", "r", base_name("r").alias("b"), parent_path("r").alias("pp")).first()
    assert (row.d, row.r, row.b, row.pp) == (depth, rel, base, parent)


def test_child_path_and_folder_key(spark):
    df = spark.createDataFrame([("", "a"), ("Clients", "a"), ("Clients/A//", "x")], "p string, n string")
    rows = df.select(child_path("p", "n").alias("c"), folder_key("p").alias("k")).collect()
    assert [r.c for r in rows] == ["a", "Clients/a", "Clients/A///x"]
    assert [r.k for r in rows] == ["/", "Clients/", "Clients/A/"]


TIMES = [
    ("2024-03-01T10:00:00Z", dt.datetime(2024, 3, 1, 10, tzinfo=UTC)),
    ("20240301T100000", dt.datetime(2024, 3, 1, 10, tzinfo=UTC)),
    ("2024-03-01T10:00:00-08:00", dt.datetime(2024, 3, 1, 18, tzinfo=UTC)),
    ("2024-03-01T10:00:00+05:30", dt.datetime(2024, 3, 1, 4, 30, tzinfo=UTC)),
    ("2024-03-01", dt.datetime(2024, 3, 1, tzinfo=UTC)),
    ("2024-03-01 10:00", dt.datetime(2024, 3, 1, 10, tzinfo=UTC)),
    ("2023-07-16T03:16:12.484Z", dt.datetime(2023, 7, 16, 3, 16, 12, 484000, tzinfo=UTC)),
    ("2023-07-16T03:16:12.000001", dt.datetime(2023, 7, 16, 3, 16, 12, 1, tzinfo=UTC)),
    (None, None), ("", None), ("junk", None), ("N/A", None), ("2024", None), ("2024-03", None),
    ("10:00:00", None), ("2024-02-30T00:00:00Z", None), ("0000-00-00T00:00:00Z", None),
    ("0000-01-01", None), (" 2024-03-01T10:00:00Z", None), ("2024-03-01T10:00:00Z ", None),
    ("2024-03-01T24:00:00Z", None), ("2024-03-01T10:00:60Z", None),
    ("2024-03-01T10:00:00.1234567Z", None),
]


@pytest.mark.parametrize("text,expected", TIMES)
def test_parse_timestamp(spark, text, expected):
    got = _one(spark, parse_timestamp, text)
    if expected is None:
        assert got is None
    else:
        assert got.replace(tzinfo=UTC) == expected


def _parse_plain(text):
    """The accepted forms, parsed with Python's re and datetime, as microseconds since 1970."""
    if text is None:
        return None
    ext = re.fullmatch(
        r"(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?"
        r"(Z|[+-]\d{2}:\d{2})?)?", text, re.ASCII)
    cmp_ = re.fullmatch(r"(\d{4})(\d{2})(\d{2})T(\d{2})(\d{2})(\d{2})(Z|[+-]\d{2}:\d{2})?",
                        text, re.ASCII)
    if ext:
        y, mo, d, h, mi, sec, frac, zone = ext.groups()
    elif cmp_:
        (y, mo, d, h, mi, sec, zone), frac = cmp_.groups(), None
    else:
        return None
    try:
        t = dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(sec or 0),
                        int((frac or "").ljust(6, "0")), tzinfo=UTC)
    except ValueError:
        return None
    if zone and zone != "Z":
        oh, om = int(zone[1:3]), int(zone[4:6])
        if oh > 23 or om > 59:
            return None
        sign = -1 if zone[0] == "-" else 1
        t = t - sign * dt.timedelta(hours=oh, minutes=om)
    return (t - dt.datetime(1970, 1, 1, tzinfo=UTC)) // dt.timedelta(microseconds=1)


def _random_time_text(rng):
    def two(hi):
        return f"{rng.randint(0, hi):02d}"

    y = f"{rng.choice([rng.randint(1000, 9999), rng.randint(0, 9999)]):04d}"
    date = [y, two(13), two(32)]
    clock = [two(25), two(61), two(61)]
    frac = "".join(rng.choice("0123456789") for _ in range(rng.randint(1, 7)))
    zone = rng.choice(["", "Z", f"+{two(25)}:{two(61)}", f"-{two(25)}:{two(61)}", "+0100", "z"])
    if rng.random() < 0.2:
        text = "".join(date) + "T" + "".join(clock) + zone
    else:
        text = "-".join(date)
        k = rng.randint(0, 4)
        if k >= 1:
            text += rng.choice("T T") + ":".join(clock[:2])
        if k >= 2:
            text += ":" + clock[2]
        if k >= 3:
            text += "." + frac
        if k >= 1:
            text += zone
    mutate = rng.random()
    if mutate < 0.05:
        text = " " + text
    elif mutate < 0.1:
        text = text + rng.choice(["\n", " ", "x"])
    elif mutate < 0.15:
        text = text[: rng.randint(0, len(text))]
    return text


def test_parse_timestamp_matches_plain_parser(spark):
    # Made-up modified-time texts: valid and invalid dates, clocks, fractions and zones.
    rng = random.Random(7)
    texts = [_random_time_text(rng) for _ in range(3000)] + [t for t, _ in TIMES]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, v string")
    got = {r.i: r.us for r in df.select("i", F.unix_micros(parse_timestamp("v")).alias("us")).collect()}
    bad = [(t, got[i], _parse_plain(t)) for i, t in enumerate(texts) if got[i] != _parse_plain(t)]
    assert not bad, bad[:5]
    assert sum(v is not None for v in got.values()) > 500


MIMES = [
    ("25504446", "application/pdf"),
    ("89504E470D0A1A0A", "image/png"),
    ("FFD8FF", "image/jpeg"),
    ("47494638", "application/octet-stream"),  # 'GIF8' alone is not a full signature
    ("474946383961", "image/gif"),
    ("49492A00", "image/tiff"),
    ("4D4D002A", "image/tiff"),
    ("524946460000000057454250", "image/webp"),
    ("000000186674797068656963", "image/heic"),
    ("00000020667479706973", "application/octet-stream"),  # brand cut short
    ("000000206674797069736F6D", "video/mp4"),
    ("504B0304", "application/zip"),
    ("D0CF11E0A1B11AE1", "application/x-ole-storage"),
    ("68656C6C6F", "application/octet-stream"),
    ("", "application/octet-stream"),
    ("0D0A0D0A25504446", "application/octet-stream"),  # a late '%PDF' does not count
]
