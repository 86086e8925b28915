"""Zone-free instants against Python's own ISO 8601 reading, on generated text."""

from __future__ import annotations

import random
import re
from datetime import datetime, timezone

from pyspark.sql import functions as F

from headway.functions.time import add_seconds, epoch_micros, parse_instant, whole_seconds_between


def python_micros(text: str) -> int | None:
    """Epoch microseconds of an ISO 8601 date-time that carries an offset, else None."""
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}(:?\d{2})?)", text):
        return None
    body, frac_micros = text, 0
    m = re.search(r"\.(\d+)", body)
    if m:
        frac_micros = int((m.group(1) + "000000")[:6])
        body = body[: m.start()] + body[m.end():]
    body = body.replace("Z", "+00:00")
    zone = re.search(r"([+-])(\d{2}):?(\d{2})?$", body)
    sign, hh, mm = zone.group(1), zone.group(2), zone.group(3) or "00"
    body = body[: zone.start()] + f"{sign}{hh}:{mm}"
    try:
        value = datetime.fromisoformat(body.replace(" ", "T"))
    except ValueError:
        return None
    delta = value - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds + frac_micros


def generated_times(n: int, seed: int = 5) -> list[str]:
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        date = f"{rng.randint(1999, 2031):04d}-{rng.randint(1, 12):02d}-{rng.randint(1, 31):02d}"
        clock = f"{rng.randint(0, 23):02d}:{rng.randint(0, 59):02d}"
        if rng.random() < 0.8:
            clock += f":{rng.randint(0, 59):02d}"
            if rng.random() < 0.5:
                clock += "." + "".join(rng.choice("0123456789") for _ in range(rng.randint(1, 9)))
        zone = rng.choice(["Z", "+01:00", "+02:00", "-05:00", "+0530", "+01", "", "z", " UTC"])
        sep = rng.choice(["T", "T", "T", " "])
        text = f"{date}{sep}{clock}{zone}"
        if rng.random() < 0.05:
            text = rng.choice(["", "x", "n/a", date, text[:-1], text + " "])
        out.append(text)
    return out


def test_parse_instant_matches_python(spark):
    texts = generated_times(3000)
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.us for r in df.select("t", epoch_micros(parse_instant("t")).alias("us")).collect()}
    mismatches = [(t, got[t], python_micros(t)) for t in texts if got[t] != python_micros(t)]
    assert not mismatches, mismatches[:5]
    assert sum(v is not None for v in got.values()) > 1000


def test_seconds_arithmetic_is_exact(spark):
    df = spark.createDataFrame(
        [("2024-03-31T00:59:30Z", "2024-03-31T01:02:31.999999Z", 5), ("2024-01-01T00:00:00Z", "2023-12-31T23:57:00.5Z", -1)],
        "a string, b string, d int",
    )
    rows = df.select(
        whole_seconds_between(parse_instant("a"), parse_instant("b")).alias("gap"),
        epoch_micros(add_seconds(parse_instant("a"), F.col("d"))).alias("moved"),
        epoch_micros(parse_instant("a")).alias("base"),
    ).collect()
    assert [r.gap for r in rows] == [181, -179]
    assert [r.moved - r.base for r in rows] == [5_000_000, -1_000_000]
