"""Decoding round trip: generated pings serialised to JSON decode back to their fields."""

from __future__ import annotations

import json
import random

from headway.schema import PING_LEAVES, flat_name
from headway.sources.feeds import decode_pings, flat_pings
from pyspark.sql import types as T
from tests.builders import records


def _value(rng: random.Random, dtype: T.DataType):
    """A JSON value for a leaf: usually of the right type, sometimes not, sometimes absent."""
    roll = rng.random()
    if roll < 0.1:
        return None
    if roll < 0.2:
        return rng.choice(["7", 1.5, True, {"k": 1}])  # mistyped on purpose
    if isinstance(dtype, T.IntegerType):
        return rng.randint(-100000, 100000)
    if isinstance(dtype, T.BooleanType):
        return rng.random() < 0.5
    if isinstance(dtype, T.ArrayType):
        return [rng.choice([round(rng.uniform(1, 999), 6), "14.4", None]) for _ in range(rng.randint(0, 3))]
    return rng.choice(["at_stop", " AT_STOP ", "Praha – Zličín", "x" * rng.randint(0, 40), 42, 3.25])


def _expected(value, dtype: T.DataType):
    """What the decoder should give for that JSON value."""
    if value is None:
        return None
    if isinstance(dtype, T.IntegerType):
        return value if type(value) is int else None
    if isinstance(dtype, T.BooleanType):
        return value if type(value) is bool else None
    if isinstance(dtype, T.ArrayType):
        if not isinstance(value, list):
            return None
        return [None if v is None else (v if isinstance(v, str) else repr(v)) for v in value]
    if isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (int, float)):
        return repr(value)
    return json.dumps(value, separators=(",", ":"))


def _ping(rng: random.Random) -> tuple[dict, dict]:
    doc: dict = {}
    want = {}
    for path, dtype in PING_LEAVES:
        v = _value(rng, dtype)
        node = doc
        for part in path[:-1]:
            node = node.setdefault(part, {})
        if v is not None or rng.random() < 0.5:
            node[path[-1]] = v
        want[flat_name(path)] = _expected(v, dtype)
    doc.setdefault("properties", {}).setdefault("extra", {"undeclared": [1, 2]})
    return doc, want


def test_generated_pings_decode_to_their_fields(spark):
    rng = random.Random(11)
    pairs = [_ping(rng) for _ in range(300)]
    got = flat_pings(decode_pings(records(spark, [doc for doc, _ in pairs]))).collect()
    assert len(got) == len(pairs)
    for row, (_, want) in zip(got, pairs):
        assert row.asDict() == want
