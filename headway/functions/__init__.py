"""Column expressions shared by the operators. All are Spark built-ins, so they stay
inside whole-stage code generation and never leave the JVM."""
from headway.functions.json import decode_json, is_json_object
from headway.functions.time import (
    MICROS_PER_SECOND,
    add_seconds,
    epoch_micros,
    parse_instant,
    truncated_seconds,
    whole_seconds_between,
)

__all__ = [
    "MICROS_PER_SECOND",
    "add_seconds",
    "decode_json",
    "epoch_micros",
    "is_json_object",
    "parse_instant",
    "truncated_seconds",
    "whole_seconds_between",
]
