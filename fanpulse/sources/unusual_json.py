"""Fallback JSON parser for the rare responses that Spark rejects, with no limit on nesting depth or length."""

import json
import re
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType

from fanpulse.schemas import BOOLEAN, DOUBLE, LONG, schema_of

# Pickle this module by value so the executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FIGURES = ("score", "popularity", "interest", "views")
RECORD = schema_of(
    **dict.fromkeys(FIGURES, DOUBLE), has_interest=BOOLEAN, whole_views=LONG
)
RESPONSE = schema_of(is_readable=BOOLEAN, records=ArrayType(RECORD))

STRING_OR_BRACKET = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[\[\]{}]', re.S)
LEVELS_AT_ONCE = 100


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _parse_integer(digits: str) -> int | float:
    return (
        int(digits)
        if len(digits) <= 20 and -(2**63) <= int(digits) < 2**63
        else float(digits)
    )


def _loads(fragments: list[str]) -> object:
    return json.loads(
        "".join(fragments), parse_int=_parse_integer, parse_constant=_reject_constant
    )


def _load_depth_limited(text: str) -> object:
    """Parse JSON with bounded recursion. Values nested too deeply are validated separately and replaced by ``[]``."""
    fragment_stack: list[list[str]] = [[]]
    depth = position = 0
    for token in STRING_OR_BRACKET.finditer(text):
        is_opening = text[token.start()] in "[{"
        is_closing = text[token.start()] in "]}"
        depth += is_opening
        if is_opening and depth % LEVELS_AT_ONCE == 0:
            fragment_stack[-1].append(text[position : token.start()])
            fragment_stack.append([])
            position = token.start()
        elif is_closing and depth % LEVELS_AT_ONCE == 0 and len(fragment_stack) > 1:
            _loads([*fragment_stack.pop(), text[position : token.end()]])
            fragment_stack[-1].append("[]")
            position = token.end()
        depth -= is_closing
    if depth:
        raise ValueError("the brackets don't balance")
    return _loads([*fragment_stack[0], text[position:]])


def _record(element: object) -> tuple:
    fields = element if isinstance(element, dict) else {}
    numbers = [
        float(fields[name]) if type(fields.get(name)) in (int, float) else None
        for name in FIGURES
    ]
    return (
        *numbers,
        fields.get("interest") is not None,
        fields["views"] if type(fields.get("views")) is int else None,
    )


def _response(payload: bytes, array_name: str) -> tuple | None:
    try:
        records = _load_depth_limited(payload.decode(errors="replace")).get(array_name)
    except ValueError:
        return None
    return (
        (True, [_record(element) for element in records])
        if isinstance(records, list)
        else (records is None, None)
    )


def parse_json_fallback(text: Column, array_name: Column) -> Column:
    """Parse text starting with ``{`` into ``is_readable`` and ``records``. Return null for null or invalid JSON."""
    arrow_type = to_arrow_type(RESPONSE)

    @arrow_udf(RESPONSE)
    def parse_batch(payloads: pa.Array, array_names: pa.Array) -> pa.Array:
        responses = [
            payload and _response(payload, array_names[i].as_py())
            for i, payload in enumerate(payloads.to_pylist())
        ]
        return pa.array(responses, arrow_type)

    # Mark the UDF nondeterministic so the optimizer doesn't re-evaluate it for each filter on its result.
    return parse_batch.asNondeterministic()(text.cast("binary"), array_name)
