"""JSON payload decoding for the denied requests topic.

Nearly every payload is a flat object of plain ASCII strings and takes a fast path using built-in
functions. The rest fall back to a pandas UDF, because Spark's JSON functions are either too lenient
(trailing text) or too strict (duplicate keys), and none of them preserves key order.
"""

import ast
import json
import re
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    element_at,
    lit,
    pandas_udf,
    replace,
    split,
    struct,
    when,
)

PAYLOAD_FIELDS = ("country", "path", "method", "timestamp")
_FIELDS = ("literal", *PAYLOAD_FIELDS)

# Printable ASCII without quotes or backslashes, which is identical in JSON and Python literals.
_PLAIN_STRING_PATTERN = r'"[ !#-&(-\[\]-~]*"'
_STANDARD_LAYOUT_PATTERN = (
    rf'\A\{{"country": ?{_PLAIN_STRING_PATTERN}, ?"path": ?{_PLAIN_STRING_PATTERN}, ?'
    rf'(?:"method": ?{_PLAIN_STRING_PATTERN}, ?)?"timestamp": ?{_PLAIN_STRING_PATTERN}\}}\z'
)
_JSON_TOKEN_PATTERN = re.compile(
    r'"[^"\\]*(?:\\.[^"\\]*)*"?|[\[\]{}]|[^"\[\]{}]+', re.DOTALL
)
_LITERAL_TOKEN_PATTERN = re.compile(
    r""""[^"\\]*(?:\\.[^"\\]*)*"|'[^'\\]*(?:\\.[^'\\]*)*'|True|False|None|inf"""
)
_PYTHON_TO_JSON_TOKENS = {
    "True": "true",
    "False": "false",
    "None": "null",
    "inf": "1e999",
}


class _RawRepr:
    """Wrapper whose ``repr`` is the given text, verbatim."""

    def __init__(self, text: str):
        self.text = text

    def __repr__(self) -> str:
        return self.text


def _loads(text: str, substitutions: Sequence[object] = ()) -> object:
    """Parse strict JSON, allowing one ``NaN`` placeholder for each value in ``substitutions``."""
    pending = list(reversed(substitutions))

    def parse_constant(name: str) -> object:
        if name != "NaN" or not pending:
            raise ValueError(f"{name} is not JSON")
        return pending.pop()

    def parse_int(digits: str) -> _RawRepr:
        # Keep integers as text because ``int`` rejects very long digit strings.
        return _RawRepr("0" if digits == "-0" else digits)

    return json.loads(text, parse_int=parse_int, parse_constant=parse_constant)


def _loads_deeply_nested(text: str) -> tuple[object, str]:
    """Parse JSON that exceeds the recursion limit, returning its root container and Python literal.

    Each container is decoded separately, with numbered placeholders for its nested containers.
    """
    containers, stack = [], [([], [])]
    for token in _JSON_TOKEN_PATTERN.findall(text):
        if token in ("[", "{"):
            stack.append(([], []))
        stack[-1][0].append(token)
        if token in ("]", "}") and len(stack) > 1:
            tokens, placeholders = stack.pop()
            stack[-1][0].append("NaN")
            stack[-1][1].append(_RawRepr(f"\0{len(containers)}\0"))
            containers.append(_loads("".join(tokens), placeholders))
    if len(stack) > 1:
        raise ValueError("a container is not closed")
    tokens, placeholders = stack[0]
    literal_parts = []
    pending = repr(_loads("".join(tokens), placeholders)).split("\0")
    while pending:
        part = pending.pop()
        if part.isdigit():
            pending += reversed(repr(containers[int(part)]).split("\0"))
        else:
            literal_parts.append(part)
    return containers[-1], "".join(literal_parts)


def _decode_payload(text: str) -> dict[str, str]:
    try:
        try:
            value = _loads(text)
            literal = repr(value)
        except RecursionError:
            value, literal = _loads_deeply_nested(text)
    except ValueError:
        return {}
    fields = {"literal": literal}
    for name in PAYLOAD_FIELDS:
        if isinstance(value, dict) and isinstance(value.get(name), str):
            # JSON can encode unpaired surrogates, which are invalid in a UTF-8 column.
            fields[name] = re.sub(r"[\ud800-\udfff]", "\ufffd", value[name])
    return fields


def _decode_batch(texts: pd.Series) -> pd.DataFrame:
    non_null_texts = texts.dropna()
    decoded = [_decode_payload(text) for text in non_null_texts]
    return pd.DataFrame(
        decoded, non_null_texts.index, list(_FIELDS), dtype=object
    ).reindex(texts.index)


def split_standard_layout(text: Column) -> Column:
    """Split a payload on double quotes if it has the standard producer layout; otherwise return null."""
    return when(text.rlike(_STANDARD_LAYOUT_PATTERN), split(text, '"'))


def decode(text: Column, tokens: Column) -> Column:
    """Decode a payload into a struct of ``literal`` and the top-level string ``PAYLOAD_FIELDS``.

    ``tokens`` is the result of :func:`split_standard_layout`. ``literal`` is the whole value as a
    Python literal, or null if ``text`` is not strict JSON.
    """
    fields = {
        "country": tokens[3],
        "path": tokens[7],
        "method": when(tokens[9] == "method", tokens[11]),
        "timestamp": element_at(tokens, -2),
    }
    entries = [concat(lit(f"'{name}': '"), v, lit("'")) for name, v in fields.items()]
    literal = concat(lit("{"), concat_ws(", ", *entries), lit("}"))
    fast_path = struct(
        literal.alias("literal"), *(v.alias(name) for name, v in fields.items())
    )
    decode_udf = pandas_udf(
        _decode_batch, ", ".join(f"{name} string" for name in _FIELDS)
    )
    # Mark as nondeterministic so Spark does not inline the decoding into every downstream field filter.
    fallback = decode_udf.asNondeterministic()(when(tokens.isNull(), text))
    return when(tokens.isNotNull(), fast_path).otherwise(fallback)


def _token_to_json(atom: re.Match) -> str:
    return _PYTHON_TO_JSON_TOKENS.get(atom[0]) or json.dumps(ast.literal_eval(atom[0]))


def _literals_to_json(literals: pd.Series) -> pd.Series:
    return literals.map(
        lambda text: _LITERAL_TOKEN_PATTERN.sub(_token_to_json, text),
        na_action="ignore",
    )


def literal_to_json(literal: Column) -> Column:
    """Convert a ``literal`` produced by :func:`decode` back to JSON."""
    double_quoted = replace(literal, lit("'"), lit('"'))
    is_standard_layout = ~literal.contains('"') & double_quoted.rlike(
        _STANDARD_LAYOUT_PATTERN
    )
    to_json_udf = pandas_udf(_literals_to_json, "string").asNondeterministic()
    return when(is_standard_layout, double_quoted).otherwise(
        to_json_udf(when(~is_standard_layout, literal))
    )
