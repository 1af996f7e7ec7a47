"""Request targets and lenient URL decoding."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    array_remove,
    concat_ws,
    create_map,
    element_at,
    lit,
    ltrim,
    map_from_arrays,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    struct,
    substring_index,
    transform,
    url_decode,
    when,
)

_MALFORMED_ESCAPE = r"%(?![0-9A-Fa-f]{2})"
_ENCODED_SURROGATE = r"(?i)%ED(?=%[AB][0-9A-F])"


def request_target(path: Column, query: Column) -> Column:
    """Join the path and query string as they appeared in the HTTP request line."""
    return concat_ws("?", path, query)


def strip_leading_slashes(path: Column) -> Column:
    """Strip leading slashes to convert a path to an object key."""
    return ltrim(path, lit("/"))


def form_decode(value: Column) -> Column:
    """Decode ``+`` and UTF-8 escapes. Malformed escapes are preserved; invalid bytes become U+FFFD."""
    escaped = regexp_replace(value, _MALFORMED_ESCAPE, "%25")
    # Java emits one U+FFFD per encoded surrogate, whereas Unicode recommends one per byte.
    escaped = regexp_replace(escaped, _ENCODED_SURROGATE, "%FF")
    plus_decoded = replace(value, lit("+"), lit(" "))
    return when(value.contains("%"), url_decode(escaped)).otherwise(plus_decoded)


def percent_decode(path: Column) -> Column:
    """Decode like :func:`form_decode`, but preserve plus signs."""
    decoded = form_decode(replace(path, lit("+"), lit("%2B")))
    return when(path.contains("%"), decoded).otherwise(path)


def _split_query_params(query: Column) -> Column:
    return array_remove(split(query, "&"), "")


def _name(argument: Column) -> Column:
    return form_decode(substring_index(argument, "=", 1))


def _value(argument: Column) -> Column:
    return form_decode(regexp_extract(argument, r"(?s)=(.*)", 1))


def first_query_param(query: Column, name: str) -> Column:
    """Return the first decoded value of query parameter ``name``, or null if it is missing or empty.

    ``name`` must be ASCII letters and digits, any of which may be percent-encoded in the query.
    """
    name_pattern = "".join(f"(?:{char}|(?i:%{ord(char):02x}))" for char in name)
    value = regexp_extract(query, rf"(?:\A|&){name_pattern}(?:=([^&]*)|&|\z)", 1)
    return when(value != "", form_decode(value))


def argument_map(query: Column) -> Column:
    """Map each decoded query parameter name to its first value, or '' if it has no value."""

    def build_first_value_map(pairs: Column) -> Column:
        names = array_distinct(pairs["names"])
        return map_from_arrays(
            names,
            transform(
                names,
                lambda name: element_at(
                    pairs["values"], array_position(pairs["names"], name).cast("int")
                ),
            ),
        )

    params = _split_query_params(query)
    decoded = struct(
        transform(params, _name).alias("names"),
        transform(params, _value).alias("values"),
    )
    # Bind the parameters to a lambda variable via a one-element array so they are decoded only once.
    param_map = transform(array(decoded), build_first_value_map)[0]
    return when(query.isNotNull(), param_map).otherwise(
        create_map().cast("map<string, string>")
    )
