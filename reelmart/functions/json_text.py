"""A strict JSON decoder for document shapes and for the few inputs that Spark cannot parse exactly.

Objects decode to tuples of key-value pairs and numbers to bytes, preserving both as written.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from typing import Any

Path = Sequence[str | int]

_BLANKS = re.compile(r"[ \t\n\r]*")


def decode(text: str) -> Any:
    """Decode exactly one JSON value of any nesting depth, or raise ``ValueError``."""
    decoder = json.JSONDecoder(
        object_pairs_hook=tuple,
        parse_int=str.encode,
        parse_float=str.encode,
        parse_constant=_reject_constant,
    )
    try:
        return decoder.decode(text)
    except RecursionError:
        return _decode_with_stack(decoder, text)


def describe(text: str, paths: Sequence[Path]) -> tuple:
    """Return the root type, the top-level Response and Error if they are strings, and each path's scalar as text."""
    try:
        root = decode(text)
    except ValueError:
        return None, None, None, None
    if not isinstance(root, tuple):
        return "other", None, None, None
    status_fields = map(dict(root).get, ("Response", "Error"))
    response, error = (
        value if isinstance(value, str) else None for value in status_fields
    )
    return (
        "object",
        response,
        error,
        [_get_string_at_path(root, path) for path in paths],
    )


def flat_keys(text: str) -> list[str | None] | None:
    """Return the flattened key of each leaf in document order, or None if the text is not a JSON object.

    For duplicate keys, all but the last occurrence are None.
    """
    try:
        root = decode(text)
    except ValueError:
        return None
    if not isinstance(root, tuple):
        return None
    # The stack visits leaves in reverse document order, so keep the first one seen for each flattened key.
    keys, seen, stack = [], set(), list(root)
    while stack:
        key, value = stack.pop()
        if isinstance(value, tuple | list):
            children = value if isinstance(value, tuple) else enumerate(value)
            stack.extend((f"{key}_{segment}", child) for segment, child in children)
        else:
            keys.append(None if key in seen else key)
            seen.add(key)
    return keys[::-1]


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _get_string_at_path(value: Any, path: Path) -> str | None:
    for segment in path:
        if isinstance(segment, int):
            value = (
                value[segment]
                if isinstance(value, list) and segment < len(value)
                else None
            )
        else:
            value = dict(value).get(segment) if isinstance(value, tuple) else None
    if isinstance(value, bool):
        return json.dumps(value)
    if isinstance(value, bytes):
        return value.decode()
    return value if isinstance(value, str) else None


def _decode_with_stack(decoder: json.JSONDecoder, text: str) -> Any:
    """Parse containers iteratively, using ``decoder`` only for scalars. Object keys and values alternate in ``items``."""
    stack, end_char, items, pos = [], "", [], 0
    while True:
        pos = _BLANKS.match(text, pos).end()
        after_key = end_char == "}" and len(items) % 2
        if text[pos : pos + 1] == end_char and not after_key and (stack or items):
            if not stack:
                return items[0]
            value = items if end_char == "]" else tuple(zip(items[0::2], items[1::2]))
            (end_char, items), pos = stack.pop(), pos + 1
            items.append(value)
            continue
        if items:
            if not stack or text[pos : pos + 1] != (":" if after_key else ","):
                raise ValueError(f"unexpected text at {pos}")
            pos = _BLANKS.match(text, pos + 1).end()
        if end_char == "}" and not after_key and not text.startswith('"', pos):
            raise ValueError(f"no key at {pos}")
        if text.startswith(("{", "["), pos):
            stack.append((end_char, items))
            end_char = "}" if text[pos] == "{" else "]"
            items = []
            pos = pos + 1
        else:
            value, pos = decoder.raw_decode(text, pos)
            items.append(value)
