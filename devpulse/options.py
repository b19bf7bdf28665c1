"""Parse query options from strings using the query function's type hints."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import UTC, date, datetime
from types import UnionType
from typing import get_args, get_origin, get_type_hints


class BadOption(ValueError):
    """Raised when a query option is unknown or has an invalid value."""


def _parse(text: str, target_type: type) -> object:
    if get_origin(target_type) is UnionType:
        return _parse(text, get_args(target_type)[0])
    if get_origin(target_type) in (Collection, Sequence):
        return [_parse(item, get_args(target_type)[0]) for item in text.split(",")]
    if target_type is datetime:
        timestamp = datetime.fromisoformat(text)
        return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    if target_type is date:
        return date.fromisoformat(text)
    if target_type is bool and text in ("true", "false"):
        return text == "true"
    if target_type in (str, int, float):
        return target_type(text)
    raise ValueError(text)


def parse_options(query: Callable, raw_options: Mapping[str, str]) -> dict[str, object]:
    """Parse keyword arguments for ``query``. Lists are comma-separated; timestamps default to UTC."""
    hints = get_type_hints(query).items()
    option_types = {
        name: hint
        for name, hint in hints
        if name not in ("spark", "data_dir", "return")
    }
    options = {}
    for name, text in raw_options.items():
        if name not in option_types:
            raise BadOption(
                f"{query.__name__} has no option {name}; it has {list(option_types)}"
            )
        try:
            options[name] = _parse(text, option_types[name])
        except ValueError as error:
            raise BadOption(f"The option {name} cannot be {text!r}") from error
    return options
