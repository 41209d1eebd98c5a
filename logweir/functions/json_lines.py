"""Field extraction from JSON Lines records."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from logweir.functions.syntax import identifier, literal, matches

# Expected JSON member types, as patterns matching Spark's variant type names.
STRING = "STRING"
INTEGER = "BIGINT"
NUMBER = "BIGINT|DOUBLE|DECIMAL.*"

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def split_json_members(line: str, members: Mapping[str, str]) -> str:
    """Extract one token per entry in ``members``, a ``{dotted.path: JSON type}`` mapping.

    A token is null if its member is missing or has the wrong type. All tokens are null unless the
    line is exactly one complete JSON object.
    """
    tokens = ", ".join(
        _extract_typed_member(path, json_type) for path, json_type in members.items()
    )
    schema = literal(_build_struct_type(path.split(".") for path in members))
    document = f"if({_is_single_json_object(line)}, from_json({line}, {schema}, {_STRICT_JSON_OPTIONS}), NULL)"
    return f"transform(array({document}), document -> array({tokens}))[0]"


def flatten_json_members(line: str) -> str:
    """Flatten a JSON object into an array of string ``key``/``value`` pairs; null for non-objects.

    Nested objects are flattened one level, using dotted keys.
    """
    prefix_key = "nested -> struct(concat(member.key, '.', nested.key) AS key, nested.value AS value)"
    flattened = f"coalesce(transform({_parse_json_entries('member.value')}, {prefix_key}), array(member))"
    return f"flatten(transform({_parse_json_entries(line)}, member -> {flattened}))"


def _parse_json_entries(text: str) -> str:
    object_or_null = f"if(startswith(ltrim({text}), '{{'), {text}, NULL)"
    return f"map_entries(from_json({object_or_null}, 'map<string, string>'))"


def _extract_typed_member(path: str, json_type: str) -> str:
    member = "document" + "".join(f"[{literal(name)}]" for name in path.split("."))
    has_expected_type = matches(f"schema_of_variant({member})", json_type)
    return f"if({has_expected_type}, CAST({member} AS STRING), NULL)"


def _build_struct_type(paths: Iterable[list[str]]) -> str:
    children: dict[str, list[list[str]]] = {}
    for name, *rest in paths:
        children.setdefault(name, []).extend([rest] if rest else [])
    fields = (
        f"{identifier(name)}: {_build_struct_type(nested) if nested else 'VARIANT'}"
        for name, nested in children.items()
    )
    return f"STRUCT<{', '.join(fields)}>"


def _is_single_json_object(line: str) -> str:
    # from_json ignores trailing content after the first value. Wrapping the line in an array, both
    # alone and with a second element, verifies that it is exactly one value.
    object_start_pattern = literal(r"^\s*\{")
    return (
        f"{line} RLIKE {object_start_pattern}"
        f" AND json_array_length(concat('[', {line}, ']')) = 1"
        f" AND json_array_length(concat('[', {line}, ',0]')) = 2"
        f" AND from_json({line}, 'map<string, string>', {_STRICT_JSON_OPTIONS}) IS NOT NULL"
    )
