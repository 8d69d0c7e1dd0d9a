"""Parse event parameter declarations from signatures or ABI JSON."""

import json
import re
from collections.abc import Iterator
from typing import Any, NamedTuple

_ARRAY = re.compile(r"(?P<element>.+)\[(?P<length>[1-9][0-9]*)?\]", re.DOTALL)
_SINGLE_WORD_TYPE = re.compile(
    r"u?int[0-9]*|address|bool|bytes(?:[1-9]|[12][0-9]|3[0-2])"
)
_SIGNATURE = re.compile(r"[^()]*\((?P<parameters>.*)\)\s*", re.DOTALL)
_PARAMETER = re.compile(
    r"\s*(?P<before>indexed\s+)?(?:tuple(?=\())?(?P<type>(?:\(.*\)|\w+)(?:\[[0-9]*\])*)"
    r"(?P<after>\s+indexed(?=\s+\S))?(?:\s+(?P<name>[^\s()]+))?\s*",
    re.DOTALL,
)


class InvalidDeclarationError(ValueError):
    """Raised when a parameter layout cannot be derived from an event declaration."""


class DeclaredParameter(NamedTuple):
    """A declared event parameter. Tuple types list their components, e.g. `(address,uint8)[]`."""

    name: str
    type: str
    indexed: bool


def from_signature(signature: str) -> list[DeclaredParameter]:
    """Parse parameters from a signature such as `Paid(indexed address who, uint256[] amounts)`."""
    signature_match = _SIGNATURE.fullmatch(signature)
    if not signature_match:
        raise InvalidDeclarationError(f"cannot read the signature {signature!r}")
    parameters = []
    for param_text in filter(
        str.strip, _split_top_level(signature_match["parameters"])
    ):
        param_match = _PARAMETER.fullmatch(param_text)
        if not param_match:
            raise InvalidDeclarationError(
                f"cannot read the parameter {param_text.strip()!r}"
            )
        indexed = bool(param_match["before"] or param_match["after"])
        parameters.append(
            DeclaredParameter(param_match["name"] or "", param_match["type"], indexed)
        )
    return parameters


def from_json(inputs: str) -> list[DeclaredParameter]:
    """Parse parameters from the JSON `inputs` of an ABI entry."""
    try:
        members = _validate_json_objects(json.loads(inputs))
        abi_types = list(map(_json_type, members))
    except (json.JSONDecodeError, RecursionError) as error:
        raise InvalidDeclarationError("the inputs are not JSON") from error
    return [
        DeclaredParameter(
            str(member.get("name") or ""), abi_type, member.get("indexed") is True
        )
        for member, abi_type in zip(members, abi_types)
    ]


def static_word_count(declared_type: str) -> int | None:
    """Return a static type's size in words, or None for dynamic types (not encoded inline)."""
    if array_match := _ARRAY.fullmatch(declared_type):
        element_words = static_word_count(array_match["element"])
        return (
            element_words * int(array_match["length"])
            if element_words and array_match["length"]
            else None
        )
    if declared_type.startswith("(") and (components := from_signature(declared_type)):
        sizes = [static_word_count(component.type) for component in components]
        return sum(sizes) if all(sizes) else None
    if declared_type in ("string", "bytes"):
        return None
    if not _SINGLE_WORD_TYPE.fullmatch(declared_type):
        raise InvalidDeclarationError(f"cannot decode the type {declared_type!r}")
    return 1


def _split_top_level(text: str) -> Iterator[str]:
    """Split on commas outside parentheses."""
    depth = start = 0
    for index, character in enumerate(text):
        depth += (character == "(") - (character == ")")
        if character == "," and not depth:
            yield text[start:index]
            start = index + 1
    yield text[start:]


def _validate_json_objects(members: Any) -> list[dict]:
    if not isinstance(members, list) or not all(
        isinstance(member, dict) for member in members
    ):
        raise InvalidDeclarationError("the parameters are not an array of objects")
    return members


def _json_type(member: dict) -> str:
    declared_type = member.get("type")
    if not declared_type or not isinstance(declared_type, str):
        raise InvalidDeclarationError("a parameter lacks its type")
    if not declared_type.startswith("tuple"):
        return declared_type
    components = ",".join(
        map(_json_type, _validate_json_objects(member.get("components")))
    )
    return f"({components}){declared_type.removeprefix('tuple')}"
