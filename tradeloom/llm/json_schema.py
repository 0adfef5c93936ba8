"""Strict JSON parsing and JSON Schema validation, as expressions over Spark's variant type."""

import json
import operator
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradeloom.llm.corpus import bind

# A schema is an object of keywords, or a boolean that accepts or rejects every value.
Schema = Mapping | bool
Check = Callable[[Column, Schema], Column]

# Maps each JSON Schema type to a regex for the prefix of Spark's variant type name.
_TYPE_NAMES = {
    "null": "VOID",
    "boolean": "BOOLEAN",
    "integer": r"BIGINT|DECIMAL\(\d+,0\)",
    "number": "BIGINT|DECIMAL|DOUBLE",
    "string": "STRING",
    "array": "ARRAY",
    "object": "OBJECT",
}
_BOUNDS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", operator.ge),
    "maxLength": ("string", operator.le),
    "minItems": ("array", operator.ge),
    "maxItems": ("array", operator.le),
    "minProperties": ("object", operator.ge),
    "maxProperties": ("object", operator.le),
}
_ARRAY_KEYWORDS = {"items", "prefixItems", "uniqueItems"}
_OBJECT_KEYWORDS = {"properties", "required", "additionalProperties"}
_VALUE_KEYWORDS = {
    "type",
    "enum",
    "const",
    "pattern",
    "allOf",
    "anyOf",
    "oneOf",
    "not",
    "$ref",
}
_ANNOTATION_KEYWORDS = set(
    "$schema $comment $defs definitions title description default deprecated examples format".split()
)


def parse_json_strict(text: Column) -> Column:
    """Parse ``text`` as a variant, returning null unless it is exactly one JSON value without duplicate keys.

    Spark ignores trailing content after a value, so the text is parsed inside both an array and an object. Only
    trailing whitespace is valid in both.
    """
    in_array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit("}")))
    return F.when(
        in_array.isNotNull(), F.try_variant_get(in_object, "$.value", "variant")
    )


def matches_schema(value: Column, schema: Schema) -> Column:
    """Return whether a non-null variant satisfies ``schema``.

    ``$ref`` may point anywhere within the schema. External references, recursive references and unsupported keywords
    raise ``ValueError``, so no constraint is silently ignored.
    """

    def check(
        instance: Column, node: Schema, ref_stack: tuple[str, ...] = ()
    ) -> Column:
        if isinstance(node, bool):
            return F.lit(node)
        if unsupported := node.keys() - _ANNOTATION_KEYWORDS.union(
            _VALUE_KEYWORDS, _ARRAY_KEYWORDS, _OBJECT_KEYWORDS, _BOUNDS
        ):
            raise ValueError(f"unsupported JSON Schema keywords: {sorted(unsupported)}")
        nested = _nested_checks(
            instance, node, lambda child, subschema: check(child, subschema, ref_stack)
        )
        checks = [*_leaf_checks(instance, node), *nested]
        if (pointer := node.get("$ref")) in ref_stack:
            raise ValueError(f"recursive JSON Schema reference: {pointer}")
        if pointer is not None:
            checks.append(
                check(instance, _resolve_ref(pointer, schema), (*ref_stack, pointer))
            )
        return _all(checks)

    return check(value, schema)


def _resolve_ref(pointer: str, root: Mapping) -> Schema:
    document, *tokens = (
        token.replace("~1", "/").replace("~0", "~") for token in pointer.split("/")
    )
    try:
        node = {"#": root}[document]
        for token in tokens:
            node = node[int(token) if isinstance(node, list) else token]
    except LookupError as error:
        raise ValueError(
            f"JSON Schema reference not found in the schema: {pointer}"
        ) from error
    return node


def _all(checks: Iterable[Column]) -> Column:
    return reduce(operator.and_, checks, F.lit(True))


def _any(checks: Iterable[Column]) -> Column:
    return reduce(operator.or_, checks, F.lit(False))


def _is_type(value: Column, json_type: str) -> Column:
    spark_type = F.schema_of_variant(value)
    type_matches = spark_type.rlike(f"^(?:{_TYPE_NAMES[json_type]})")
    if json_type != "integer":
        return type_matches
    # A number with an exponent, such as 1e3, is parsed as a double even if it is an integer.
    return F.when(spark_type == "DOUBLE", value.try_cast("double") % 1 == 0).otherwise(
        type_matches
    )


def _check_if_type(value: Column, json_type: str, check: Column) -> Column:
    return F.when(_is_type(value, json_type), check).otherwise(True)


def _matches_enum(value: Column, allowed: Iterable) -> Column:
    return F.to_json(value).isin(
        [F.to_json(F.parse_json(F.lit(json.dumps(option)))) for option in allowed]
    )


def _leaf_checks(value: Column, schema: Mapping) -> Iterable[Column]:
    """Yield one check per keyword that has no subschema."""
    text = value.try_cast("string")
    measures = {
        "number": value.try_cast("double"),
        "string": F.length(text),
        "array": F.size(value.try_cast("array<variant>")),
        "object": F.size(value.try_cast("map<string, variant>")),
    }
    for keyword, (json_type, compare) in _BOUNDS.items():
        if keyword in schema:
            yield _check_if_type(
                value, json_type, compare(measures[json_type], schema[keyword])
            )
    if types := schema.get("type"):
        yield _any(
            _is_type(value, json_type)
            for json_type in ([types] if isinstance(types, str) else types)
        )
    if "enum" in schema:
        yield _matches_enum(value, schema["enum"])
    if "const" in schema:
        yield _matches_enum(value, [schema["const"]])
    if "pattern" in schema:
        yield _check_if_type(value, "string", text.rlike(schema["pattern"]))


def _nested_checks(value: Column, schema: Mapping, check: Check) -> Iterable[Column]:
    """Yield the checks that apply subschemas to the value itself or to its items or properties."""
    yield from (check(value, subschema) for subschema in schema.get("allOf", ()))
    if "anyOf" in schema:
        yield _any(check(value, subschema) for subschema in schema["anyOf"])
    if "oneOf" in schema:
        yield sum(
            (check(value, subschema).cast("int") for subschema in schema["oneOf"]),
            F.lit(0),
        ) == 1
    if "not" in schema:
        yield ~check(value, schema["not"])
    if schema.keys() & _ARRAY_KEYWORDS:
        items = value.try_cast("array<variant>")
        yield _check_if_type(
            value, "array", bind(items, lambda arr: _validate_items(arr, schema, check))
        )
    if schema.keys() & _OBJECT_KEYWORDS:
        properties = value.try_cast("map<string, variant>")
        yield _check_if_type(
            value,
            "object",
            bind(properties, lambda obj: _validate_properties(obj, schema, check)),
        )


def _validate_items(items: Column, schema: Mapping, check: Check) -> Column:
    def is_valid_item(item: Column, index: Column) -> Column:
        is_valid = check(item, schema.get("items", True))
        for position, subschema in enumerate(schema.get("prefixItems", ())):
            is_valid = F.when(index == position, check(item, subschema)).otherwise(
                is_valid
            )
        return is_valid

    checks = [~F.array_contains(F.transform(items, is_valid_item), False)]
    if schema.get("uniqueItems"):
        checks.append(
            F.size(F.array_distinct(F.transform(items, lambda item: F.to_json(item))))
            == F.size(items)
        )
    return _all(checks)


def _validate_properties(properties: Column, schema: Mapping, check: Check) -> Column:
    def is_valid_property(entry: Column) -> Column:
        is_valid = check(entry["value"], schema.get("additionalProperties", True))
        for name, subschema in schema.get("properties", {}).items():
            is_valid = F.when(
                entry["key"] == name, check(entry["value"], subschema)
            ).otherwise(is_valid)
        return is_valid

    required_checks = [
        F.map_contains_key(properties, name) for name in schema.get("required", ())
    ]
    return _all(
        [*required_checks, F.forall(F.map_entries(properties), is_valid_property)]
    )
