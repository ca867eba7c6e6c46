"""Document-store queries with an optional filter, projection and sort.

Values only match or compare with operands of the same JSON type, so a numeric bound is false for the
string "35". Conditions never evaluate to null, so negations keep documents where the field is missing.
A condition on an array matches the array itself or any of its elements, and paths traverse arrays of objects.
Objects are equal if they have the same fields in the same order.
"""

from __future__ import annotations

import operator
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType, VariantType

from tierhouse.functions.json import (
    VARIANT_MAP_TYPE,
    STRICT_JSON_OPTIONS,
    STRING_MAP_TYPE,
    as_boolean,
    as_integer,
    as_number,
    as_string,
    field_at,
    has_type,
    parse_object,
)
from tierhouse.operators.documents import parse_documents
from tierhouse.operators.keys import add_row_numbers

_ID = "_id"
_LARGEST_EXACT_DOUBLE = 2**53


def find(
    documents: DataFrame,
    conditions: Mapping[str, Any] | None = None,
    projection: Mapping[str, int] | None = None,
    sort: Sequence[tuple[str, int]] | None = None,
    *,
    search_arrays: bool = True,
) -> DataFrame:
    """Query a collection (doc_id, doc_text). Fields use dotted paths, and ``_id`` refers to doc_id.

    The result contains ``doc_id``, unless the projection excludes it, and the projected document as the variant
    ``doc``. Without a projection it also contains ``doc_text``. ``sort`` takes (path, 1 or -1) pairs; rows are
    sorted with doc_id as the tiebreaker and numbered from 1 in ``sort_position``. If ``search_arrays`` is false,
    an array is treated as a single value, which suits collections where arrays indicate bad data.
    """
    result_df = parse_documents(documents).filter(
        matches(conditions or {}, search_arrays)
    )
    output_cols = (
        [_project(projection).alias("doc")]
        if projection
        else [F.col("doc_text"), F.col("doc")]
    )
    if not sort:
        result_df = result_df.select("doc_id", *output_cols)
    elif projection:
        result_df = _sort_documents(result_df, output_cols, sort)
    else:
        # Shuffle only the raw JSON during the sort; it is reparsed only if the caller uses ``doc``.
        result_df = _sort_documents(result_df, [F.col("doc_text")], sort).withColumn(
            "doc", parse_object(F.col("doc_text"))
        )
    return result_df if (projection or {}).get(_ID, 1) else result_df.drop("doc_id")


def find_each(
    documents: DataFrame,
    filters: Mapping[str, Mapping[str, Any]],
    *,
    search_arrays: bool = True,
) -> DataFrame:
    """Apply named filters in one pass. Each match yields ``filter_name`` and all input columns except doc_text."""
    matched_filters = F.array(
        *[
            F.when(matches(conditions, search_arrays), name)
            for name, conditions in filters.items()
        ]
    )
    filter_name = F.explode(F.array_compact(matched_filters)).alias("filter_name")
    return parse_documents(documents).select(
        filter_name, *documents.drop("doc_text").columns
    )


def matches(conditions: Mapping[str, Any], search_arrays: bool = True) -> Column:
    """Compile a filter document into a predicate on parsed documents. Unknown operators raise ``ValueError``."""
    return _all_of(
        [
            _compile_clause(name, operand, search_arrays)
            for name, operand in conditions.items()
        ]
    )


def _all_of(tests: Sequence[Column]) -> Column:
    return reduce(operator.and_, tests) if tests else F.lit(True)


def _any_of(tests: Sequence[Column]) -> Column:
    return reduce(operator.or_, tests) if tests else F.lit(False)


def _null_to_false(test: Column) -> Column:
    return F.coalesce(test, F.lit(False))


def _field(path: str) -> Column:
    return (
        F.col("doc_id").cast("variant")
        if path == _ID
        else field_at(F.col("doc"), path.split("."))
    )


@dataclass(frozen=True, eq=False)
class _Value:
    """A value in a document. Variants sort their fields, so the original order is read from the JSON ``text``."""

    variant: Column
    text: Callable[[], Column]

    @property
    def items(self) -> Column:
        return self.variant.try_cast(ArrayType(VariantType()))

    def field(self, name: str) -> _Value:
        text_schema = StructType().add(name, StringType())
        return _Value(
            field_at(self.variant, [name]),
            lambda: F.from_json(self.text(), text_schema, STRICT_JSON_OPTIONS)[name],
        )

    def item(self, index: Column | int) -> _Value:
        return _Value(F.get(self.items, index), partial(self._item_text, index))

    def has_item(self, test: _Predicate) -> Column:
        matching_items = F.filter(
            self.items,
            lambda item, index: test(_Value(item, partial(self._item_text, index))),
        )
        return _null_to_false(F.array_size(matching_items) > 0)

    def _item_text(self, index: Column | int) -> Column:
        return F.get(
            F.from_json(self.text(), ArrayType(StringType()), STRICT_JSON_OPTIONS),
            index,
        )


_Predicate = Callable[[_Value], Column]
# Checks whether any value of a field satisfies a predicate.
_PathMatcher = Callable[[_Predicate], Column]


def _is_absent_or_null(value: Column) -> Column:
    return value.isNull() | F.is_variant_null(value)


def _get_converter(operand: Any) -> Callable[[Column], Column]:
    if isinstance(operand, bool):
        return as_boolean
    if isinstance(operand, int | float):
        return as_number
    if isinstance(operand, str):
        return as_string
    raise ValueError(
        f"Only numbers, strings, booleans and null can be compared with, not {operand!r}"
    )


def _is_large_integer(operand: Any) -> bool:
    return isinstance(operand, int) and _LARGEST_EXACT_DOUBLE <= abs(operand) < 2**63


def _compare(
    relation: Callable[[Any, Any], Any], operand: Any, value: _Value
) -> Column:
    variant = value.variant
    if operand is None:
        return (
            _is_absent_or_null(variant)
            if relation in (operator.eq, operator.ge, operator.le)
            else F.lit(False)
        )
    test = relation(_get_converter(operand)(variant), operand)
    return _null_to_false(
        F.coalesce(relation(as_integer(variant), operand), test)
        if _is_large_integer(operand)
        else test
    )


def _equals(operand: Any, value: _Value) -> Column:
    if isinstance(operand, Mapping):
        field_names = F.array_distinct(
            F.map_keys(F.from_json(value.text(), STRING_MAP_TYPE, STRICT_JSON_OPTIONS))
        )
        field_checks = [
            _equals(expected, value.field(name)) for name, expected in operand.items()
        ]
        return _null_to_false(
            _all_of(
                [
                    has_type(value.variant, "object"),
                    *field_checks,
                    field_names == F.lit(list(operand)),
                ]
            )
        )
    if isinstance(operand, list | tuple):
        item_checks = [
            _equals(expected, value.item(index))
            for index, expected in enumerate(operand)
        ]
        return _null_to_false(
            _all_of([F.array_size(value.items) == len(operand), *item_checks])
        )
    return _compare(operator.eq, operand, value)


def _is_in(operands: Sequence[Any], value: _Value) -> Column:
    equality_checks = []
    by_converter = defaultdict(list)
    for operand in _require_list("$in and $nin", operands):
        if (
            operand is None
            or isinstance(operand, Mapping | list | tuple)
            or _is_large_integer(operand)
        ):
            equality_checks.append(_equals(operand, value))
        else:
            by_converter[_get_converter(operand)].append(operand)
    return _any_of(
        equality_checks
        + [
            _null_to_false(convert(value.variant).isin(literals))
            for convert, literals in by_converter.items()
        ]
    )


def _require_list(operator_names: str, operand: Any) -> Sequence[Any]:
    if not isinstance(operand, list | tuple):
        raise ValueError(f"{operator_names} need a list, not {operand!r}")
    return operand


def _matches_at_path(value: _Value, path: Sequence[str], test: _Predicate) -> Column:
    """Check whether any value at ``path``, or any of its array elements, satisfies ``test``."""
    if not path:
        return test(value) | value.has_item(test)
    name, *subpath = path

    def match_field(parent: _Value) -> Column:
        return _matches_at_path(parent.field(name), subpath, test)

    any_item_matches = value.has_item(
        lambda item: has_type(item.variant, "object") & match_field(item)
    )
    if name.isdecimal():
        any_item_matches |= _matches_at_path(value.item(int(name)), subpath, test)
    return F.when(value.items.isNull(), match_field(value)).otherwise(any_item_matches)


def _build_path_matcher(path: str, search_arrays: bool) -> _PathMatcher:
    if path == _ID:
        return lambda test: test(_Value(_field(_ID), lambda: F.col("doc_id")))
    name, *subpath = path.split(".")
    value = _Value(F.col("doc"), lambda: F.col("doc_text")).field(name)
    if search_arrays:
        return partial(_matches_at_path, value, subpath)
    return lambda test: test(reduce(_Value.field, subpath, value))


_FIELD_OPERATORS: dict[str, Callable[[_PathMatcher, Any], Column]] = {
    "$eq": lambda matcher, operand: matcher(partial(_equals, operand)),
    "$ne": lambda matcher, operand: ~matcher(partial(_equals, operand)),
    "$gt": lambda matcher, operand: matcher(partial(_compare, operator.gt, operand)),
    "$gte": lambda matcher, operand: matcher(partial(_compare, operator.ge, operand)),
    "$lt": lambda matcher, operand: matcher(partial(_compare, operator.lt, operand)),
    "$lte": lambda matcher, operand: matcher(partial(_compare, operator.le, operand)),
    "$in": lambda matcher, operands: matcher(partial(_is_in, operands)),
    "$nin": lambda matcher, operands: ~matcher(partial(_is_in, operands)),
    "$exists": lambda matcher, expected: matcher(
        lambda value: value.variant.isNotNull()
    )
    == bool(expected),
    "$regex": lambda matcher, pattern: matcher(
        lambda value: _null_to_false(as_string(value.variant).rlike(pattern))
    ),
    "$not": lambda matcher, operators: ~_apply_field_operators(matcher, operators),
}
_LOGICAL_OPERATORS: dict[str, Callable[[Sequence[Column]], Column]] = {
    "$and": _all_of,
    "$or": _any_of,
    "$nor": lambda tests: ~_any_of(tests),
}


def _get_operator(
    registry: Mapping[str, Callable[..., Column]], name: str
) -> Callable[..., Column]:
    if name not in registry:
        raise ValueError(f"Unknown filter operator: {name}")
    return registry[name]


def _compile_clause(name: str, operand: Any, search_arrays: bool) -> Column:
    if name.startswith("$"):
        combine = _get_operator(_LOGICAL_OPERATORS, name)
        return combine(
            [
                matches(conditions, search_arrays)
                for conditions in _require_list("$and, $or and $nor", operand)
            ]
        )
    has_operators = isinstance(operand, Mapping) and any(
        key.startswith("$") for key in operand
    )
    return _apply_field_operators(
        _build_path_matcher(name, search_arrays),
        operand if has_operators else {"$eq": operand},
    )


def _apply_field_operators(
    matcher: _PathMatcher, operators: Mapping[str, Any]
) -> Column:
    if not isinstance(operators, Mapping):
        raise ValueError(f"$not needs a document of operators, not {operators!r}")
    if "$regex" in operators and "$options" in operators:
        operators = dict(operators)
        operators["$regex"] = f"(?{operators.pop('$options')}u){operators['$regex']}"
    return _all_of(
        [
            _get_operator(_FIELD_OPERATORS, name)(matcher, operand)
            for name, operand in operators.items()
        ]
    )


def _project(projection: Mapping[str, int]) -> Column:
    paths = {path: bool(flag) for path, flag in projection.items() if path != _ID}
    if len(set(paths.values())) > 1:
        raise ValueError(
            "A projection can't both include and exclude fields other than _id."
        )
    include = any(paths.values()) if paths else bool(projection[_ID])
    return _project_object(F.col("doc"), [path.split(".") for path in paths], include)


def _project_object(
    value: Column, paths: Sequence[Sequence[str]], include: bool
) -> Column:
    """Select only the object's fields at ``paths`` if ``include`` is true; otherwise drop them."""
    leaf_fields = [path[0] for path in paths if len(path) == 1]
    nested_paths = defaultdict(list)
    for name, *subpath in paths:
        if name not in leaf_fields:
            nested_paths[name].append(subpath)

    def should_keep_field(name: Column, item: Column) -> Column:
        return (
            name.isin(leaf_fields)
            | (name.isin(list(nested_paths)) & has_type(item, "object"))
            if include
            else ~name.isin(leaf_fields)
        )

    def project_field(name: Column, item: Column) -> Column:
        nested_projections = [
            F.when(
                (name == parent) & has_type(item, "object"),
                _project_object(item, subpaths, include),
            )
            for parent, subpaths in nested_paths.items()
        ]
        return F.coalesce(*nested_projections, item)

    return F.to_variant_object(
        F.transform_values(
            F.map_filter(value.try_cast(VARIANT_MAP_TYPE), should_keep_field),
            project_field,
        )
    )


def _sort_keys(value: Column) -> list[Column]:
    """Build sort keys: missing or null first, then numbers by value, strings by code point, and other types tied."""
    number, text = as_number(value), as_string(value)
    type_rank = (
        F.when(_is_absent_or_null(value), 0)
        .when(number.isNotNull(), 1)
        .when(text.isNotNull(), 2)
        .otherwise(3)
    )
    decimal_tiebreaker = F.when(
        F.abs(number) >= _LARGEST_EXACT_DOUBLE, value.try_cast("decimal(38,0)")
    )
    return [type_rank, number, decimal_tiebreaker, text]


def _apply_sort_direction(key: Column, direction: int) -> Column:
    if direction not in (1, -1):
        raise ValueError(f"A sort direction is 1 or -1, not {direction!r}")
    return key.asc() if direction == 1 else key.desc()


def _sort_documents(
    df: DataFrame, output_cols: Sequence[Column], sort: Sequence[tuple[str, int]]
) -> DataFrame:
    """Sort and return doc_id, ``output_cols`` and sort_position. Sort keys come from the unprojected documents."""
    sort_cols, order_by = [], []
    for path, direction in sort:
        for key in _sort_keys(_field(path)):
            name = f"_sort_{len(sort_cols)}"
            sort_cols.append(key.alias(name))
            order_by.append(_apply_sort_direction(F.col(name), direction))
    keyed_df = df.select("doc_id", *output_cols, *sort_cols)
    return add_row_numbers(keyed_df, [*order_by, "doc_id"], "sort_position").select(
        *keyed_df.columns[: -len(sort_cols)], "sort_position"
    )
