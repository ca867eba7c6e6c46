import json
import re
from datetime import datetime
from pyspark.sql.types import StructType

from tests.support.comparison import (
    evaluate_on_texts,
    sort_rows,
    get_physical_plan,
    collect_rows,
)
from tests.support.inputs import write_landing_files, table
from tierhouse.plans.schemas import date_json_inferred
from tierhouse.sources.files import read_text_files
from tierhouse.sources.json import (
    explode_texts,
    explode_field_values,
    object_count,
    parse_objects,
    read_json,
)
from tierhouse.sources.snapshots import Snapshot

VALID_JSON = '[\r\n {"n": 1, "s": "a\\"]}", "skipped": {"x": [1.5e3, null, "\\u00e9"]}},\n {"n": -2, "s": [true]}, {}\n]'
# Deliberately malformed test inputs that lenient parsers accept.
MALFORMED_JSON = [
    *(
        "[{},]",
        '[{"n": 1,}]',
        "[{'n': 1}]",
        "[{n: 1}]",
        '[{"n": NaN}]',
        '[{"x": Infinity}]',
        '[{"n": 01}]',
    ),
    *(
        '[{"x": "a\tb"}]',
        '[{"x": "\\q"}]',
        "[{}] []",
        "[{}],[{}]",
        "[{}]]",
        "[{} /* */]",
        "\ufeff[{}]",
        "[{}]\x00",
    ),
    *(
        "{}",
        "null",
        "1",
        '"[]"',
        "[1]",
        "[null]",
        "[[]]",
        '[""]',
        '["{}"]',
        "[{}, [{}]]",
    ),
    *(
        '[{"n":77}]],"x":[1',
        '[{}]],"items":[[{}]',
        '[{}],[{}]],"x":[1',
        "[{}],null]}",
        "[{1:2}]",
        '[{"n": 1.}]',
    ),
]


def make_files_df(spark, *texts):
    return table(
        spark,
        "file_name string, file_text string",
        *[(str(i), text) for i, text in enumerate(texts)],
    )


def reference_parse_objects(text):
    """Parse a JSON array of objects with Python's parser, returning None for any other input."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None
    return (
        value
        if isinstance(value, list) and all(isinstance(item, dict) for item in value)
        else None
    )


def make_corruption_cases():
    truncations = [VALID_JSON[:length] for length in range(len(VALID_JSON) + 1)]
    char_deletions = [
        VALID_JSON[:i] + VALID_JSON[i + 1 :] for i in range(len(VALID_JSON))
    ]
    return [*truncations, *char_deletions, *MALFORMED_JSON, "[]", " [ ]\n"]


def test_object_count_matches_reference_parser(spark):
    expected = {
        text: (
            None if (objects := reference_parse_objects(text)) is None else len(objects)
        )
        for text in make_corruption_cases()
    }
    assert evaluate_on_texts(spark, object_count, expected) == expected


def test_malformed_file_yields_no_records(spark):
    expected = [
        item
        for text in make_corruption_cases()
        for item in reference_parse_objects(text) or []
    ]
    files_df = make_files_df(spark, *make_corruption_cases())
    parsed_df = parse_objects(files_df, StructType.fromDDL("n bigint, s string"))
    assert collect_rows(parsed_df.select("n")) == sort_rows(
        [item.get("n")] for item in expected
    )
    assert explode_field_values(files_df).count() == sum(map(len, expected))
    actual = [
        json.loads(row.item) for row in explode_texts(files_df).dropna().collect()
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_type_mismatch_yields_null_without_affecting_other_fields(spark):
    expected = {
        "7": (7, 7.0, "7"),
        "-9223372036854775808": (-(2**63), -(2.0**63), "-9223372036854775808"),
        "9223372036854775808": (None, 2.0**63, "9223372036854775808"),
        "31.0": (None, 31.0, "31.0"),
        "0.1103317": (None, 0.1103317, "0.1103317"),
        '"7"': (None, None, "7"),
        '"NaN"': (None, None, "NaN"),
        '""': (None, None, ""),
        "false": (None, None, "false"),
        "null": (None, None, None),
        "[7]": (None, None, "[7]"),
        '{"a":1,"a":2}': (None, None, '{"a":1,"a":2}'),
    }
    items = [
        f'{{"n": {value}, "x": {value}, "s": {value}, "written": {json.dumps(value)}}}'
        for value in expected
    ]
    schema = StructType.fromDDL("written string, n bigint, x double, s string")
    rows = parse_objects(make_files_df(spark, f"[{','.join(items)}]"), schema).collect()
    assert {row.written: row[1:] for row in rows} == expected


def test_numbers_in_any_notation_are_parsed_by_value(spark):
    literals = ["1e2", "-1.5E-7", "0." + "3" * 60, "1" + "0" * 50, "1e999"]
    files_df = make_files_df(
        spark, *[f'[{{"x": {number}, "n": {number}}}]' for number in literals]
    )
    expected = sort_rows((float(number), None) for number in literals)
    assert (
        collect_rows(parse_objects(files_df, StructType.fromDDL("x double, n bigint")))
        == expected
    )


def test_numeric_literals_are_preserved_verbatim(spark):
    literals = ["1.50", "2e3", "0.0005", "-0", "1E+999", "-73." + "1234567890" * 6]
    texts = [
        f'{{"s":{number},"nested":[{{"x":{number}}},"{number}\\"1.0"]}}'
        for number in literals
    ]
    files_df = make_files_df(spark, f"[{' , '.join(texts)}]")
    assert [
        row.s
        for row in parse_objects(files_df, StructType.fromDDL("s string")).collect()
    ] == literals
    assert [row.item for row in explode_texts(files_df).collect()] == texts


def test_deep_nesting_does_not_break_parsing(spark):
    files_df = make_files_df(
        spark, '[{"n": 1, "deep": %s}, {"n": 2}]' % ("[" * 100_000 + "]" * 100_000)
    )
    assert collect_rows(parse_objects(files_df, StructType.fromDDL("n bigint"))) == [
        (1,),
        (2,),
    ]
    assert (
        explode_field_values(
            make_files_df(spark, '[{"deep": %s}]' % ("[" * 1900 + "]" * 1900))
        ).count()
        == 1
    )


def test_keys_are_case_sensitive_and_duplicates_keep_last_value(spark):
    files_df = make_files_df(
        spark,
        '[{"n": 1, "N": 5, "n": 2, "s": "a", "s": null}, {"n": 3, "n": "NA", "s": 1, "s": "b"}]',
    )
    assert collect_rows(
        parse_objects(files_df, StructType.fromDDL("n bigint, s string"))
    ) == [(None, "b"), (2, None)]
    values_df = explode_field_values(files_df).selectExpr("key", "to_json(value)")
    assert collect_rows(values_df) == [
        ("N", "5"),
        ("n", '"NA"'),
        ("n", "2"),
        ("s", '"b"'),
        ("s", "null"),
    ]


def test_read_json_applies_declared_types_to_directory(spark, tmp_path):
    item = {
        "i": 2**31,
        "b": True,
        "t": "2024-01-02T03:04:05.678901",
        "tags": ["a"],
        "area": {"name": "n", "x": 1},
    }
    schema = StructType.fromDDL(
        "i int, b boolean, t timestamp_ntz, tags array<string>, area struct<name: string>"
    )
    (row,) = read_json(
        spark, write_landing_files(tmp_path, {"a.json": [item]}), schema
    ).collect()
    assert row == (None, True, datetime(2024, 1, 2, 3, 4, 5, 678901), ["a"], ("n",))


def test_number_regex_runs_once_per_file(spark):
    parsed_df = parse_objects(
        make_files_df(spark, '[{"n": 1, "b": true}]'),
        StructType.fromDDL("n bigint, b boolean"),
    )
    assert get_physical_plan(parsed_df).count("regexp_replace(file_text") == 1
    assert collect_rows(parsed_df) == [(1, True)]


def test_dates_and_timestamps_parse_only_from_strings_without_variant(spark):
    values = [
        '"2024-01-02"',
        "2024",
        "2024.5",
        "true",
        "null",
        '""',
        '"soon"',
        '["2024-01-02"]',
        '{"a": "2024"}',
    ]
    files_df = make_files_df(
        spark, *[f'[{{"d": {value}, "t": {value}, "z": {value}}}]' for value in values]
    )
    parsed_df = parse_objects(
        files_df, StructType.fromDDL("d date, t timestamp_ntz, z timestamp")
    )
    assert "variant" not in get_physical_plan(parsed_df).lower()
    expected = [(None, None, None)] * 8 + [
        ("2024-01-02", "2024-01-02 00:00:00", "2024-01-02 00:00:00")
    ]
    assert (
        collect_rows(parsed_df.selectExpr("string(d)", "string(t)", "string(z)"))
        == expected
    )


def test_number_is_parsed_after_many_strings_and_escapes(spark):
    items = [{"s": '\\"1,' * 100_000}, {"skipped": ["2]"] * 100_000, "n": 3}]
    parsed_df = parse_objects(
        make_files_df(spark, json.dumps(items)),
        StructType.fromDDL("n bigint, s string"),
    )
    assert collect_rows(parsed_df) == [(None, items[0]["s"]), (3, None)]


def test_read_text_files_preserves_names_and_includes_empty_files(spark, tmp_path):
    files = {"a b+%20é.json": "é\r\n😀", "empty +.json": "", "plain.json": "[]"}
    landing_dir = write_landing_files(tmp_path / "with space", files)
    assert collect_rows(
        read_text_files(spark, landing_dir).drop("landed_at")
    ) == sorted(files.items())
    assert collect_rows(
        read_text_files(spark, f"{landing_dir}/plain.json").drop("landed_at")
    ) == [("plain.json", "[]")]
    assert (
        read_text_files(spark, write_landing_files(tmp_path / "none", {})).count() == 0
    )


def test_inferred_schema_is_empty_without_input_files(spark, empty_snapshot):
    inferred_df = date_json_inferred(spark, empty_snapshot)
    assert (inferred_df.columns, inferred_df.count()) == ([], 0)


def test_date_schema_inference_preserves_all_values(spark, small_snapshot):
    inferred_df = date_json_inferred(spark, small_snapshot)
    files = Snapshot(spark, small_snapshot).json_files("dates").collect()
    items = [
        item for file in files for item in reference_parse_objects(file.file_text) or []
    ]
    assert inferred_df.columns == ["day", "month", "year"]
    expected = sorted(
        [str(item.get(name)) for name in inferred_df.columns] for item in items
    )
    assert (
        sorted([str(value) for value in row] for row in inferred_df.collect())
        == expected
    )
