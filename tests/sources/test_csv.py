from tests.support.comparison import collect_rows
from tests.support.inputs import write_landing_files, table
from tierhouse.plans.schemas import population_csv_inferred
from tierhouse.runtime.session import session_settings
from tierhouse.sources.files import read_lines
from tierhouse.sources.snapshots import Snapshot


def make_lines_df(spark, *lines):
    rows = [("a.csv", line_no, line) for line_no, line in enumerate(lines, 1)]
    return table(spark, "file_name string, line_no bigint, line_text string", *rows)


def reference_parse_csv(line):
    """Parse an RFC 4180 line character by character, returning None if it is malformed."""
    fields, state = [""], "start"
    for character in line:
        if state == "quoted":
            state = "closed" if character == '"' else state
            fields[-1] += character.strip('"')
        elif character == ",":
            fields, state = [*fields, ""], "start"
        elif character == '"' and state in ("start", "closed"):
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif character in '"\r\n' or state == "closed":
            return None
        else:
            fields[-1] += character
            state = "plain"
    return None if state == "quoted" else [field or None for field in fields]


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    lines_by_file = {
        "long +%.csv": [f"line {i}" if i % 7 else "" for i in range(500)],
        "short.csv": ["only"],
    }
    landing_dir = write_landing_files(
        tmp_path,
        {name: "\r\n".join(lines) + "\r\n" for name, lines in lines_by_file.items()},
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        rows = collect_rows(read_lines(spark, landing_dir))
    assert rows == [
        (name, line_no, line)
        for name in lines_by_file
        for line_no, line in enumerate(lines_by_file[name], 1)
    ]


def test_population_schema_inference_preserves_all_values(spark, small_snapshot):
    inferred_df = population_csv_inferred(spark, small_snapshot)
    converters = [
        {"int": int, "bigint": int, "double": float, "string": str}[dtype]
        for _, dtype in inferred_df.dtypes
    ]
    lines = (
        Snapshot(spark, small_snapshot)
        .csv_lines("population")
        .filter("line_no > 1")
        .collect()
    )
    expected = [
        [
            None if (text or "-").strip(" ") in ("-", "NA") else convert(text)
            for convert, text in zip(converters, fields)
        ]
        for fields in (reference_parse_csv(line.line_text) for line in lines)
        if fields and len(fields) == 9
    ]
    assert collect_rows(inferred_df) == collect_rows(
        table(spark, inferred_df.schema, *expected)
    )


def test_inferred_schema_is_empty_without_input_files(spark, empty_snapshot):
    inferred_df = population_csv_inferred(spark, empty_snapshot)
    assert (inferred_df.columns, inferred_df.count()) == ([], 0)
