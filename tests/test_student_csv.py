"""Reading student CSV files: exact text, NULLs, and failing on what doesn't fit."""

from __future__ import annotations

import pytest

from ledgerlens.sources.schemas import STUDENT_COLUMNS, STUDENT_SCHEMA
from ledgerlens.sources.tables import read_students_csv

HEADER = ",".join(f'"{c.title()}"' for c in STUDENT_COLUMNS)
# Made-up student whose texts hold everything that needs quoting.
FIELDS = ["12", "97.5", '"NULL"', "NULL", '""', "7.0", "NULL", '" a, ""b"" "', '"x\r\ny\nz"', "0", '"Low"', '"NULL,"', '"Public"', '""""', "3", '"No"', '"é"', '"Near"', '"Male"', "1.0E2"]
VALUES = (12, 97.5, "NULL", None, "", 7.0, None, ' a, "b" ', "x\r\ny\nz", 0, "Low", "NULL,", "Public", '"', 3, "No", "é", "Near", "Male", 100.0)


def _file(scratch: str, *lines: str, end: str = "\r\n") -> str:
    path = f"{scratch}/students.csv"
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("\r\n".join(lines) + end)
    return path


@pytest.mark.parametrize("end", ["\r\n", ""])
def test_values_are_kept_exactly(spark, scratch, end):
    line = ",".join(FIELDS)
    got = read_students_csv(spark, _file(scratch, HEADER, line, line, end=end))
    assert [f.dataType for f in got.schema] == [f.dataType for f in STUDENT_SCHEMA]
    assert got.columns == STUDENT_COLUMNS
    assert [tuple(r) for r in got.collect()] == [VALUES, VALUES]


def test_a_header_alone_gives_no_rows(spark, scratch):
    assert read_students_csv(spark, _file(scratch, HEADER)).collect() == []


@pytest.mark.parametrize(
    "lines",
    [
        [HEADER.replace("Gender", "Sex"), ",".join(FIELDS)],
        [",".join(reversed(HEADER.split(","))), ",".join(FIELDS)],
        [HEADER, ",".join(FIELDS[:-1])],
        [HEADER, ",".join([*FIELDS, "1"])],
        [HEADER, ",".join(["1.5", *FIELDS[1:]])],
        [HEADER, ",".join([*FIELDS[:-1], "high"])],
        [HEADER, ",".join([*FIELDS[:-2], '"Male', "1.0"]), ",".join(FIELDS)],
    ],
    ids=["name", "order", "few fields", "many fields", "integer", "number", "open quote"],
)
def test_what_does_not_fit_fails(spark, scratch, lines):
    with pytest.raises(Exception, match="doesn't fit|can't be"):
        read_students_csv(spark, _file(scratch, *lines)).collect()


def test_a_record_is_split_once(spark, scratch, capsys):
    read_students_csv(spark, _file(scratch, HEADER, ",".join(FIELDS))).explain()
    assert capsys.readouterr().out.count("regexp_extract_all(concat") == 1
